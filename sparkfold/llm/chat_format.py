"""Chats as training windows: template, token budget, and a mask over what is learned.

A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside texts and roles a
backslash is doubled and ``<|`` becomes ``<\\|``, so a text can't forge a turn and is
read back exactly.

Windows follow from prefix sums of turn tokens. A window's own turns are those that
start in one stride of the sums; before them stand the chat's first system turn and the
turns that lie in the last tokens before the window, as many as the history allows. Only
assistant texts among its own turns are learned, so a repeated one counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Tokens in which a window's own turns start, and of repeated history. A turn is never
#: split, so the last one can pass the end of the stride.
STRIDE, HISTORY = 1536, 512
#: Turns of one slice, whose sums are taken in one task however long the chat is.
SLICE_TURNS = 10_000


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo ``escape``: between doubled backslashes, any other one is the formatter's."""
    parts = F.split(text, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda part: F.replace(
        F.replace(part, F.lit("<\\|"), F.lit("<|")), F.lit("\\n"), F.lit("\n"))), "\\")


def turn_tokens(text: Column) -> Column:
    """An estimate that needs no vocabulary: a token per four bytes, and four for the template."""
    return (F.ceil(F.octet_length(text) / 4) + 4).cast("bigint")


def _placed_turns(chats: DataFrame) -> DataFrame:
    """Turns with ``before``, the tokens of their chat's earlier turns, and ``total``, those of all.

    ``systems`` counts the system turns up to and with this one. Sums are taken within slices
    of a chat and then carried from slice to slice, so no task has to hold a long chat.
    """
    text = F.coalesce("text", F.lit(""))
    turns = chats.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("chat"), "conv_id",
        F.coalesce("turn", F.lit(-1)).cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), turn_tokens(text).alias("tokens")
    ).withColumns({"slice": F.floor(F.col("turn") / SLICE_TURNS), "system": (F.col("role") == "system").cast("int")})
    chat = Window.partitionBy("chat")
    earlier = chat.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = turns.groupBy("chat", "slice").agg(F.sum("tokens").alias("held"), F.sum("system").alias("n")).select(
        "chat", "slice", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base_systems"), F.sum("held").over(chat).alias("total"))
    upto = (Window.partitionBy("chat", "slice").orderBy("turn", "role", "text")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return turns.withColumns({"upto": F.sum("tokens").over(upto), "n": F.sum("system").over(upto)}).join(
        slices, ["chat", "slice"]).select(
            "chat", "conv_id", "role", "text", "total", (F.col("base_systems") + F.col("n")).alias("systems"),
            (F.col("base") + F.col("upto") - F.col("tokens")).alias("before"))


def format_chats(chats: DataFrame, stride: int = STRIDE, history: int = HISTORY) -> DataFrame:
    """Training windows of ``chats`` (conv_id, turn, role, text).

    Returns conv_id, place (orders a chat's windows), text, own_from (where the
    window's own turns start in text) and learned, the ranges of text to learn from,
    in code points, ends exclusive. Null roles and texts count as empty, a null turn
    comes first, repeated rows are turns of their own. The ``chats`` are read twice.
    """
    def later(last_token: Column) -> Column:
        """The windows after a turn's own, up to the one that ``last_token`` lies in."""
        last = F.floor(last_token / stride)
        return F.when(last > F.col("place"), F.sequence(F.col("place") + 1, last))

    def sent(part: int, places: Column) -> Column:
        return F.transform(F.coalesce(places, F.array().cast("array<bigint>")),
                           lambda place: F.struct(F.lit(part).alias("part"), place.alias("place")))

    system = F.col("role") == "system"
    copies = F.concat(
        sent(2, F.array("place")),
        sent(1, F.when(~system, later(F.col("before") + history))),
        sent(0, F.when(system & (F.col("systems") == 1), later(F.col("total") - 1))))
    parts = (_placed_turns(chats).withColumn("place", F.floor(F.col("before") / stride))
             .select("chat", "conv_id", F.struct("before", "role", "text").alias("turn"),
                     F.explode(copies).alias("to")))
    gathered = parts.groupBy("chat", "to.place").agg(
        F.max("conv_id").alias("conv_id"), F.min(F.when(F.col("to.part") == 2, F.col("turn.before"))).alias("start"),
        F.array_sort(F.collect_list(F.struct("to.part", "turn"))).alias("turns")).where("start is not null")
    # Where a window starts is known only now, and with it how far its history reaches back.
    turns = F.filter("turns", lambda t: (t["part"] != 1) | (t["turn"]["before"] >= F.col("start") - history))
    return gathered.select("conv_id", "place", _render(turns).alias("made")).select(
        "conv_id", "place", F.array_join("made.pieces", "").alias("text"), "made.own_from", "made.learned")


def _render(turns: Column) -> Column:
    """The pieces of a window's text, where its own turns start, and what to learn."""
    empty = F.struct(F.array().cast("array<string>").alias("pieces"), F.lit(0).alias("length"),
                     F.lit(0).alias("own_from"), F.array().cast("array<struct<start:int,end:int>>")
                     .alias("learned"))

    def add(done: Column, item: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escape(item["turn"]["role"]), F.lit("\n"), F.lit("\\n")),
                        F.lit("\n"))
        text = escape(item["turn"]["text"])
        piece = F.concat(head, text, F.lit(END + "\n"))
        start = done["length"] + F.length(head)
        span = F.struct(start.alias("start"), (start + F.length(text)).alias("end"))
        learn = (item["part"] == 2) & (item["turn"]["role"] == "assistant")
        length = done["length"] + F.length(piece)
        return F.struct(
            F.concat(done["pieces"], F.array(piece)).alias("pieces"), length.alias("length"),
            F.when(item["part"] < 2, length).otherwise(done["own_from"]).alias("own_from"),
            F.when(learn, F.concat(done["learned"], F.array(span))).otherwise(done["learned"])
            .alias("learned"))

    return F.aggregate(turns, empty, add)


def read_back(windows: DataFrame) -> DataFrame:
    """(conv_id, place, turns, learned): a window's own turns and learned texts, from its text."""
    own = F.expr("substring(text, own_from + 1)")
    pieces = F.split(own, r"<\|im_end\|>\n", -1)
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def parse(piece: Column) -> Column:
        role = F.substring_index(F.substring(piece, F.lit(len(START) + 1), F.length(piece)), "\n", 1)
        text = F.substring(piece, F.length(role) + len(START) + 2, F.length(piece))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    learned = F.transform("learned", lambda x: unescape(
        F.substring(F.col("text"), x["start"] + 1, x["end"] - x["start"])))
    return windows.select("conv_id", "place", F.length("text").alias("chars"),
                          F.transform(pieces, parse).alias("turns"), learned.alias("learned"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per chat, what its training windows hold: turns and learned texts as digests, and sizes."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    windows = read_back(format_chats(chats)).select(
        "conv_id", "chars", F.size("turns").alias("n"), F.struct("place", lines.alias("x")).alias("own"),
        F.struct("place", F.array_join("learned", "").alias("x")).alias("loss"))
    whole = windows.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_join(F.array_sort(F.collect_list("own"))["x"], "").alias("own"),
        F.array_join(F.array_sort(F.collect_list("loss"))["x"], "").alias("loss"))
    return whole.select("conv_id", "n_turns", F.sha2("own", 256).alias("turns_sha256"),
                        F.length("loss").cast("bigint").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
