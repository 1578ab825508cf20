"""Personal data in texts: patterns, word lists and context vote on each candidate.

No labels are needed. How far each labeler can be trusted is estimated by
expectation-maximisation from where they agree, and a span classifier is then
trained on the resulting probabilities. Spans that match a kind's full definition
are always reported; looser candidates only if the classifier accepts them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.storage import stored
from sparkfold.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Full definitions. Quantifiers are possessive and a match starts where a run of its
#: characters does, or where the last match ended, so long runs take linear time.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
              r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Candidates that a full definition does not cover.
LOOSE = {
    "email": (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]) ?[a-z0-9-]{1,64}+"
              r"(?: ?(?:\.|\(dot\)|\[dot\]) ?[a-z0-9-]{1,64}+){1,4}+"),
    "card": r"(?<![0-9])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9])",
    "phone": r"(?<![0-9+.)-])(?<![0-9+)] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
#: Characters without which a text can't match.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
#: Endings of mail domains, first digits of cards, first parts of addresses not in use, area codes.
GAZETTEER = {
    "email": r"(?i)(com|org|net|edu|gov|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|10\.|127\.|22[4-9]|2[3-5][0-9])",
    "card": r"^(4|5[1-5]|2[2-7]|34|37|35|6011|65)",
    "phone": r"^(\+(1|2[07]|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|\(?[2-9])",
}
#: Words shortly before a span that speak for it, and words that speak against any kind.
FOR = {"email": "mail|contact|write|from|to", "ip": "ip|host|server|address|client",
       "card": "card|visa|credit|debit|payment", "phone": "phone|call|tel|mobile|fax|contact"}
AGAINST = "version|isbn|order|invoice|article|part|serial|page"
CONTEXT_CHARS, ACCEPTED, ROUNDS = 32, 0.9, 50
BLOCK_SPANS = 256
LABELERS = ("pattern", "gazetteer", "context", "shape")
# Columns used on the way; the names leave those of the caller alone.
FOUND, BASE = "personal_data_found", "personal_data_base"
SPANS = "array<struct<kind:int,start:int,end:int,base:boolean,votes:string>>"


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, as an array of (start, value, before), in code points.

    ``before`` holds the last characters in front of the match. An array that grows is copied
    at each step, so spans are gathered in blocks: a text may hold very many.
    """
    empty = F.array().cast("array<struct<start:int,value:string,before:string>>")

    def add(done: Column, pair: Column) -> Column:
        at, before = done["at"] + F.length(pair["piece"]), _latest(F.concat(done["before"], pair["piece"]))
        span = F.struct(at.alias("start"), pair["value"].alias("value"), before.alias("before"))
        return F.when(pair["value"].isNull(), done).otherwise(F.struct(
            (at + F.length(pair["value"])).alias("at"),
            _latest(F.concat(done["before"], pair["piece"], pair["value"])).alias("before"),
            F.concat(done["spans"], F.array(span)).alias("spans")))

    def in_blocks(pairs: Column) -> Column:
        def add_block(done: Column, first: Column) -> Column:
            start = F.struct(done["at"].alias("at"), done["before"].alias("before"), empty.alias("spans"))
            return F.aggregate(F.slice(pairs, first, F.lit(BLOCK_SPANS)), start, add, lambda block: F.struct(
                block["at"].alias("at"), block["before"].alias("before"),
                F.concat(done["blocks"], F.array(block["spans"])).alias("blocks")))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array(empty).alias("blocks"))
        firsts = F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK_SPANS))
        return F.flatten(F.aggregate(firsts, start, add_block)["blocks"])

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("piece"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    # as an argument, the list of pairs is computed once and not for each block
    return F.transform(F.array(pairs), in_blocks)[0]


def _latest(text: Column) -> Column:
    return F.right(text, F.lit(CONTEXT_CHARS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number holds."""
    def weight(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    each = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), weight)
    return F.aggregate(each, F.lit(0), lambda total, x: total + x) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    """What a match of the kind's pattern must also fulfil."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & passes_luhn(_digits(value))
    return F.length(_digits(value)).between(8, 15) if kind == "phone" else F.lit(True)


def _candidates(text: Column, kind: str, pattern: str, full: bool) -> Column:
    """Spans of one pattern with the labelers' votes: 1 for, 0 against, 2 no opinion."""
    def describe(span: Column) -> Column:
        value, start = span["value"], span["start"]
        before = F.lower(span["before"])
        context = (F.when(before.rlike(rf"\b({AGAINST})\b"), 0)
                   .when(before.rlike(rf"\b({FOR[kind]})\b"), 1).otherwise(2))
        known = F.when(_digits(value) == "" if kind != "email" else F.lit(False), 2).when(
            (_digits(value) if kind == "card" else value).rlike(GAZETTEER[kind]), 1).otherwise(0)
        varied = F.size(F.array_distinct(F.split(value, "(?!^)(?!$)"))) >= 5
        valid = (_is_valid(kind, value) if full
                 else passes_luhn(_digits(value)) if kind == "card" else F.lit(True))
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"),
                        (start + F.length(value)).alias("end"), (valid & F.lit(full)).alias("base"),
                        F.concat(valid.cast("int").cast("string"), known.cast("string"),
                                 context.cast("string"), varied.cast("int").cast("string")).alias("votes"))
    return F.transform(find_spans(text, pattern), describe)


def candidate_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with :data:`FOUND`, its candidates by kind and start, in place of ``text``."""
    nothing = F.array().cast(SPANS)
    text = F.col("text")
    has_digit = text.rlike("[0-9]")
    columns = []
    for kind in KINDS:
        may = text.contains(HINTS[kind]) if HINTS[kind] else F.lit(True)
        columns.append(F.when(may & (F.lit(True) if kind == "email" else has_digit),
                              _candidates(text, kind, PATTERNS[kind], True)).otherwise(nothing))
    for kind, pattern in LOOSE.items():
        columns.append(F.when(text.rlike(pattern), _candidates(text, kind, pattern, False))
                       .otherwise(nothing))
    return docs.withColumn(FOUND, F.array_sort(F.concat(*columns))).drop("text")


def estimate_truth(patterns: list[tuple[int, str, int]]) -> list[float]:
    """The probability that spans with a pattern of votes are real, by expectation-maximisation.

    ``patterns`` holds (kind, votes, count). Each labeler has a rate per vote for real
    and for false spans; each kind has its own share of real ones. Starts from the
    majority of votes.
    """
    belief = [(v.count("1") + 0.5) / (v.count("1") + v.count("0") + 1) for _, v, _ in patterns]
    for _ in range(ROUNDS):
        share, rates = {}, {}
        for (kind, votes, n), p in zip(patterns, belief, strict=True):
            for real, weight in ((1, p * n), (0, (1 - p) * n)):
                share[kind, real] = share.get((kind, real), 1) + weight
                for labeler, vote in enumerate(votes):
                    key = labeler, vote, real
                    rates[key] = rates.get(key, 1) + weight
                    rates[labeler, real] = rates.get((labeler, real), 3) + weight
        belief = []
        for kind, votes, _ in patterns:
            odds = math.log(share[kind, 1] / share[kind, 0]) + sum(
                math.log(rates[i, v, 1] / rates[i, 1]) - math.log(rates[i, v, 0] / rates[i, 0])
                for i, v in enumerate(votes))
            belief.append(1 / (1 + math.exp(-max(-30, min(30, odds)))))
    return belief


def _features(span: Column) -> list[Column]:
    """What the classifier sees of a span, as names of feature values."""
    length = F.least(F.floor((span["end"] - span["start"]) / 4), F.lit(8))
    votes = [F.concat(F.lit(f"{name}="), F.substring(span["votes"], i + 1, 1))
             for i, name in enumerate(LABELERS)]
    return [F.concat(F.lit("kind="), span["kind"]),
            F.concat(F.lit("length="), span["kind"], F.lit(","), length), *votes]


def train_classifier(candidates: DataFrame):
    """A function from a span to its log-odds of being real, or None without candidates.

    A naive Bayes classifier over span features, trained on the estimated truth.
    Only counts per pattern of votes and per feature value reach the driver; both are
    bounded by the number of kinds, labelers and lengths.
    """
    spans = candidates.select(F.explode(FOUND).alias("span"))
    grouped = spans.groupBy(F.col("span.kind").alias("kind"), F.col("span.votes").alias("votes"),
                            F.concat_ws(" ", *_features(F.col("span"))).alias("features"))
    rows = grouped.agg(F.count("*").alias("n")).collect()
    if not rows:
        return None
    belief = estimate_truth([(row["kind"], row["votes"], row["n"]) for row in rows])
    weights, real, false = {}, 1.0, 1.0
    for row, p in zip(rows, belief, strict=True):
        real, false = real + p * row["n"], false + (1 - p) * row["n"]
        for feature in row["features"].split(" "):
            yes, no = weights.get(feature, (1.0, 1.0))
            weights[feature] = yes + p * row["n"], no + (1 - p) * row["n"]
    odds = {f: math.log(yes / real) - math.log(no / false) for f, (yes, no) in weights.items()}
    table = F.create_map(*[F.lit(x) for pair in sorted(odds.items()) for x in pair])
    return lambda span: sum((table[feature] for feature in _features(span)),
                            F.lit(math.log(real / false)))


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with n_email, n_ip, n_card, n_phone, base_sha256 and spans.

    ``spans`` lists kind:start:end by kind and start, in code points, the end exclusive;
    the counts and ``base_sha256``, the digest of their list, cover the spans that
    fulfil a full definition. A span found only by a looser pattern never overlaps
    one of those. Null counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    candidates = stored(candidate_spans(docs.withColumn("text", text)), "personal-data")
    log_odds = train_classifier(candidates)
    base = F.filter(FOUND, lambda x: x["base"])
    least = math.log(ACCEPTED / (1 - ACCEPTED))

    def accepted(x: Column) -> Column:
        apart = ~F.exists(F.col(BASE), lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
        sure = log_odds(x) >= least if log_odds else F.lit(False)
        return x["base"] | ((F.substring(x["votes"], 1, 1) == "1") & sure & apart)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1), x["start"], x["end"])), ",")

    marked = candidates.withColumn(BASE, base)
    kinds = F.transform(BASE, lambda x: x["kind"])
    counts = {f"n_{kind}": F.size(kinds).cast("bigint") - F.size(F.array_remove(kinds, i))
              for i, kind in enumerate(KINDS)}
    return marked.withColumns({**counts, "base_sha256": F.sha2(listed(F.col(BASE)), 256),
                               "spans": listed(F.filter(FOUND, accepted))}).drop(FOUND, BASE)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold mail and network addresses, card and phone numbers."""
    return mark_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
