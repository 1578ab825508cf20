"""Language identification by compression.

A text is compressed with one zstandard dictionary per language, made of raw
excerpts in that language; the language whose dictionary gives the fewest bytes
is the prediction. A prediction whose lead over the next language is narrow is
marked as rejected.
"""

from __future__ import annotations


import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.llm.batches import extend
from sparkfold.sources.tables import read_table

#: The sample of labelled texts that a language's dictionary is made of.
EXCERPTS, EXCERPT_CHARS = 64, 512
#: More labels than this are taken for a column that holds no languages.
MOST_LANGUAGES = 512
PIECE_BYTES = 4096
#: With matches of three bytes, parts of words count; faster levels miss them.
LEVEL = 5
#: Least lead over the next language, as a share of that language's bytes.
LEAST_LEAD = 0.002
UNDETERMINED = "und"


def language_dictionaries(labelled: DataFrame, excerpts: int = EXCERPTS) -> dict[str, bytes]:
    """Raw dictionary content per language from ``labelled`` (text, lang).

    Takes the middle of the ``excerpts`` texts of each language that come first by
    a hash of their text: a bounded sample that covers the whole table. Rows with
    a null text or lang are left out.
    """
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - EXCERPT_CHARS) / 2)).cast("int")
    rows = labelled.where("text is not null and lang is not null").select(
        "lang", F.xxhash64("text").alias("place"),
        F.substring(F.col("text"), middle, F.lit(EXCERPT_CHARS)).alias("excerpt")).distinct()
    order = Window.partitionBy("lang").orderBy("place", "excerpt")
    chosen = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= excerpts)
    if len(chosen.select("lang").distinct().limit(MOST_LANGUAGES + 1).collect()) > MOST_LANGUAGES:
        raise ValueError(f"lang has more than {MOST_LANGUAGES} values")
    texts: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "n").collect():
        texts.setdefault(row["lang"], []).append(row["excerpt"].lower())
    return {lang: "\n".join(found).encode() for lang, found in texts.items()}


def compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    """A compressor per language, ready to encode short pieces."""
    made = {}
    for lang, content in sorted(dictionaries.items()):
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=PIECE_BYTES, dict_size=len(content), min_match=3,
            write_content_size=False, write_dict_id=False)
        primed = zstandard.ZstdCompressionDict(content.ljust(8), zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(compression_params=settings)
        made[lang] = zstandard.ZstdCompressor(dict_data=primed, compression_params=settings)
    return made


def classify(text: str | None, encoders: dict[str, zstandard.ZstdCompressor]) -> tuple:
    """(language, score, rejected) of one whole text."""
    if not text or not encoders or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, True
    data = text.lower().encode()
    pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    sizes = {lang: sum(len(encoder.compress(piece)) for piece in pieces)
             for lang, encoder in encoders.items()}
    best = min(sizes, key=lambda lang: (sizes[lang], lang))
    rest = [size for lang, size in sizes.items() if lang != best]
    if not rest:
        return best, 1.0, False
    lead = min(rest) - sizes[best]
    score = 1 / (1 + sum(2.0 ** -min(60, size - sizes[best]) for size in rest))
    return best, score, lead < LEAST_LEAD * min(rest)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and rejected, from the column ``text`` alone.

    A text that is null or has no letter is ``und``, with score 0, and rejected.
    Ties go to the language that sorts first, and are rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)
    ready: dict = {}

    def predict(batch: pa.RecordBatch) -> list:
        if "encoders" not in ready:
            ready["encoders"] = compressors(shared.value)
        found = [classify(text.as_py(), ready["encoders"]) for text in batch.column("text")]
        return [list(column) for column in zip(*found, strict=True)] if found else [[], [], []]

    return extend(docs, "lang_pred string, score double, rejected boolean", predict)


def held_out(parts: int, part: int):
    """Whether a document is in the given of ``parts`` folds, by a checksum of its id."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))
    return F.coalesce(fold == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    dictionaries = language_dictionaries(docs.where(~held_out(4, 2)))
    return (identify_languages(docs.select("doc_id", "text", held_out(4, 2).alias("held_out")),
                               dictionaries)
            .select("doc_id", "held_out", "lang_pred", "score", "rejected"))
