"""From raw documents to a training mixture: five stages, each stored before the next.

Language identification drops what has no clear language; exact and near copies
leave one document each; what holds benchmark passages goes; and the rest is drawn to
equal weights for forms, languages and sources, repeating small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfold.llm.decontamination import drop_contaminated
from sparkfold.llm.exact_dedup import drop_exact_copies
from sparkfold.llm.language_id import identify_languages, language_dictionaries
from sparkfold.llm.mixing import mix_documents
from sparkfold.llm.similarity_join import drop_near_copies
from sparkfold.llm.storage import stored
from sparkfold.sources.tables import read_table


def keep_clear_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear; the labels of ``docs`` train the classifier."""
    marked = identify_languages(docs, language_dictionaries(docs))
    return marked.where("not rejected").select(*docs.columns)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_documents(docs)


STAGES = [
    ("language identification", keep_clear_languages),
    ("exact deduplication", keep_one_exact_copy),
    ("near-duplicate join", keep_one_near_copy),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; the result has their columns and ``epoch``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
