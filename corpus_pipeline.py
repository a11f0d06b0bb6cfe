"""From raw documents to packed training sequences.

Each stage reads what the one before wrote: documents that break the quality rules
go, then those in no known language, then all but one of each group of near copies;
passages that repeat an earlier one are cut from the rest, and what is left is
tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regdesk.llm import language, packing, quality, simhash, substring
from regdesk.llm.queries import DOCUMENTS, rank_file
from regdesk.session import work_folder
from regdesk.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.of_good_quality(docs)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.in_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.first_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return substring.without_repeats(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, rank_file())


STAGES = [
    ("quality rules", quality_rules),
    ("language", known_language),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``; each one's result is written and read again."""
    folder, docs = work_folder(spark, "corpus"), read_table(spark, sf_dir, DOCUMENTS)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
