"""The jobs of this package over a folder of parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from regdesk.llm import (
    embeddings, language, licenses, manifest, packing, pages, pieces, quality, scoring, search, simhash, substring, warc,
)
from regdesk.sources.tables import read_table

DOCUMENTS = "documents"
PAGES = "pages"
EMBEDDINGS = "embeddings"
BENCHMARK = "benchmark"


def rank_file() -> str:
    """Byte-level BPE ranks in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(read_table(spark, folder, DOCUMENTS))


def repeat_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return substring.repeat_report(read_table(spark, folder, DOCUMENTS))


def near_duplicate_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.near_duplicate_report(read_table(spark, folder, DOCUMENTS))


def pack_from(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack(read_table(spark, folder, DOCUMENTS), rank_file())


def language_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return language.language_report(read_table(spark, folder, DOCUMENTS))


def main_text_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return pages.main_text_report(read_table(spark, folder, PAGES))


def archive_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return warc.archive_report(read_table(spark, folder, PAGES))


def near_vector_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return embeddings.near_vector_report(read_table(spark, folder, EMBEDDINGS))


def encode_and_decode_from(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document, and the text that they give back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.decode(pieces.encode(read_table(spark, folder, DOCUMENTS), model), model)


def backoff_scores_from(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.backoff_scores(read_table(spark, folder, DOCUMENTS))


def ranked_search_from(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most."""
    return search.search(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, BENCHMARK))


def manifest_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return manifest.tamper_report(read_table(spark, folder, DOCUMENTS))


def license_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return licenses.license_report(read_table(spark, folder, DOCUMENTS))
