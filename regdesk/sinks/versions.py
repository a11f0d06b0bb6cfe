"""Tables published as versions: a new one is written beside the current one and then takes its place."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY = "number long, version string"


def _newest(spark: SparkSession, root: str):
    try:
        entries = spark.read.schema(ENTRY).parquet(f"{root}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return entries.orderBy(F.col("number").desc()).first()


def stage_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a version that is not yet current; its name."""
    version = f"v-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{root}/{version}")
    return version


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    """Make a staged version the current one. Entries are only ever added, so a stop leaves one or the other."""
    current = _newest(spark, root)
    entry = spark.createDataFrame([(current.number + 1 if current else 0, version)], ENTRY)
    entry.coalesce(1).write.mode("append").parquet(f"{root}/versions")


def read_version(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """A version of the table at ``root``, by default the current one."""
    current = version or _newest(spark, root)
    if current is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return spark.read.parquet(f"{root}/{version or current.version}")
