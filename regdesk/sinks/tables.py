"""Whole-table replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the parquet table at ``path`` in full."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for; all
    other partitions stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def store_for_joins(df: DataFrame, table: str, keys: Sequence[str], buckets: int, path: str | None = None) -> DataFrame:
    """Replace catalog table ``table`` by ``df``, bucketed and sorted by ``keys``, and read it.

    Joins and aggregations on exactly ``keys`` then take the table as it lies: only the
    other side is shuffled, into ``buckets`` parts. Choose at least as many as there are
    shuffle partitions, so that joins lose no parallelism.
    """
    writer = df.repartition(buckets, *keys).write.mode("overwrite").bucketBy(buckets, *keys).sortBy(*keys)
    (writer.option("path", path) if path else writer).saveAsTable(table)
    return df.sparkSession.table(table)


def replace_database_table(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None,
                           batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Replace a database table over JDBC, loading in batches of ``batch_size``
    rows from at most ``num_partitions`` parallel connections. Connection
    settings such as user, password and driver come in ``options``."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (out.write.mode("overwrite").format("jdbc")
              .option("url", url).option("dbtable", table).option("batchsize", str(batch_size)))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()
