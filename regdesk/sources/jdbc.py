"""Tables of a relational database, read in parallel slices.

``read_table_slices`` splits the read on a numeric or date column into
``num_partitions`` ranges, one query per task, so no single connection pulls the
whole table; filters and the selected columns are pushed into each query.
``copy_table`` lands such a read as a parquet table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table_slices(spark: SparkSession, url: str, table: str, partition_column: str,
                      lower_bound, upper_bound, num_partitions: int,
                      options: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` (or a ``(SELECT ...) AS t`` subquery) over JDBC in slices.
    Connection settings such as user, password and driver come in ``options``."""
    reader = (spark.read.format("jdbc")
              .option("url", url).option("dbtable", table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions))
              .option("fetchsize", "10000"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def copy_table(source: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    """Land a database read as a parquet table, replaced in full."""
    writer = source.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
