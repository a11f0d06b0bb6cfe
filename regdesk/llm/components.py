"""Connected components of a link table, as Spark jobs.

Alternates two steps until nothing changes: every node tells its larger
neighbours of the smallest one it knows, then its smaller ones. Chains shrink by
about half a round, so rounds grow with the logarithm of a component's width.
Each round is written under the shared checkpoint folder: a lost executor costs
one round at most, and nothing is gathered on the driver but a row count and
checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regdesk.session import work_folder


def _tell(links: DataFrame) -> DataFrame:
    """``links`` (a, b): for each a, link each of its b and a itself to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of ids, any
    order, repeats allowed); component is the smallest id reachable. Links with
    a null end, and links of a node to itself, say nothing."""
    spark, (x, y) = links.sparkSession, links.columns
    folder = work_folder(spark, "components")
    edges = links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where(
        F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col(x) != F.col(y))).distinct()
    before, turn = None, 0
    while True:
        path = f"{folder}/{turn}"
        edges.write.parquet(path)
        edges = spark.read.schema("a long, b long").parquet(path)
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before or not now[0]:
            # Every node but a component's smallest now has one link, to that one.
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b")).distinct()
        before, turn = now, turn + 1
        both = edges.union(edges.select("b", "a"))
        large = _tell(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        told = _tell(large)
        edges = told.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))
        ).alias("e")).select("e.*").where("a > b").distinct()
