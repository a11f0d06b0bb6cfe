"""Top-k reports: the k most frequent values of a key, ranked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(counts: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    """The ``k`` rows of ``counts`` with the largest ``measure``, ties broken by
    ``key`` ascending, numbered 1..k in ``rank``.

    ``orderBy(...).limit(k)`` plans as a take-ordered step: every task keeps
    only its own best ``k`` rows, so the final step sees at most
    ``k x tasks`` rows whatever the number of keys.
    """
    order = [F.col(measure).desc(), F.col(key).asc()]
    best = counts.orderBy(*order).limit(k)
    ranked = Window.orderBy(*order)
    return best.select(F.row_number().over(ranked).cast("int").alias("rank"), "*")


def top_k_counts(df: DataFrame, key: str, k: int, measure: str = "visits",
                 extra_aggs: list[Column] | None = None) -> DataFrame:
    """Count rows per non-null ``key`` (partially aggregated before the shuffle)
    and keep the ``k`` most frequent keys."""
    counts = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.count(F.lit(1)).alias(measure), *(extra_aggs or [])))
    return top_k(counts, key, measure, k)
