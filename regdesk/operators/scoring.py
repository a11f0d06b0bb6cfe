"""Weighted min-max scoring of desk agents.

The input is already aggregated to one row per (group, agent), so the windows
here run over at most one row per allowlisted agent in each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regdesk.functions.times import round_half_even

# Score weights: waiting time, serving time (both lower is better) and resolved cases.
WAIT_WEIGHT = 0.2
SERVE_WEIGHT = 0.3
CASES_WEIGHT = 0.5

SCORE_COLUMNS = ["username", "avg_waiting_time", "avg_serving_time", "resolved_cases", "score", "rank"]
SCORE_SCHEMA = ("username string, avg_waiting_time double, avg_serving_time double, resolved_cases bigint, "
                "score double, rank int")


def min_max_norm(x: Column, lo: Column, hi: Column, invert: bool) -> Column:
    """``(x - lo) / (hi - lo)``, or ``1 - that`` when inverted; 1 when ``hi = lo``."""
    norm = (x - lo) / (hi - lo)
    return F.when(hi == lo, F.lit(1.0)).otherwise(F.lit(1.0) - norm if invert else norm)


def weighted_score(wait_norm: Column, serve_norm: Column, cases_norm: Column) -> Column:
    """``100 x (0.2 wait + 0.3 serve + 0.5 cases)`` on normalised values,
    rounded half-even to 2 places."""
    raw = (F.lit(WAIT_WEIGHT) * wait_norm + F.lit(SERVE_WEIGHT) * serve_norm
           + F.lit(CASES_WEIGHT) * cases_norm) * 100.0
    return round_half_even(raw, 2)


def score_agents(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score and rank agents within each group of ``by``.

    ``stats`` holds one row per (``by``, ``username``) with ``avg_wait``,
    ``avg_serve`` (unrounded means) and ``resolved_cases``. The score uses the
    unrounded means; the published means are rounded half-even to 2 places.
    """
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    cases = F.col("resolved_cases").cast("double")
    wait = min_max_norm(F.col("avg_wait"), F.min("avg_wait").over(group),
                        F.max("avg_wait").over(group), invert=True)
    serve = min_max_norm(F.col("avg_serve"), F.min("avg_serve").over(group),
                         F.max("avg_serve").over(group), invert=True)
    done = min_max_norm(cases, F.min(cases).over(group), F.max(cases).over(group), invert=False)
    scored = stats.withColumn("score", weighted_score(wait, serve, done))
    order = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy(
        F.col("score").desc(), F.col("username").asc())
    return scored.select(
        *by,
        "username",
        round_half_even("avg_wait", 2).alias("avg_waiting_time"),
        round_half_even("avg_serve", 2).alias("avg_serving_time"),
        F.col("resolved_cases").cast("bigint").alias("resolved_cases"),
        "score",
        F.row_number().over(order).cast("int").alias("rank"),
    )
