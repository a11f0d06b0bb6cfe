"""Approximate measures and report exports checked against exact brute force."""

import math
import os

from pyspark.sql import functions as F

from regdesk.functions.text import fold_text
from regdesk.plans import calls, dashboard, exports, scorecard
from regdesk.sources.tables import read_table


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def within(approx, exact):
    if exact < 100:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


def test_distinct_visitors_approx(spark):
    for scale in ("odd", "sf0.01"):
        visits = read_table(spark, folder(scale), "walkin_visits")
        exact = {r[0]: r[1] for r in visits.groupBy(F.trunc(F.to_date("daily_date"), "month"))
                 .agg(F.countDistinct(fold_text("visitor_name"))).collect()}
        approx = {r[0]: r[1] for r in dashboard.distinct_visitors_approx(visits).collect()}
        assert set(approx) == {m for m, n in exact.items() if n > 0}
        assert all(within(approx[m], exact[m]) for m in approx)


def test_distinct_visitors_approx_large_month(spark):
    # Made-up visitor names, many distinct ones in one month.
    names = spark.range(0, 50000).select(
        F.lit("2024-03-05 00:00:00").cast("timestamp_ntz").alias("daily_date"),
        F.concat(F.lit("Holder "), (F.col("id") % 23000).cast("string")).alias("visitor_name"))
    got = dashboard.distinct_visitors_approx(names).first()["visitors_approx"]
    assert within(got, 23000)


def test_distinct_callers_approx(spark):
    for scale in ("odd", "sf0.01"):
        clean = calls.clean_calls(read_table(spark, folder(scale), "call_legs"))
        incoming = clean.where((F.col("direction") == "Incoming") & F.col("caller").isNotNull())
        exact = {r[0]: r[1] for r in incoming.groupBy("call_date").agg(F.countDistinct("caller")).collect()}
        approx = {r[0]: r[1] for r in calls.distinct_callers_approx(clean).collect()}
        assert set(approx) == set(exact)
        assert all(within(approx[d], exact[d]) for d in approx)


def test_wait_time_quantiles_against_exact_ranks(spark):
    for scale in ("odd", "sf0.01"):
        visits = read_table(spark, folder(scale), "walkin_visits")
        kept = scorecard.kept_visits(visits).select("username", "wait_min").toPandas()
        got = {r["username"]: r for r in scorecard.wait_time_quantiles(visits).collect()}
        assert set(got) == set(kept["username"])
        for user, group in kept.groupby("username"):
            values = sorted(group["wait_min"])
            n = len(values)
            row = got[user]
            assert row["n"] == n
            for p, v in ((0.5, row["p50"]), (0.9, row["p90"])):
                target = math.ceil(p * n)
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_scorecard_reports_hold_the_scorecards(spark):
    visits = read_table(spark, folder("odd"), "walkin_visits")
    cards = scorecard.agent_scorecards(visits)
    back = exports.export_scorecard_reports_from(spark, folder("odd"))
    assert back.count() == cards.count()
    want = {(r["period"], r["username"], r["score"]) for r in cards.collect()}
    got = {(r["period"], r["username"], r["score"]) for r in back.collect()}
    assert got == want


def test_preview_sections(spark):
    back = exports.export_preview_sections_from(spark, folder("odd"))
    sections = {r[0]: r[1] for r in back.groupBy("sheet_name").count().collect()}
    assert sections["All"] == sections["Matched"] + sections["Unmatched"]
