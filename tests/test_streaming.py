"""Streaming jobs: input split into files that land in two waves, the stream
restarted from its checkpoint in between; the end result must equal the batch
job over the whole table."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from regdesk.plans import calls, dashboard, mail, reconcile, scorecard
from regdesk.sources.tables import read_table
from regdesk.streaming import calls as stream_calls
from regdesk.streaming import mail as stream_mail
from regdesk.streaming import payments as stream_payments
from regdesk.streaming import visits as stream_visits
from regdesk.streaming.sources import path_stream, run_to_end


def odd_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def land(df, landing, parts, order_col, first_round):
    """Write ``df`` as ``parts`` files by a hash of ``order_col`` (an arbitrary
    arrival order); the first ``first_round`` files land now, the rest later."""
    staged = f"{landing}_all"
    (df.withColumn("_part", F.abs(F.hash(order_col)) % parts)
     .repartition(parts, "_part").write.partitionBy("_part").parquet(staged))
    folders = sorted(d for d in os.listdir(staged) if d.startswith("_part="))
    os.makedirs(landing, exist_ok=True)

    def move(names):
        for i, name in enumerate(names):
            for f in os.listdir(f"{staged}/{name}"):
                if f.endswith(".parquet"):
                    os.link(f"{staged}/{name}/{f}", f"{landing}/{name}-{f}")

    move(folders[:first_round])
    return lambda: move(folders[first_round:])


def rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def run_twice(spark, scratch, table_df, order_col, start, schema=None):
    landing = f"{scratch}/landing"
    rest = land(table_df, landing, 4, order_col, 2)
    schema = schema or table_df.schema
    run_to_end(start(path_stream(spark, landing, schema, 1)))
    rest()
    run_to_end(start(path_stream(spark, landing, schema, 1)))


def test_refresh_scorecard(spark, scratch):
    visits = read_table(spark, odd_folder(), "walkin_visits")
    target, ck = f"{scratch}/cards", f"{scratch}/ck"
    run_twice(spark, scratch, visits, "visit_id",
              lambda s: stream_visits.refresh_scorecard(s, target, ck))
    assert rows(scorecard.read_scorecards(spark, target)) == rows(scorecard.agent_scorecards(visits))
    later = scorecard.DEFAULT_AS_OF + dt.timedelta(days=30, hours=3)
    again = path_stream(spark, f"{scratch}/landing", visits.schema, 1)
    more = visits.limit(50)
    more.write.mode("append").parquet(f"{scratch}/landing")
    run_to_end(stream_visits.refresh_scorecard(again, target, ck, as_of=later))
    expected = scorecard.agent_scorecards(visits.unionByName(spark.createDataFrame(more.collect(), visits.schema)), later)
    assert rows(scorecard.read_scorecards(spark, target)) == rows(expected)


def test_stream_busiest_hours(spark, scratch):
    visits = read_table(spark, odd_folder(), "walkin_visits")
    target, ck = f"{scratch}/hours", f"{scratch}/ck"
    run_twice(spark, scratch, visits, "visit_id",
              lambda s: stream_visits.stream_busiest_hours(s, target, ck))
    assert rows(spark.read.parquet(target)) == rows(dashboard.busiest_hours(visits))


def test_stream_call_volume_counts_resent_rows_once(spark, scratch):
    legs = read_table(spark, odd_folder(), "call_legs")
    resent = legs.unionByName(legs.where(F.col("row_id") % 5 == 0))
    target, ck = f"{scratch}/volume", f"{scratch}/ck"
    run_twice(spark, scratch, resent, "report_file",
              lambda s: stream_calls.stream_call_volume(s, target, ck))
    assert rows(spark.read.parquet(target)) == rows(calls.daily_call_volume(calls.clean_calls(legs)))


def test_call_volume_state_is_small(spark, scratch):
    """A report of 50,000 calls that comes twice counts once, and leaves about a byte a call."""
    # Made-up calls, one a second.
    legs = spark.range(50_000).select(
        F.col("id").alias("row_id"), F.lit("3CX_Report_20250201.csv").alias("report_file"),
        F.date_format(F.timestamp_seconds(F.col("id") + 1_735_718_400), "yyyy-MM-dd HH:mm:ss").alias("call_time"),
        F.lit("0700000001").alias("caller"), F.lit("1001").alias("callee"), F.lit("Inbound").alias("direction"),
        F.lit("Answered").alias("status"), F.lit("00:00:05").alias("ringing"), F.lit("00:01:30").alias("talking"),
        F.lit("Via trunk").alias("details"))
    for _ in range(2):
        legs.coalesce(1).write.mode("append").parquet(f"{scratch}/legs")
        run_to_end(stream_calls.stream_call_volume(path_stream(spark, f"{scratch}/legs", legs.schema), f"{scratch}/out", f"{scratch}/ck"))
    totals = spark.read.parquet(f"{scratch}/out").agg(F.sum("calls"), F.sum("talk_minutes")).first()
    assert tuple(totals) == (50_000, 75_000.0)
    kept = spark.read.format("statestore").load(f"{scratch}/ck")
    assert kept.agg(F.sum(F.length(F.to_json("value")))).first()[0] < 50_000


def test_ids_of_any_size_are_packed():
    ids = np.array([-2**63, -5, 0, 1, 2, 2**63 - 1])
    assert stream_calls.unpack_ids(stream_calls.pack_ids(ids)).tolist() == ids.tolist()


def test_refresh_calls_keeps_newest_report(spark, scratch):
    legs = read_table(spark, odd_folder(), "call_legs")
    target, ck = f"{scratch}/calls", f"{scratch}/ck"
    run_twice(spark, scratch, legs, "report_file",
              lambda s: stream_calls.refresh_calls(s, target, ck))
    dated = legs.withColumn("d", F.to_date(F.regexp_extract("report_file", r"(\d{8})", 1), "yyyyddMM"))
    newest = dated.agg(F.max("d")).first()[0]
    expected = calls.clean_calls(dated.where(F.col("d") == newest).drop("d"))
    assert rows(stream_calls.read_published_calls(spark, target)) == rows(expected)
    incoming = stream_calls.read_published_calls(spark, target, "incoming")
    assert incoming.where(F.col("direction") != "Incoming").count() == 0


def test_stream_mail_reports(spark, scratch):
    messages = read_table(spark, odd_folder(), "mail_messages")
    target, ck = f"{scratch}/mail", f"{scratch}/ck"
    archive = lambda: spark.read.parquet(f"{scratch}/landing")
    run_twice(spark, scratch, messages, "received_ts",
              lambda s: stream_mail.stream_mail_reports(s, archive, target, ck))
    expected = mail.extract_mail_reports(messages)
    got = mail.with_content(stream_mail.read_mail_index(spark, target), messages)
    assert rows(got.select(expected.columns)) == rows(expected)
    for one in expected.collect():
        with open(f"{target}/files/{one['folder']}/{one['file_name']}", "rb") as f:
            assert f.read() == bytes(one["content"])


def test_mail_state_does_not_grow_with_attachments(spark, scratch):
    """The same mails with attachments a thousand times as long leave as much state."""
    sizes = []
    for n, length in enumerate((10, 10_000)):
        root = f"{scratch}/{n}"
        mails = spark.range(40).select(
            F.col("id").alias("message_id"), F.lit("Your Scheduled Call Reports are ready").alias("subject"), F.lit("b").alias("body"),
            F.array(F.struct(F.concat(F.lit("thismonth_01"), F.lpad(F.col("id") % 9, 2, "0"), F.lit("_a.csv")).alias("file_name"),
                             F.repeat(F.hex("id"), length).cast("binary").alias("content"))).alias("attachments"))
        mails.write.parquet(f"{root}/mails")
        archive = lambda: spark.read.parquet(f"{root}/mails")
        run_to_end(stream_mail.stream_mail_reports(path_stream(spark, f"{root}/mails", mails.schema), archive, f"{root}/out", f"{root}/ck"))
        kept = spark.read.format("statestore").load(f"{root}/ck")
        sizes.append(kept.agg(F.sum(F.length(F.to_json("value")))).first()[0])
        with open(f"{root}/out/files/Your Scheduled Call Reports are ready/3CX_Report_20250104.csv", "rb") as f:
            assert f.read() == b"1F" * length
    assert sizes[0] == sizes[1]


def test_stream_payment_matching(spark, scratch):
    ledger = read_table(spark, odd_folder(), "dividend_ledger")
    staging = read_table(spark, odd_folder(), "payment_staging")
    target, ck = f"{scratch}/matched", f"{scratch}/ck"
    run_twice(spark, scratch, staging, "staging_row",
              lambda s: stream_payments.stream_payment_matching(s, ledger, target, ck))
    assert rows(stream_payments.read_matched_stream(spark, target)) == rows(reconcile.payment_preview(ledger, staging))


def test_refresh_calls_from_landed_csv_reports(spark, scratch):
    from regdesk.streaming.sources import call_report_stream

    landing = f"{scratch}/reports"
    os.makedirs(landing)
    # Two made-up daily reports; the newer one lands first, the older one later.
    newer = ("Call Time,From,To,Direction,Status,Ringing,Talking\n"
             "2025-06-26 09:00:00,0700000001,1001,Inbound,Answered,00:00:05,00:01:00\n"
             "2025-06-26 09:10:00,1001,1002,Internal,Answered,00:00:05,00:01:00\n")
    older = ("Call Time,From,To,Direction,Status,Ringing,Talking\n"
             "2025-06-25 09:00:00,0700000003,1001,Inbound,Answered,00:00:05,00:02:00\n")
    with open(f"{landing}/3CX_Report_20252606.csv", "w") as f:
        f.write(newer)
    target, ck = f"{scratch}/calls", f"{scratch}/ck"
    run_to_end(stream_calls.refresh_calls(call_report_stream(spark, landing, 1), target, ck))
    with open(f"{landing}/3CX_Report_20252506.csv", "w") as f:
        f.write(older)
    run_to_end(stream_calls.refresh_calls(call_report_stream(spark, landing, 1), target, ck))
    published = stream_calls.read_published_calls(spark, target).collect()
    assert [(r["caller"], r["direction"], r["talking_min"]) for r in published] == [("0700000001", "Incoming", 1.0)]
