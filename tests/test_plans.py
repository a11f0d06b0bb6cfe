"""Physical plans keep the properties the jobs are designed for: filters and
column pruning at the scan, one scan for all scorecard periods, no join on a
single dividend number, no shuffle of untouched ledger rows."""

import contextlib
import io
import os

from regdesk.plans import calls, mail, reconcile, scorecard
from regdesk.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_scorecards_scan_once_with_pushed_filters(spark):
    text = plan(scorecard.agent_scorecards(read_table(spark, folder(), "walkin_visits")))
    assert text.count("FileScan parquet") == 1
    assert "PushedFilters: [In(username" in text
    assert "visitor_name" not in text.split("ReadSchema:")[1]


def test_call_cleaning_reads_only_needed_columns(spark):
    text = plan(calls.clean_calls(read_table(spark, folder(), "call_legs")))
    schema = text.split("ReadSchema:")[1]
    assert "transcription" not in schema and "call_id" not in schema
    assert text.count("Exchange") == 1


def test_call_measures_shuffle_only_the_columns_they_read(spark):
    legs = read_table(spark, folder(), "call_legs")
    text = plan(calls.extension_call_handling(calls.clean_calls(legs, calls.EXTENSION_CALL_HANDLING_COLUMNS)))
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "ringing" not in schema and "report_file" not in schema
    assert text.count("Exchange") == 2
    # The measure's direction filter joins the cleaning filter before the dedupe shuffle.
    before_shuffle = text.split("Exchange")[-1]
    scan_filter = [line for line in before_shuffle.splitlines() if "Filter (" in line]
    assert scan_filter and "Incoming" in scan_filter[0]


def test_missed_calls_per_desk_need_no_join_back_to_the_calls(spark):
    legs = read_table(spark, folder(), "call_legs")
    text = plan(calls.missed_calls_by_extension(calls.clean_calls(legs, calls.MISSED_CALLS_BY_EXTENSION_COLUMNS)))
    joins = [line for line in text.splitlines() if "Join" in line]
    assert len(joins) == 1 and "row_id" not in joins[0]


def test_ledger_update_prunes_by_dividend_and_keeps_other_rows_local(spark):
    ledger = read_table(spark, folder(), "dividend_ledger")
    staging = read_table(spark, folder(), "payment_staging")
    text = plan(reconcile.apply_payments(ledger, staging, 4))
    assert "PushedFilters: [In(dividend_no" in text
    untouched_branch = text.split("Union")[1].split("+- Project")[0]
    assert "Exchange" not in untouched_branch


def test_routing_needs_no_join_on_the_dividend_number(spark):
    ledger = read_table(spark, folder(), "dividend_ledger")
    staging = read_table(spark, folder(), "payment_staging")
    assert "Join" not in plan(reconcile.route_dividend_shard(ledger, staging))


def test_newest_mail_files_are_chosen_before_contents_are_read(spark):
    messages = read_table(spark, folder(), "mail_messages")
    for job in (mail.latest_per_path, mail.extract_mail_reports):
        text = plan(job(messages))
        assert "SortAggregate" not in text and "BroadcastHashJoin" in text
        scans = [line.split("ReadSchema:")[1] for line in text.splitlines() if "ReadSchema:" in line]
        assert sum("content:binary" in scan for scan in scans) == 1
        shuffles = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
        assert shuffles and not any("content" in line for line in shuffles)


def test_stored_ledger_is_joined_as_it_lies(spark, scratch):
    """Staged payments too large to broadcast are shuffled to the ledger, never the ledger to them."""
    ledger, staging = (read_table(spark, folder(), t) for t in ("dividend_ledger", "payment_staging"))
    stored = reconcile.store_ledger(ledger, "stored_ledger", 8, f"{scratch}/ledger")
    jobs = (reconcile.payment_preview, reconcile.mark_matched, lambda books, file: reconcile.apply_payments(books, file, 4))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in jobs:
            text = plan(job(stored, staging))
            assert "SortMergeJoin" in text and "Bucketed: true" in text
            for branch in text.split("Exchange")[1:]:
                below = branch.split("FileScan parquet")[1].split("[")[0]
                assert "stored_ledger" not in below
            assert sorted(map(str, job(stored, staging).collect())) == sorted(map(str, job(ledger, staging).collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE stored_ledger")
