"""The command line runs a job over a folder and writes its result."""

import os

from regdesk.__main__ import main
from regdesk.jobs import catalogue


def test_catalogue_lists_every_folder_job():
    jobs = catalogue()
    assert {"agent_scorecards", "clean_calls", "reconcile_payments", "refresh_calls",
            "extract_mail_reports", "import_staging"} <= set(jobs)


def test_run_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "busiest_counters")
    assert main(["run", "busiest_counters", "--tables", os.path.join(os.environ["TEST_DATA_DIR"], "odd"),
                 "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5
