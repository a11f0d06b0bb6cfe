"""Catalogue of the jobs that run over a folder of the registrar's tables.

Each entry maps a job name to its ``(spark, folder) -> DataFrame`` function;
``python -m regdesk`` runs one and writes its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from regdesk.plans import (
    call_history, calls, dashboard, exports, ledger_reports, mail, reconcile, scorecard, staging, uploads,
)
from regdesk.streaming import calls as stream_calls
from regdesk.streaming import mail as stream_mail
from regdesk.streaming import payments as stream_payments
from regdesk.streaming import visits as stream_visits

Job = Callable[[SparkSession, str], DataFrame]


def _plan_jobs(module) -> dict[str, Job]:
    return {name[: -len("_from")]: getattr(module, name)
            for name in dir(module) if name.endswith("_from") and callable(getattr(module, name))}


def catalogue() -> dict[str, Job]:
    """Every job by name."""
    jobs: dict[str, Job] = {}
    for module in (scorecard, dashboard, calls, reconcile, mail, staging, exports,
                   ledger_reports, uploads, call_history,
                   stream_visits, stream_calls, stream_mail, stream_payments):
        jobs.update(_plan_jobs(module))
    return dict(sorted(jobs.items()))
