"""regdesk: back-office analytics for a share registrar, written as Spark jobs.

The library reconciles payment files against a sharded dividend ledger, scores
walk-in desk agents over reporting periods, cleans phone-system call logs,
computes the walk-in dashboard measures and loads spreadsheets and mailed
reports into tables. Every job is a lazy DataFrame plan; the modules are

* ``functions``  column expressions (parsing, flags, names),
* ``operators``  reusable DataFrame steps (scoring, matching, top-k),
* ``sources``    readers for the tables, CSV reports, workbooks and JDBC,
* ``sinks``      table, partitioned-report and file writers,
* ``plans``      the jobs themselves, one function per query,
* ``streaming``  incremental versions of the refresh jobs.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
