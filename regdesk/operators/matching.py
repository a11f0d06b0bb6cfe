"""Matching staged payment rows to the dividend ledger.

A staging row matches a ledger row when ``sno = shareholder_no`` and its parsed
dividend number equals ``dividend_no``; a NULL ``sno`` or no dividend number
never matches. Matching is on ``dividend_no``; ``shard_no`` only says where a
row is stored, and is used to decide which shards a run rewrites.

Every step joins staging against a pre-aggregated, unique-keyed view of the
ledger (the staged keys it holds, with their number of ledger rows), so the
ledger itself is never shuffled by a staging-side join. Rows that can never
match (NULL keys) skip the join altogether instead of piling into the one
partition that NULL keys hash to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regdesk.functions.dividends import dividend_number

MATCHED = "Matched"
UNMATCHED = "Unmatched"
# Most staged dividend numbers turned into a literal filter; beyond it, joins do the pruning.
MAX_LITERAL_SHARDS = 10_000

STAGING_KEY = ["sno", "dividend_no"]


def preview_sheets() -> dict[str, Column]:
    """Sheets of a preview workbook, and the rows on each."""
    return {status: F.col("match_status") == status for status in (MATCHED, UNMATCHED)} | {"All": F.lit(True)}


def with_dividend_no(staging: DataFrame) -> DataFrame:
    """Staging rows with their parsed dividend number, NULL when unreadable."""
    return staging.withColumn("dividend_no", dividend_number("divno"))


def _joinable(keyed: DataFrame) -> Column:
    return F.col("sno").isNotNull() & F.col("dividend_no").isNotNull()


def staged_dividends(keyed: DataFrame) -> DataFrame:
    """Distinct dividend numbers named by staging rows."""
    return keyed.where(F.col("dividend_no").isNotNull()).select("dividend_no").distinct()


def named_dividend_list(keyed: DataFrame, limit: int = MAX_LITERAL_SHARDS) -> list[int] | None:
    """The staged dividend numbers as a driver-side list when there are at most
    ``limit`` of them (the usual case: a payment file names a few dividends),
    else ``None``. Only this short list ever reaches the driver."""
    rows = staged_dividends(keyed).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r["dividend_no"] for r in rows)


def split_by_staged_dividends(ledger: DataFrame, keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ledger rows of the staged dividend numbers, all other rows). With a short
    list the split is a literal ``dividend_no IN (...)`` filter that reaches the
    parquet scan and skips row groups of other dividends; otherwise a semi and
    an anti join."""
    numbers = named_dividend_list(keyed)
    if numbers is not None:
        inside = F.col("dividend_no").isin(numbers) if numbers else F.lit(False)
        return ledger.where(inside), ledger.where(~F.coalesce(inside, F.lit(False)))
    named = staged_dividends(keyed)
    return ledger.join(named, "dividend_no", "left_semi"), ledger.join(named, "dividend_no", "left_anti")


def staged_ledger_rows(ledger: DataFrame, keyed: DataFrame) -> DataFrame:
    """Ledger rows of the shards that staged dividend numbers name. A short list
    of numbers becomes a literal ``shard_no IN (...)`` filter, which prunes the
    partitions of a ledger partitioned by ``shard_no`` before anything is read;
    a long one becomes a semi join on ``shard_no``."""
    numbers = named_dividend_list(keyed)
    if numbers is not None:
        return ledger.where(F.col("shard_no").isin(numbers) if numbers else F.lit(False))
    named = staged_dividends(keyed).withColumnRenamed("dividend_no", "shard_no")
    return ledger.join(named, "shard_no", "left_semi")


def ledger_hits(ledger: DataFrame, keyed: DataFrame) -> DataFrame:
    """Ledger rows (repeats kept) that match at least one staging row. The
    distinct staged keys are the small side of a semi join, and only rows of the
    staged dividend numbers are read."""
    touched, _ = split_by_staged_dividends(ledger, keyed)
    keys = (keyed.where(_joinable(keyed))
            .select(F.col("sno").alias("shareholder_no"), "dividend_no").distinct())
    return touched.join(keys, ["shareholder_no", "dividend_no"], "left_semi")


def matched_key_counts(ledger: DataFrame, keyed: DataFrame) -> DataFrame:
    """``(sno, dividend_no, ledger_rows)`` for every staged key the ledger holds."""
    return (ledger_hits(ledger, keyed)
            .groupBy(F.col("shareholder_no").alias("sno"), "dividend_no")
            .agg(F.count(F.lit(1)).alias("ledger_rows")))


def with_ledger_rows(ledger: DataFrame, keyed: DataFrame) -> DataFrame:
    """Staging rows with ``ledger_rows`` (NULL when nothing matches)."""
    counts = matched_key_counts(ledger, keyed)
    joinable = keyed.where(_joinable(keyed)).join(counts, STAGING_KEY, "left")
    never = keyed.where(~_joinable(keyed)).withColumn("ledger_rows", F.lit(None).cast("bigint"))
    return joinable.unionByName(never)


def preview(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Every staging row once per matching ledger row as ``Matched``, or once as
    ``Unmatched``; staging columns unchanged plus ``dividend_no`` and
    ``match_status``."""
    keyed = with_dividend_no(staging)
    rows = with_ledger_rows(ledger, keyed)
    status = F.when(F.col("ledger_rows").isNull(), F.lit(UNMATCHED)).otherwise(F.lit(MATCHED))
    copies = F.coalesce(F.col("ledger_rows"), F.lit(1)).cast("int")
    return rows.select(*staging.columns, "dividend_no",
                       F.explode(F.array_repeat(status, copies)).alias("match_status"))


def matched_rows(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """The ``Matched`` rows of the preview."""
    keyed = with_dividend_no(staging)
    rows = keyed.where(_joinable(keyed)).join(matched_key_counts(ledger, keyed), STAGING_KEY)
    return rows.select(*staging.columns, "dividend_no", F.explode(
        F.array_repeat(F.lit(MATCHED), F.col("ledger_rows").cast("int"))).alias("match_status"))


def unmatched_rows(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """The ``Unmatched`` rows of the preview."""
    keyed = with_dividend_no(staging)
    hits = ledger_hits(ledger, keyed).select(F.col("shareholder_no").alias("sno"), "dividend_no")
    rows = keyed.where(_joinable(keyed)).join(hits, STAGING_KEY, "left_anti").unionByName(keyed.where(~_joinable(keyed)))
    return rows.select(*staging.columns, "dividend_no", F.lit(UNMATCHED).alias("match_status"))


def mark_matched(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Staging with ``matched = 1`` on rows that match; the rest keep their value."""
    rows = with_ledger_rows(ledger, with_dividend_no(staging))
    marked = F.when(F.col("ledger_rows").isNotNull(), F.lit(1)).otherwise(F.col("matched"))
    return rows.select(*[marked.cast("int").alias(c) if c == "matched" else F.col(c)
                         for c in staging.columns])


# Ledger columns each update profile sets on matched rows.
PROFILES = {
    "full": ("payment_date", "method_code", "paid"),
    "keep_method": ("payment_date", "paid"),
    "keep_paid": ("payment_date", "method_code"),
}


class DuplicatePaymentsError(ValueError):
    """A payment file stages one holder and dividend more than once."""


def apply_payments(ledger: DataFrame, staging: DataFrame, method_code: int | None,
                   profile: str = "full", duplicates: str = "latest", mark: str | None = None) -> DataFrame:
    """The ledger after payment: every row that some staging row matches gets
    the latest staged ``pay_date`` (NULL only when all are NULL) and, as the
    profile says, ``method_code`` and ``paid = 1``. Other rows are unchanged.

    Staging is first reduced to one row per key. Only ledger rows of the staged
    dividend numbers take part in the join; all other rows pass through
    untouched, without a shuffle.

    ``duplicates`` says what to do when a holder and dividend are staged more
    than once: ``"latest"`` takes the latest payment date, ``"fail"`` raises
    :class:`DuplicatePaymentsError` before anything is computed. ``mark`` names a
    further column that says whether a payment matches the row.
    """
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {sorted(PROFILES)}")
    sets = PROFILES[profile]
    if "method_code" in sets and method_code is None:
        raise ValueError(f"profile {profile!r} needs a method code")
    if duplicates not in ("latest", "fail"):
        raise ValueError(f"duplicates must be 'latest' or 'fail', not {duplicates!r}")
    keyed = with_dividend_no(staging)
    per_key = (keyed.where(_joinable(keyed))
               .groupBy(F.col("sno").alias("shareholder_no"), "dividend_no")
               .agg(F.max("pay_date").alias("_new_date"), F.count(F.lit(1)).alias("_staged")))
    if duplicates == "fail" and not per_key.where(F.col("_staged") > 1).isEmpty():
        raise DuplicatePaymentsError("holder and dividend staged more than once; see duplicate_staging_keys")
    updates = per_key.drop("_staged").withColumn("_hit", F.lit(True))
    touched, untouched = split_by_staged_dividends(ledger, keyed)
    joined = touched.join(updates, ["shareholder_no", "dividend_no"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    new_values = {
        "payment_date": F.col("_new_date"),
        "method_code": F.lit(method_code).cast("int"),
        "paid": F.lit(1),
    }
    columns = []
    for c in ledger.columns:
        if c in sets:
            columns.append(F.when(hit, new_values[c]).otherwise(F.col(c)).cast(ledger.schema[c].dataType).alias(c))
        else:
            columns.append(F.col(c))
    if mark:
        columns.append(hit.alias(mark))
        untouched = untouched.withColumn(mark, F.lit(False))
    return untouched.unionByName(joined.select(*columns))
