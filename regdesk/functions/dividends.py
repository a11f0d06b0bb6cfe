"""Reading the dividend number typed into a payment file.

Staged dividend numbers arrive as text such as ``11``, ``11.0``, `` 11 ``,
``XI``, blanks or ``99`` (a dividend with no ledger shard). A number is read
only when the trimmed text is an optionally signed decimal numeral with no
non-zero fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
WHOLE_NUMERAL = r"^[+-]?([0-9]+(\.0*)?|\.0+)\z"

# Reasons a staged row cannot be routed to a ledger shard.
MISSING = "missing"
NOT_A_NUMBER = "not a number"
NOT_WHOLE = "not whole"
NO_SHARD = "no shard"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_divno(c: Column | str) -> Column:
    """The typed dividend number without surrounding spaces."""
    return F.trim(_as_col(c))


def dividend_number(c: Column | str) -> Column:
    """Whole dividend number as ``int``; anything else (fractions, words,
    blanks, NULL, values beyond ``int``) gives NULL."""
    t = trimmed_divno(c)
    whole_part = F.regexp_replace(t, r"\.[0-9]*\z", "")
    whole_part = F.when(whole_part.rlike(r"^[+-]?\z"), F.concat(whole_part, F.lit("0"))).otherwise(whole_part)
    return F.when(t.rlike(WHOLE_NUMERAL), whole_part.try_cast("int"))


def routing_problem(c: Column | str) -> Column:
    """Why the text is not a usable dividend number, before any shard check:
    ``missing``, ``not a number`` or ``not whole``; NULL when it is usable."""
    t = trimmed_divno(c)
    return (
        F.when(t.isNull() | (t == ""), F.lit(MISSING))
        .when(~t.rlike(DECIMAL_NUMERAL), F.lit(NOT_A_NUMBER))
        .when(~t.rlike(WHOLE_NUMERAL), F.lit(NOT_WHOLE))
    )
