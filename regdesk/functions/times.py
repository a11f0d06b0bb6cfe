"""Parsing of the text times and durations found in visit and call tables.

Every parser checks the exact shape of the text with a regular expression and
only then converts it, so that Spark's lenient casts never accept text that the
formats do not allow. Invalid values, impossible dates included, become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Visit times: ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``, optionally
# with one to six fraction digits, or day-first ``dd/MM/yyyy HH:mm``.
ISO_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
DAY_FIRST_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"
# Call times: ``yyyy-MM-dd HH:mm:ss`` only.
CALL_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Durations ``H:MM:SS``: hours of any length, minutes and seconds below 60.
DURATION_SHAPE = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])\z"
# Time of day ``HH:mm:ss``.
TIME_OF_DAY_SHAPE = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_visit_time(c: Column | str) -> Column:
    """Visit time text to ``timestamp_ntz``; any other text gives NULL."""
    c = _as_col(c)
    day_first = F.concat(
        F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"),
        F.substring(c, 1, 2), F.lit(" "), F.substring(c, 12, 5), F.lit(":00"),
    )
    return (
        F.when(c.rlike(ISO_TIME_SHAPE), c.try_cast("timestamp_ntz"))
        .when(c.rlike(DAY_FIRST_TIME_SHAPE), day_first.try_cast("timestamp_ntz"))
    )


def parse_call_time(c: Column | str) -> Column:
    """Call time text ``yyyy-MM-dd HH:mm:ss`` to ``timestamp_ntz``, else NULL."""
    c = _as_col(c)
    return F.when(c.rlike(CALL_TIME_SHAPE), c.try_cast("timestamp_ntz"))


def duration_seconds(c: Column | str) -> Column:
    """``H:MM:SS`` text to seconds as a double; ``n/a``, ``00:00`` and the like give NULL."""
    c = _as_col(c)
    hours = F.regexp_extract(c, DURATION_SHAPE, 1).cast("double")
    minutes = F.regexp_extract(c, DURATION_SHAPE, 2).cast("double")
    seconds = F.regexp_extract(c, DURATION_SHAPE, 3).cast("double")
    return F.when(c.rlike(DURATION_SHAPE), hours * 3600.0 + minutes * 60.0 + seconds)


def time_of_day_text(c: Column | str) -> Column:
    """The text itself when it is a valid ``HH:mm:ss`` time of day, else NULL."""
    c = _as_col(c)
    return F.when(c.rlike(TIME_OF_DAY_SHAPE), c)


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals as NumPy does: scale, round half to even on
    the scaled binary value, scale back (so 9.925, stored a hair above, gives
    9.93)."""
    scale = float(10 ** places)
    return F.rint(_as_col(c) * scale) / scale


def usable_minutes(c: Column | str) -> Column:
    """True when a duration in minutes is present, a number and not negative."""
    c = _as_col(c)
    return c.isNotNull() & ~F.isnan(c) & (c >= 0)


def report_date_from_name(c: Column | str) -> Column:
    """Date of a ``3CX_Report_<yyyy><dd><MM>.csv`` file name (year, day, month), else NULL."""
    c = _as_col(c)
    shape = r"^3CX_Report_([0-9]{4})([0-9]{2})([0-9]{2})\.csv\z"
    iso = F.concat_ws(
        "-", F.regexp_extract(c, shape, 1), F.regexp_extract(c, shape, 3),
        F.regexp_extract(c, shape, 2),
    )
    return F.when(c.rlike(shape), iso.try_cast("date"))


def report_file_name(report_day) -> str:
    """File name of the call report for ``report_day`` (year, day, month)."""
    return f"3CX_Report_{report_day:%Y%d%m}.csv"
