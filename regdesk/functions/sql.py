"""DuckDB SQL fragments that state the library's column rules a second way.

The DuckDB statements of the jobs' results (used by the tests to check the
Spark plans) are built from these fragments so that each rule is written once.
"""

from __future__ import annotations

from collections.abc import Sequence


# Unicode white space in RE2 syntax.
WHITE_SPACE = r"[\s\x{0B}\x{85}\p{Z}]"


def strip_space_sql(c: str) -> str:
    """Remove surrounding white space, Unicode spaces included."""
    return f"regexp_replace({c}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def quoted_list(values: Sequence[str]) -> str:
    """Values as a SQL list of string literals."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def usable_sql(c: str) -> str:
    """A duration in minutes that is present, a number and not negative."""
    return f"({c} IS NOT NULL AND NOT isnan({c}) AND {c} >= 0)"


def visit_time_sql(c: str = "visit_ts") -> str:
    """Visit time text to a timestamp, NULL unless it has an allowed shape."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
        f"THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) "
        f"WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
        f"THEN TRY_CAST(substr({c}, 7, 4) || '-' || substr({c}, 4, 2) || '-' || substr({c}, 1, 2) || ' ' || substr({c}, 12, 5) || ':00' AS TIMESTAMP) END)"
    )


def call_time_sql(c: str = "call_time") -> str:
    """Call time text ``yyyy-MM-dd HH:mm:ss`` to a timestamp, NULL for any other text."""
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST({c} AS TIMESTAMP) END)")


def duration_seconds_sql(c: str) -> str:
    """``H:MM:SS`` text to seconds, NULL for any other text."""
    shape = "'([0-9]+):([0-5][0-9]):([0-5][0-9])'"
    return (f"(CASE WHEN regexp_full_match({c}, {shape}) THEN "
            f"CAST(regexp_extract({c}, {shape}, 1) AS DOUBLE) * 3600 + "
            f"CAST(regexp_extract({c}, {shape}, 2) AS DOUBLE) * 60 + "
            f"CAST(regexp_extract({c}, {shape}, 3) AS DOUBLE) END)")


def fold_text_sql(c: str) -> str:
    """Trimmed, inner white space collapsed, lower-cased; blank gives NULL."""
    folded = (f"lower(regexp_replace(regexp_replace({c}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'), "
              f"'{WHITE_SPACE}+', ' ', 'g'))")
    return f"(CASE WHEN {folded} <> '' THEN {folded} END)"


def dividend_number_sql(c: str = "divno") -> str:
    """Typed dividend number to a whole number, NULL unless the trimmed text is a whole decimal numeral."""
    t = f"trim({c}, ' ')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.0*)?|\\.0+)') "
            f"THEN TRY_CAST(CASE WHEN regexp_replace({t}, '\\.[0-9]*$', '') IN ('', '+', '-') THEN '0' "
            f"ELSE regexp_replace({t}, '\\.[0-9]*$', '') END AS INTEGER) END)")


def round_half_even_sql(x: str, places: int = 2) -> str:
    """NumPy-style rounding: half to even on the scaled binary value."""
    scale = 10 ** places
    return f"(round_even(({x}) * {scale}, 0) / {scale})"
