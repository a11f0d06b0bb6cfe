"""Text normalisation: compared forms of names and issues, folder and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that cannot appear in a folder name: < > : " / \ | ? *
PATH_CHARACTERS = r'[<>:"/\\|?*]'
# Longest folder name kept from a mail subject.
FOLDER_NAME_LENGTH = 80
# Paths of this many characters or more get a short positional name instead.
LONG_PATH_LENGTH = 240
# Root under which mail folders are laid out; it counts toward the path length.
MAIL_ROOT = "/mail/"
# Subject of the phone system's scheduled report mails.
REPORT_SUBJECT = "Your Scheduled Call Reports are ready"
# Name of the file that holds a report message's body.
BODY_FILE_NAME = "EMAIL_BODY.txt"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(_as_col(c), r"(?U)^\s+|\s+$", "")


def fold_text(c: Column | str) -> Column:
    """Compared form of typed text: trimmed, inner white space collapsed to one
    space and lower-cased. NULL and blank text give NULL. Every run of white
    space (Unicode included) becomes one space first, so the plain space trim
    that follows removes exactly the surrounding white space: one regular
    expression per value."""
    folded = F.lower(F.trim(F.regexp_replace(_as_col(c), r"(?U)\s+", " ")))
    return F.when(folded != "", folded)


def subject_folder(c: Column | str) -> Column:
    """Folder name for a mail subject: path characters replaced by ``_``, cut to
    80 characters, then trimmed."""
    replaced = F.regexp_replace(_as_col(c), PATH_CHARACTERS, "_")
    return strip_space(F.substring(replaced, 1, FOLDER_NAME_LENGTH))


def header_column_name(c: Column | str) -> Column:
    """Column name for a spreadsheet header: spaces removed, lower-cased."""
    return F.lower(F.regexp_replace(_as_col(c), " ", ""))


def attachment_name(file_name: Column | str, position: Column | str, folder: Column | str,
                    year: int) -> Column:
    """Stored name of a mail attachment.

    ``thismonth_DDMM_...`` call reports become ``3CX_Report_<year>DDMM.csv`` so that
    the dated-report reader finds them; other files become
    ``attachment_<position><suffix>``; a missing name, or a path under the mail
    root of 240 characters or more, gives ``attachment_<position>.dat``.
    """
    name = _as_col(file_name)
    pos = _as_col(position).cast("string")
    report_shape = r"^thismonth_([0-9]{2})([0-9]{2})_"
    last_part = F.regexp_extract(name, r"([^/\\]*)\z", 1)
    suffix = F.regexp_extract(last_part, r"(\.[^.]*)\z", 1)
    renamed = (
        F.when(name.isNull(), F.concat(F.lit("attachment_"), pos, F.lit(".dat")))
        .when(name.rlike(report_shape),
              F.concat(F.lit(f"3CX_Report_{year}"), F.regexp_extract(name, report_shape, 1),
                       F.regexp_extract(name, report_shape, 2), F.lit(".csv")))
        .otherwise(F.concat(F.lit("attachment_"), pos, suffix))
    )
    full_path = F.concat(F.lit(MAIL_ROOT), _as_col(folder), F.lit("/"), renamed)
    return F.when(F.length(full_path) >= LONG_PATH_LENGTH,
                  F.concat(F.lit("attachment_"), pos, F.lit(".dat"))).otherwise(renamed)
