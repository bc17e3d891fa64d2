"""Date parsing and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetally.functions.text import clean_text

# English month names in calendar order; a three-letter abbreviation is the first three letters.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Two-digit years from this value up are read as 19xx, the rest as 20xx.
CENTURY_PIVOT = 69

_NUMERIC = r"^\d{1,2}/\d{1,2}/(\d{2}|(?!0000)\d{4})$"
_ABBREVIATIONS = "".join(name[:3] for name in MONTH_NAMES)
_WORDED = rf"(?i)^({'|'.join(f'{name[:3]}({name[3:]})?' for name in MONTH_NAMES)})\s+\d{{1,2}},\s*(?!0000)\d{{4}}$"


def parse_mdy(c: Column | str, cleaned: bool = False) -> Column:
    """Parse month-day-year text into a date; null when the text is not such a date.

    Accepted after trimming: ``M/d/yyyy`` and ``M/d/yy`` with optional zero
    padding (two-digit years 69-99 are 19xx, the others 20xx), and an English
    month name or three-letter abbreviation followed by day, comma and a
    four-digit year (``Mar 5, 2021``).  Any other text, and impossible days such
    as 2/30/2021 or 13/1/2021, give null instead of an error.

    The parts are put in the order year-month-day, which Spark's cast reads
    without patterns.  All of it runs in generated code, and it is short enough
    for filters on the date to carry copies of it to the scan.  Pass
    ``cleaned=True`` for a column already cleaned with `clean_text`.
    """
    if cleaned:
        s = F.col(c) if isinstance(c, str) else c
    else:
        s = clean_text(c)
    # Two digits compare as text like the numbers they are; four digits leave no room for a century.
    last = F.substring_index(s, "/", -1)
    century = F.when(last >= str(CENTURY_PIVOT), "19").otherwise("20")
    year = F.substring(F.concat(century, last), -4, 4)
    numeric = F.concat(year, F.lit("-"), F.translate(F.substring_index(s, "/", 2), "/", "-"))
    month = ((F.position(F.lower(F.substring(s, 1, 3)), F.lit(_ABBREVIATIONS)) + 2) / 3).cast("int").cast("string")
    worded = F.concat_ws("-", F.substring(s, -4, 4), month, F.regexp_extract(s, r"(\d{1,2}),", 1))
    return F.when(s.rlike(_NUMERIC), numeric.try_cast("date")).when(s.rlike(_WORDED), worded.try_cast("date"))


def floor_month(c: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def week_block(c: Column | str) -> Column:
    """Seven-day block of the year counted from 1 January (1-7 January is week 1).

    Not the ISO week: 31 December is week 53 and 1 January is always week 1.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (F.floor((F.dayofyear(c) - 1) / 7) + 1).cast("int")


def quarter_start(c: Column | str) -> Column:
    """First day of the calendar quarter of a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "quarter")
