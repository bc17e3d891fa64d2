"""Text cleaning for values read from report exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that the exports use for a missing value once surrounding white space is removed.
MISSING_TOKENS = ("", "NA")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around values: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_space(c: Column | str) -> Column:
    """Remove surrounding white space (a character-set trim, no regular expression)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Trim surrounding white space; empty strings and the text NA become null.

    Case and Unicode letters are kept as given.
    """
    trimmed = trim_space(c)
    return F.when(trimmed.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(trimmed)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; a missing part is written as NA.

    A roster line with first name Hal and no surname therefore gives 'Hal NA',
    which is how the source system prints such an analyst.
    """
    return F.concat_ws(" ", F.coalesce(_col(first), F.lit("NA")), F.coalesce(_col(last), F.lit("NA")))


def not_in(c: Column | str, values: Iterable[str]) -> Column:
    """True when the value is missing or is none of `values`.

    A plain SQL NOT IN yields null for a missing value and would drop the row;
    exclusion lists here keep rows whose value is unknown.
    """
    c = _col(c)
    return c.isNull() | ~c.isin(*list(values))
