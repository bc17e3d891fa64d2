"""Column expressions shared by every job: text cleaning, date parsing,
rounding and membership tests.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from casetally.functions.text import clean_text, full_name, not_in
from casetally.functions.dates import parse_mdy, floor_month, week_block, quarter_start
from casetally.functions.numeric import round_half_even, rate_per_100, percent

__all__ = [
    "clean_text",
    "full_name",
    "not_in",
    "parse_mdy",
    "floor_month",
    "week_block",
    "quarter_start",
    "round_half_even",
    "rate_per_100",
    "percent",
]
