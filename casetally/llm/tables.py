"""Intermediate tables in the shared work folder, and the text columns that several operators count words with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casetally.sources.locations import run_dir

# A word is a run of characters other than space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a Parquet table in the shared work folder and read it back.

    This ends the lineage, so a lost executor costs a reread of the table and
    not a new computation of everything before it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in `text`; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of `text` in order; empty for a missing text or one without words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of `df` followed by `columns`, as in "a string, b double"."""
    return StructType([*df.schema, *StructType.fromDDL(columns)])
