"""Report exports and lookups read straight from their CSV files.

Quoted values of an export can hold line breaks, and files order their columns
differently, so every export file is one row of text (``file_name`` and
``content``) that is taken apart on its own:

1. the content splits into records at the line ends outside quotes; empty
   lines are no records;
2. the first record names the columns, in any order;
3. a record is known by its file and its number within the file, from 1,
   header excluded, and by its file's pull time, which the file name
   ``report<epoch-ms>.csv`` holds.

Files without a column that the jobs need give no records; `rejected_files`
lists them.  Files spread over tasks, and only one file's text is in memory at a
time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.text import clean_text
from casetally.sources.exports import TIMECARDS, ExportKind

# CSV header -> raw column, for the two export kinds and the three lookups.
TIMECARD_CSV_HEADER = {
    "Service Timecard: Service Timecard ID": "timecard_id",
    "Service Timecard: Owner Name": "owner_name",
    "Account CS Segment": "cs_segment",
    "Account FI Team": "fi_team",
    "Resolution": "resolution",
    "Sub-Resolution": "subresolution",
    "Service Timecard: Created Date": "created_date",
    "Assigned To": "assigned_to",
}
CASE_CSV_HEADER = {"Case Number": "case_number", "Case Owner": "case_owner", "Opened Date": "opened_date"}
ROSTER_CSV_HEADER = {"First": "first", "Last": "last", "Team": "team"}
STAFF_CSV_HEADER = {"First": "first", "Last": "last", "Role": "role", "Hire Date": "hire_date"}
OWNERS_CSV_HEADER = {"subresolution": "subresolution", "owner": "owner"}

_EPOCH_NAME = r"^report(\d+)\.csv$"

# Text between quotes, up to the end of the file where the closing quote is missing.
_QUOTED = r'"[^"]*+(?:"|\z)'
_RECORD = rf'(?:[^"\n]++|{_QUOTED})++'
_FIRST_RECORD = rf"\A[\r\n]*+({_RECORD})"
# A value and the comma before it.
_VALUE = rf',((?:[^",]++|{_QUOTED})*+)'


def _records(content: str) -> Column:
    """The records of a file's text, header first."""
    lines = F.transform(F.regexp_extract_all(content, F.lit(_RECORD), F.lit(0)), lambda r: F.rtrim(r, F.lit("\r")))
    return F.filter(lines, lambda r: r != "")


def _values(record: Column | str) -> Column:
    """The values of one record, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_VALUE), F.lit(1))

    def unquote(v: Column) -> Column:
        inner = F.replace(F.regexp_replace(v, r'^"|"\z', ""), F.lit('""'), F.lit('"'))
        return F.when(v.startswith('"'), inner).otherwise(v)

    return F.transform(raw, unquote)


def _column_names(content: str) -> Column:
    """The column names in a file's first record; none for a missing or empty text."""
    first = F.rtrim(F.regexp_extract(content, _FIRST_RECORD, 1), F.lit("\r"))
    return F.coalesce(_values(first), F.array().cast("array<string>"))


def csv_header(kind: ExportKind) -> dict[str, str]:
    """CSV column name -> raw column, for one kind of export."""
    return TIMECARD_CSV_HEADER if kind is TIMECARDS else CASE_CSV_HEADER


def rejected_files(files: DataFrame, kind: ExportKind) -> DataFrame:
    """Files that lack a needed column: ``file_name`` and ``missing_column``, a row for each such column."""
    needed = F.array(*[F.lit(name) for name in csv_header(kind)])
    named = files.select("file_name", _column_names("content").alias("names"))
    return named.select("file_name", F.explode(F.array_except(needed, "names")).alias("missing_column"))


def parse_export_files(files: DataFrame, kind: ExportKind) -> DataFrame:
    """Raw export records of whole CSV files, report footers included.

    `files` has ``file_name`` and ``content``.  The result has the kind's raw
    columns, ``export_file``, ``line_no`` and ``pulled_at``.  Values are trimmed;
    missing and empty ones and the text NA are null.  Where the file name holds
    no pull time, it is ``modified_at`` if `files` has that column, else null.
    """
    header = csv_header(kind)
    epoch_ms = F.regexp_extract("file_name", _EPOCH_NAME, 1).try_cast("bigint")
    pulled = [F.timestamp_millis(epoch_ms)] + [F.col(c) for c in files.columns if c == "modified_at"]
    located = files.select(
        F.col("file_name").alias("export_file"), F.coalesce(*pulled).alias("pulled_at"), "content",
        _column_names("content").alias("names"),
    ).withColumn("positions", F.array(*[F.array_position("names", name) for name in header]))
    complete = located.where(~F.array_contains("positions", F.lit(0).cast("bigint")))
    records = complete.select("export_file", "pulled_at", "positions", F.posexplode(_records("content")).alias("line_no", "record"))
    values = records.where("line_no > 0").withColumn("values", F.transform(_values("record"), clean_text))
    return values.select(
        *[F.get("values", F.get("positions", i).cast("int") - 1).alias(raw) for i, raw in enumerate(header.values())],
        "export_file", F.col("line_no").cast("bigint").alias("line_no"), "pulled_at",
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """The export files under `path` (file, folder or glob): ``file_name``, ``content`` and ``modified_at``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def read_export_csv(spark: SparkSession, path: str, kind: ExportKind) -> DataFrame:
    """Raw export records of the CSV files under `path`, as `parse_export_files` gives them."""
    return parse_export_files(read_export_files(spark, path), kind)


def read_lookup_csv(spark: SparkSession, path: str, header: dict[str, str], table: str) -> DataFrame:
    """A lookup CSV (roster, staff dates or owners) as its raw string table.

    Fails, naming the CSV column, when a column that the jobs use is missing.
    """
    df = spark.read.csv(path, header=True, escape='"')
    for name in header:
        if name not in df.columns:
            raise ValueError(f"{table}: required column '{name}' is missing")
    return df.select(*[F.col(f"`{name}`").alias(raw) for name, raw in header.items()])
