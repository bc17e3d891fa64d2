"""Report exports of timecards and cases, from raw records to typed tables.

Each fact table holds the records of many report exports, one row per exported
record, every business column still in the export's text form.  Turning them
into typed tables takes four steps: check the columns, drop the five-record
report footer at the end of every export file, clean the text and parse dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetally.functions.dates import parse_mdy
from casetally.functions.text import clean_text, trim_space
from casetally.operators.joins import checked_broadcast
from casetally.sources.sinks import write_once

# Number of trailing records in every export file that form the report footer.
FOOTER_RECORDS = 5

# Columns that locate a record: the export file, its position in the file and the pull time.
EXPORT_METADATA = ("export_file", "line_no", "pulled_at")


@dataclass(frozen=True)
class ExportKind:
    """How one kind of export maps to its typed table."""

    table: str
    id_column: str
    raw_date: str
    # Raw column -> typed column, in output order.  The date is added separately.
    text_columns: tuple[tuple[str, str], ...]
    date_after: str

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(raw for raw, _ in self.text_columns) + (self.raw_date,) + EXPORT_METADATA

    @property
    def output_columns(self) -> tuple[str, ...]:
        names = [typed for _, typed in self.text_columns]
        names.insert(names.index(self.date_after) + 1, "date")
        return tuple(names) + EXPORT_METADATA

    @property
    def key(self) -> str:
        return self.text_columns[0][1]


TIMECARDS = ExportKind(
    table="timecards",
    id_column="timecard_id",
    raw_date="created_date",
    text_columns=(
        ("timecard_id", "svc"),
        ("owner_name", "analyst"),
        ("cs_segment", "cs_segment"),
        ("fi_team", "fi_segment"),
        ("resolution", "resolution"),
        ("subresolution", "subresolution"),
        ("assigned_to", "l2"),
    ),
    date_after="subresolution",
)

CASES = ExportKind(
    table="support_cases",
    id_column="case_number",
    raw_date="opened_date",
    text_columns=(("case_number", "case_number"), ("case_owner", "analyst")),
    date_after="analyst",
)


def require_columns(df: DataFrame, columns, table: str) -> DataFrame:
    """Fail, naming the column, when `df` lacks a column the jobs need."""
    present = set(df.columns)
    for name in columns:
        if name not in present:
            raise ValueError(f"{table}: required column '{name}' is missing")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def file_ends(raw: DataFrame) -> DataFrame:
    """Records at the end of each export file, among them the `FOOTER_RECORDS` highest line numbers.

    The greatest line numbers with each remainder of a division by five are five
    lines of the file, so none of its last five lies before the least of them.
    Without gaps these are the last five themselves.  A file without five
    remainders stays whole.
    """
    greatest = raw.groupBy("export_file", (F.col("line_no") % FOOTER_RECORDS).alias("_remainder")).agg(F.max("line_no").alias("_line"))
    ends = greatest.groupBy("export_file").agg(F.when(F.count("_line") >= FOOTER_RECORDS, F.min("_line")).alias("_end"))
    ends = checked_broadcast(write_once(ends, "file-ends"))
    lines = raw.select("export_file", "line_no").join(ends, "export_file")
    return lines.where(F.col("_end").isNull() | (F.col("line_no") >= F.col("_end"))).drop("_end")


def footer_cutoffs(raw: DataFrame) -> DataFrame:
    """Per export file, the first line number of its report footer.

    The footer is the five records with the highest line numbers, whatever they
    hold.  Rows with ``line_no < footer_from`` are data.  A file with five or
    fewer records has its lowest line as ``footer_from`` and so keeps nothing.

    Ranking sorts, so only the ends of the files are ranked.
    """
    by_file = Window.partitionBy("export_file").orderBy(F.col("line_no").desc())
    last_lines = file_ends(raw).withColumn("_rank", F.dense_rank().over(by_file)).where(F.col("_rank") <= FOOTER_RECORDS)
    return last_lines.groupBy("export_file").agg(F.min("line_no").alias("footer_from"))


def numbered_by_pull(files: DataFrame) -> DataFrame:
    """Replace ``_pulled``, the pull time of each export file, by ``version``.

    Versions number the files by pull time, then name, so the latest of several
    exports is the greatest number.  A missing pull time counts as the earliest.
    """
    in_order = Window.partitionBy().orderBy(F.col("_pulled").asc_nulls_first(), "export_file")
    return files.withColumn("version", F.row_number().over(in_order).cast("bigint")).drop("_pulled")


def export_files(raw: DataFrame) -> DataFrame:
    """One row per export file: ``export_file``, ``footer_from`` and ``version`` (see `numbered_by_pull`)."""
    pulled = raw.groupBy("export_file").agg(F.max("pulled_at").alias("_pulled"))
    return numbered_by_pull(footer_cutoffs(raw).join(pulled, "export_file"))


def drop_footers(raw: DataFrame) -> DataFrame:
    """Drop the five-record report footer at the end of every export file; adds the file's ``version``.

    The table of files is computed once, when this is called, and broadcast
    after its size is checked, so the fact rows are filtered where they are
    read, without a shuffle.
    """
    files = checked_broadcast(write_once(export_files(raw), "export-files"))
    return raw.join(files, "export_file", "inner").where(F.col("line_no") < F.col("footer_from")).drop("footer_from")


def export_records(raw: DataFrame, kind: ExportKind) -> DataFrame:
    """Data records of the raw export table: columns checked, footers dropped, text untouched."""
    require_columns(raw, kind.required, kind.table)
    return drop_footers(raw.select(*kind.required)).drop("version")


def typed_records(records: DataFrame, kind: ExportKind, keep_raw_date: bool = False) -> DataFrame:
    """Clean text and parse the date of export data records.

    Every string is trimmed, and empty strings and the text NA become null.
    Rows whose date is missing or unreadable stay, with a null date.
    """
    typed = {name: clean_text(raw) for raw, name in kind.text_columns}
    # Neither an empty text nor NA is a date, so trimming is enough.
    typed["date"] = parse_mdy(trim_space(kind.raw_date), cleaned=True)
    out = [typed.get(name, F.col(name)).alias(name) for name in kind.output_columns]
    if keep_raw_date:
        out.append(clean_text(kind.raw_date).alias("raw_date"))
    return records.select(*out)


def typed_export(raw: DataFrame, kind: ExportKind) -> DataFrame:
    """Every record of the raw export table typed, report footers included."""
    require_columns(raw, kind.required, kind.table)
    return typed_records(raw.select(*kind.required), kind)


def ingest(raw: DataFrame, kind: ExportKind) -> DataFrame:
    """Typed table of every non-footer export record; repeated ids and records all stay."""
    return drop_footers(typed_export(raw, kind)).select(*kind.output_columns)
