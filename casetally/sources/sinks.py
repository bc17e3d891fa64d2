"""Writers for typed tables and report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.sources.locations import run_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing what was there.

    Spark commits the output only when every task has finished, so rerunning
    after a stop replaces a half-written attempt instead of adding to it.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write `df` into a fresh folder of the session's work folder and read it back.

    What several steps of one call share is then computed once, and a later
    call computes it anew.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header, quoting only where needed and missing values as NA.

    Large tables are written in parallel, one file per partition; `single_file`
    is meant for small report summaries only.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .option("escape", '"')
        .csv(path)
    )


def write_numbered_csv(df: DataFrame, path: str, order_by: list) -> None:
    """Write a small report as one CSV file with a leading row-number column.

    Rows are numbered from 1 in the report's order.  Meant for aggregated
    results; the numbering window runs in a single task.
    """
    numbered = df.select(F.row_number().over(Window.orderBy(*order_by)).alias("row"), *df.columns)
    write_csv(numbered.orderBy("row"), path, single_file=True)
