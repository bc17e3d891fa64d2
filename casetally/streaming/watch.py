"""Watch export files as their records stream in, and list those that are incomplete or overdue.

Records may arrive in any order and any batching.  A file is remembered as a bit
for each line seen, 64 lines to a row, and a second one for lines that are blank
but for their first value, as report footers are.  Merging such rows is a bitwise
or, so a batch that is replayed after a restart changes nothing.  Every batch
writes the merged rows and then the list of alarms that still apply.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetally.sources.exports import CASES, EXPORT_METADATA, FOOTER_RECORDS, TIMECARDS, ExportKind, require_columns
from casetally.sources.locations import run_dir
from casetally.sources.versioned import commit, committed_versions, read_current
from casetally.streaming.merge import stream_source

#: Exports are pulled every two weeks.
EVERY = dt.timedelta(days=14)

_FILE = ["source", "export_file"]
_WORD = 64


def watched_lines(source: DataFrame, kind: ExportKind) -> DataFrame:
    """Where each record stands in its file, and whether it is blank but for its first value."""
    require_columns(source, kind.required, kind.table)
    blank = F.lit(True)
    for name in kind.required:
        if name != kind.id_column and name not in EXPORT_METADATA:
            blank &= F.col(name).isNull()
    return source.select(F.lit(kind.table).alias("source"), *EXPORT_METADATA, blank.alias("blank"))


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_FILE, "word").agg(
        F.bit_or("lines").alias("lines"), F.bit_or("blanks").alias("blanks"), F.max("pulled_at").alias("pulled_at")
    )


def file_bits(lines: DataFrame) -> DataFrame:
    """The lines of each file as bits: one row per file and 64 line numbers."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("line_no") % _WORD).cast("int"))
    return _merged(lines.select(
        *_FILE, F.floor(F.col("line_no") / _WORD).alias("word"), bit.alias("lines"), F.when(F.col("blank"), bit).otherwise(0).alias("blanks"), "pulled_at"
    ))


def export_alarms(bits: DataFrame, every: dt.timedelta = EVERY) -> DataFrame:
    """Files with missing lines or without a five-record footer, and files whose successor is overdue.

    A file is overdue when the next one of its source was pulled more than
    `every` after it.  After a source's last file, the latest pull of any source
    stands for the next.  Only the name that sorts last of files pulled together counts.
    """
    down = Window.partitionBy(*_FILE)
    # The highest five rows of a file hold its highest five lines, since none is empty.
    top = bits.withColumn("turn", F.row_number().over(down.orderBy(F.desc("word")))).where(F.col("turn") <= FOOTER_RECORDS)
    top = top.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD - 1)))).where(F.getbit("lines", F.col("bit")) == 1)
    top = top.select(*_FILE, (F.col("word") * _WORD + F.col("bit")).alias("line_no"), F.getbit("blanks", F.col("bit")).alias("blank"))
    top = top.withColumn("turn", F.row_number().over(down.orderBy(F.desc("line_no")))).where(F.col("turn") <= FOOTER_RECORDS)
    ends = top.groupBy(*_FILE).agg(F.max("line_no").alias("last"), F.count(F.lit(1)).alias("footer"), F.min("blank").alias("blank"))
    files = bits.groupBy(*_FILE).agg(F.max("pulled_at").alias("pulled_at"), F.sum(F.bit_count("lines")).alias("n"))
    missing = F.col("last") - F.col("n")
    incomplete = files.join(ends, _FILE).where((missing > 0) | (F.col("footer") < FOOTER_RECORDS) | (F.col("blank") == 0))
    in_time = Window.partitionBy("source").orderBy("pulled_at")
    pulls = files.groupBy("source", "pulled_at").agg(F.max("export_file").alias("export_file"))
    following = F.coalesce(F.lead("pulled_at").over(in_time), F.max("pulled_at").over(Window.partitionBy()))
    allowed = int(every.total_seconds() * 1_000_000)
    late = pulls.withColumn("late", F.unix_micros(following) - F.unix_micros("pulled_at") - allowed).where("late > 0")
    columns = lambda alarm, lacking, minutes: [
        "source", F.lit(alarm).alias("alarm"), "export_file", "pulled_at", lacking.cast("long").alias("missing"), minutes.cast("long").alias("late_minutes")
    ]
    return incomplete.select(columns("incomplete", missing, F.lit(None))).unionByName(
        late.select(columns("overdue", F.lit(None), F.floor(F.col("late") / 60_000_000)))
    )


def apply_lines(spark: SparkSession, batch: DataFrame, batch_id: int, work_dir: str, every: dt.timedelta = EVERY) -> None:
    """Merge one micro-batch into the files seen so far and write the alarms that apply now."""
    number, seen = batch_id + 1, file_bits(batch)
    earlier = [n for n in committed_versions(spark, f"{work_dir}/files") if n < number]
    if earlier:
        seen = _merged(seen.unionByName(spark.read.parquet(f"{work_dir}/files/v{earlier[-1]}")))
    commit(spark, f"{work_dir}/files", seen, number)
    commit(spark, f"{work_dir}/alarms", export_alarms(spark.read.parquet(f"{work_dir}/files/v{number}"), every).coalesce(1), number)


def start_watch(spark: SparkSession, timecards: DataFrame, support_cases: DataFrame, work_dir: str, every: dt.timedelta = EVERY, available_now: bool = True):
    """Watch two streams of raw export records; returns the StreamingQuery.

    `current_alarms` reads the list at any time.  Progress is checkpointed under
    `work_dir`, so a restart resumes at the first unfinished batch.
    """
    lines = watched_lines(timecards, TIMECARDS).unionByName(watched_lines(support_cases, CASES))
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: apply_lines(spark, batch, batch_id, work_dir, every))
    writer = writer.option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alarms(spark: SparkSession, work_dir: str) -> DataFrame:
    """The alarms as the last finished batch left them; none before the first."""
    schema = "source string, alarm string, export_file string, pulled_at timestamp, missing long, late_minutes long"
    found = read_current(spark, f"{work_dir}/alarms")
    return spark.createDataFrame([], schema) if found is None else found


def export_watch(spark: SparkSession, data_dir: str, every: dt.timedelta = EVERY) -> DataFrame:
    """Stream both export tables through the watch into a fresh folder and return its alarms."""
    work, sources = run_dir(spark, "export_watch"), [f"{data_dir.rstrip('/')}/{k.table}.parquet" for k in (TIMECARDS, CASES)]
    start_watch(spark, *[stream_source(spark, s) for s in sources], work, every).awaitTermination()
    return current_alarms(spark, work)


# -- reference SQL (DuckDB) for the tests ----------------------------------------------------


def _lines_sql(kind: ExportKind) -> str:
    others = [c for c in kind.required if c != kind.id_column and c not in EXPORT_METADATA]
    return f"SELECT '{kind.table}' AS source, export_file, line_no, pulled_at, coalesce({', '.join(others)}) IS NULL AS blank FROM {kind.table}"


EXPORT_WATCH_SQL = f"""
WITH records AS ({_lines_sql(TIMECARDS)} UNION ALL {_lines_sql(CASES)}),
files AS (SELECT source, export_file, max(pulled_at) AS pulled_at, max(line_no) - count(DISTINCT line_no) AS missing,
                 count(DISTINCT line_no) AS n FROM records GROUP BY source, export_file),
footers AS (SELECT source, export_file, bool_and(blank) AS blank FROM (
              SELECT *, dense_rank() OVER (PARTITION BY source, export_file ORDER BY line_no DESC) AS turn FROM records)
            WHERE turn <= 5 GROUP BY source, export_file),
pulls AS (SELECT source, pulled_at, max(export_file) AS export_file FROM files GROUP BY source, pulled_at),
gaps AS (SELECT *, coalesce(lead(pulled_at) OVER (PARTITION BY source ORDER BY pulled_at), (SELECT max(pulled_at) FROM files)) AS following
         FROM pulls)
SELECT source, 'incomplete' AS alarm, export_file, pulled_at, missing, CAST(NULL AS BIGINT) AS late_minutes
FROM files JOIN footers USING (source, export_file) WHERE missing > 0 OR n < 5 OR NOT blank
UNION ALL
SELECT source, 'overdue', export_file, pulled_at, NULL, CAST(floor((epoch_us(following) - epoch_us(pulled_at)) / 60000000 - 20160) AS BIGINT)
FROM gaps WHERE epoch_us(following) - epoch_us(pulled_at) > 14 * 86400000000"""
