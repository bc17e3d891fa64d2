r"""WARC archives: write pages with revisit records, and read archives back with boundary-chain verification.

A record ends in a blank line, so Spark's text writer lays out an archive when
lines end in "\r\n\r\n": one row is one record.  To read, a file is split at
the version line that starts each record.  That line can also occur inside a
payload, so every occurrence is only a candidate.  It points to its successor
by its declared length, and only candidates that the chain of pointers from
the start of the file reaches are records.

Chains are followed in two steps.  Within a file block, candidates that point
to the very next one form a run, which one window finds.  Pointer jumping over
the runs, twice as far each time, then marks those that the start reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from casetally.llm import tables
from casetally.sources.locations import run_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a string or binary column in base 32, as WARC digests are written: upper case, no prefix."""
    digest = F.sha1(payload.cast("binary"))
    # Five hexadecimal digits are four of base 32.
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per page to archives in `path`.

    Of pages with equal payloads of at least `min_revisit_bytes` bytes, the one
    with the smallest id is a response and the others are revisit records, which
    name it and its digest and leave the payload out.  Other pages are
    responses.  A missing payload counts as empty, a missing address is left
    out.  Rows with a repeated id and equal payloads are responses alike.
    """
    p = pages.select(
        F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload")
    ).withColumn("digest", base32_sha1(F.col("payload")))
    copies = p.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
    firsts = copies.agg(F.count("*").alias("n"), F.min("order").alias("first")).where("n > 1")
    firsts = tables.saved(firsts.select("digest", "first"), "repeated-payloads")
    p = p.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("order"), F.lit(False)) & (F.octet_length("payload") >= min_revisit_bytes)
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    block = F.when(revisit, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), F.col("payload")))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "id", F.lit(">"))),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END), block,
    )
    p.select(record.alias("value")).write.option("lineSep", END).text(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The text after each version line: file, block (where Spark's file block starts), turn (order) and value."""
    found = spark.read.option("lineSep", MAGIC).text(path)
    return found.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("turn"),
        "value",
    )


def _parsed(text: Column) -> dict[str, Column]:
    """Header fields and payload of a record whose text begins after the version line."""
    header = F.substring_index(text, END, 1)
    named = lambda name: F.nullif(F.regexp_extract(header, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))
    # No row holds a longer block, so a greater or negative length isn't that of a record.
    length = named("Content-Length").try_cast("int").cast("long")
    length = F.when(length >= 0, length)
    start = F.octet_length(header) + len(END)
    block = F.substring(text.cast("binary"), start + 1, length.cast("int"))
    http = F.octet_length(F.substring_index(block.cast("string"), END, 1)) + len(END)
    return {
        "record_type": named("WARC-Type"),
        "record_id": named("WARC-Record-ID"),
        "refers_to": named("WARC-Refers-To"),
        "stated_digest": F.regexp_replace(named("WARC-Payload-Digest"), "^sha1:", ""),
        "record_bytes": start + length + len(END),
        "payload": F.substring(block, http + 1, F.greatest(F.octet_length(block) - http, F.lit(0))),
    }


def reachable(candidates: DataFrame) -> DataFrame:
    """Candidates (file, block, offset, next) that the chain of `next` offsets from offset 0 of their file reaches."""
    here = W.partitionBy("file", "block").orderBy("offset")
    c = candidates.withColumns({"after": F.lead("offset").over(here), "pointed": F.lag("next").over(here)})
    # A pointer past the next candidate or out of the block enters another run.
    jumps = c.where(~F.col("next").eqNullSafe(F.col("after"))).select("file", F.col("next").alias("offset")).distinct()
    c = c.join(jumps.withColumn("entered", F.lit(True)), ["file", "offset"], "left")
    head = ~F.col("pointed").eqNullSafe(F.col("offset")) | F.col("entered").isNotNull()
    c = c.withColumn("head", F.max(F.when(head, F.col("offset"))).over(here)).drop("after", "pointed", "entered")
    c = tables.saved(c, "warc-runs")
    runs = c.groupBy("file", "head").agg(F.max_by("next", "offset").alias("next"))
    runs = tables.saved(runs.withColumn("reached", F.col("head") == 0), "warc-chains")
    while True:
        step = runs.select("file", F.col("head").alias("next"), F.col("next").alias("further"))
        marked = runs.where("reached").select("file", F.col("next").alias("head"), F.lit(True).alias("mark")).distinct()
        moved = (
            runs.join(step, ["file", "next"], "left")
            .join(marked, ["file", "head"], "left")
            .select("file", "head", F.col("further").alias("next"), (F.col("reached") | F.col("mark").isNotNull()).alias("reached"))
        )
        runs = tables.saved(moved, "warc-chains")
        if runs.where("next is not null").isEmpty():
            return c.join(runs.where("reached").select("file", "head"), ["file", "head"]).drop("head")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in `path`.

    Returns file, offset, record_type, record_id, refers_to, stated_digest,
    payload_bytes and payload_digest (both computed from the payload that the
    record holds).  Version lines inside payloads start no record, also when a
    whole record is quoted there.  What follows a damaged record in its file is
    left out, since nothing states where the next one starts.  Empty archives
    give no rows.
    """
    s = _segments(spark, path)
    fields = _parsed(F.col("value"))
    payload = fields.pop("payload")
    s = s.select("file", "block", "turn", F.octet_length("value").cast("long").alias("bytes"), *[v.alias(k) for k, v in fields.items()],
                 F.octet_length(payload).cast("long").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"))
    s = tables.saved(s, "warc-candidates")
    size = F.col("bytes") + len(MAGIC)
    before = W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = s.groupBy("file", "block").agg(F.sum(size).alias("size"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    earlier = W.partitionBy("file", "block").orderBy("turn").rowsBetween(W.unboundedPreceding, -1)
    # The segment before a file's first version line is no candidate; the others start with theirs.
    at = F.col("base") + F.coalesce(F.sum(size).over(earlier), F.lit(0)) - len(MAGIC)
    s = s.join(blocks, ["file", "block"]).withColumn("offset", at).where("offset >= 0")
    s = tables.saved(s.withColumn("next", F.col("offset") + len(MAGIC) + F.col("record_bytes")), "warc-offsets")
    records = tables.saved(reachable(s.select("file", "block", "offset", "next")), "warc-records").select("file", "offset", "next")
    found = s.drop("next").join(records, ["file", "offset"])
    whole = F.col("record_bytes") <= F.col("bytes")
    columns = ["file", "offset", "record_type", "record_id", "refers_to", "stated_digest", "payload_bytes", "payload_digest"]
    cut = found.where(~whole).select("file", F.col("offset").alias("start"), F.col("next").alias("end"))
    if cut.isEmpty():
        return found.select(columns)
    return found.where(whole).select(columns).unionByName(_rejoined(spark, path, s, cut).select(columns))


def _rejoined(spark: SparkSession, path: str, segments: DataFrame, cut: DataFrame) -> DataFrame:
    """Records whose payload holds version lines, put together from their segments."""
    parts = segments.join(cut, "file").where("offset >= start and offset < end")
    numbered = segments.select("file", "block", "turn", "offset").join(parts.select("file", "block").distinct(), ["file", "block"], "left_semi")
    # Counted from the end of a block, where the segment before the first version line makes no difference.
    back = W.partitionBy("file", "block").orderBy(F.desc("turn"))
    numbered = numbered.withColumn("place", F.row_number().over(back))
    wanted = parts.select("file", "offset", "start").join(numbered, ["file", "offset"])
    texts = _segments(spark, path).join(parts.select("file", "block").distinct(), ["file", "block"], "left_semi")
    texts = texts.withColumn("place", F.row_number().over(back)).select("file", "block", "place", "value")
    joined = wanted.join(texts, ["file", "block", "place"]).groupBy("file", "start")
    ordered = F.array_sort(F.collect_list(F.struct("offset", "value")))
    text = joined.agg(F.array_join(F.transform(ordered, lambda x: x["value"]), MAGIC).alias("value"))
    fields = _parsed(F.col("value"))
    payload = fields.pop("payload")
    return text.select("file", F.col("start").alias("offset"), *[v.alias(k) for k, v in fields.items()],
                       F.octet_length(payload).cast("long").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list each page's record: size and digest of its full payload, type, and the page it repeats."""
    path = run_dir(spark, "warc")
    write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).cast("long")
    records = tables.saved(read_warc(spark, path), "warc-pages").withColumns(
        {"page_id": page("record_id"), "refers_to": F.when(F.col("refers_to").isNotNull(), page("refers_to"))}
    )
    responses = records.where("record_type = 'response'")
    full = responses.select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"))
    # A page that is listed twice has two responses; either one will do.
    full = full.withColumn("stated_digest", F.col("full_digest")).distinct()
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(full, ["refers_to", "stated_digest"])
    revisits = revisits.withColumnsRenamed({"full_bytes": "payload_bytes", "full_digest": "payload_digest"})
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).unionByName(revisits.select(columns))
