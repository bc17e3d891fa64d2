"""Turn raw documents into token ids: filter by quality and language, deduplicate, mix sources, encode.

Each stage is a function ``(spark, docs, data_dir)``.  Its result is written as
Parquet and read again as the next stage's `docs`, so a lost executor never
costs more than the stage that runs.  All stages but the last return the columns
of `documents`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm import language_id, piece_nbest, quality_gam, shingle_join, source_mixing, tables
from casetally.sources.locations import run_dir


def _set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """`docs` with all but the `used` columns renamed, so that none clashes with a column that a stage adds.

    The second value selects the columns of `docs` again.
    """
    others = {name: f"_column_{i}" for i, name in enumerate(docs.columns) if name not in used}
    return docs.withColumnsRenamed(others), [F.col(others.get(name, name)).alias(name) for name in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; without labels it rejects none."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality_gam.fit_quality(docs, labels)
    if not model.edges:
        return docs
    rows, given = _set_aside(docs, "text")
    return quality_gam.score_quality(rows, model).where("predicted = 1").select(given)


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in no language, and fill in the language where it is missing."""
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs
    rows, given = _set_aside(docs, "text", "lang")
    found = language_id.identify_languages(rows, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(given)


def _numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a number for each row in `_row`, since ids can be missing or repeated."""
    return tables.saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep one row: the one with the smallest id, a missing id coming last.

    Different texts stay even if they have the same id or none.  Of rows
    without words, one stays for each id.
    """
    rows, given = _set_aside(docs, "doc_id", "text")
    rows = _numbered(rows)
    groups = shingle_join.link_similar_texts(rows, "_row").join(rows.select("_row", "doc_id"), "_row")
    wordless = F.col("n_shingles") == 0
    group = F.when(wordless, F.col("doc_id")).otherwise(F.col("component_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")).alias("first")
    kept = groups.groupBy(wordless.alias("wordless"), group.alias("group")).agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(given)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    Where a source's quota ends within a document, the document is taken if at
    least half of it is.  Rows with the same id, or none, count one by one.
    """
    rows, given = _set_aside(docs, "doc_id", "text", "source")
    rows = _numbered(rows)
    turns = rows.withColumn("_turn", F.coalesce("doc_id", F.xxhash64("text")))
    taken = source_mixing.mix_sources(turns, "_row", turn_col="_turn").where("size > 0")
    taken = taken.select("_row", F.round(F.col("taken") / F.col("size")).cast("int").alias("times"))
    copies = rows.join(taken.where("times > 0"), "_row")
    repeated = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "times")))
    return repeated.select(given)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document's best segmentation: doc_id and ids.

    Workers keep fewer words than usual, since they still hold memory from the earlier stages.
    """
    return piece_nbest.segment_texts(docs, piece_nbest.default_model(), n=1, remembered=250_000).select("doc_id", "ids")


STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``<data_dir>/documents.parquet``."""
    docs, work = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{work}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
