"""Quality rules with cross-document line frequency.

Menus, footers and notices repeat over the pages of a host.  Every line is
normalised and hashed, the distinct texts of its host that hold it are
counted, and lines above the limit are taken away.  A document that loses
most of its words that way is rejected, besides those that fail the rules on
single texts (too few words, too many repeated passages).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm import tables
from casetally.operators.joins import checked_broadcast

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"


def _repeated_positions(hashes: str) -> Column:
    """Where in the array column `hashes` an element stands that occurs at least twice, ascending."""
    n = F.size(hashes)
    sorted_pairs = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("x"), i.alias("at"))))
    neighbours = F.zip_with(
        F.slice(sorted_pairs, 1, n - 1),
        F.slice(sorted_pairs, 2, n - 1),
        lambda a, b: F.when(a["x"] == b["x"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")),
    )
    return F.when(F.size(F.array_distinct(hashes)) < n, F.sort_array(F.array_distinct(F.flatten(neighbours)))).otherwise(
        F.array().cast("array<int>")
    )


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long) to `docs`.

    n_repeat_words counts the words covered by three-word windows that occur at
    least twice in the text.  Windows are compared by 64-bit hash.  A missing
    or empty text measures 0 throughout.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(tables.WORD))
    measured = docs.withColumns({"_words": tables.words(F.col(text)), "_lines": lines}).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(t, F.lit(f"[{SYMBOLS}]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda x: F.xxhash64(x)),
        }
    )
    firsts = F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0)))
    windows = F.transform(firsts, lambda x, i: F.xxhash64(x, F.get("_hashes", i + 1), F.get("_hashes", i + 2)))
    measured = measured.withColumn("_windows", windows).withColumn("_at", _repeated_positions("_windows"))
    # Each repeated window covers three words, less those that the next one covers as well.
    steps = F.transform("_at", lambda x, i: F.least(F.coalesce(F.get("_at", i + 1) - x, F.lit(3)), F.lit(3)))
    covered = F.aggregate(steps, F.lit(0), lambda total, x: total + x)
    return measured.withColumn("n_repeat_words", covered.cast("long")).drop(
        "_words", "_lines", "_hashes", "_windows", "_at"
    )


def _without(lines: str, places: str) -> Column:
    """The text of the array column `lines` without those at `places`, which ascend from 0."""
    # What stands between a removed line and the next one stays.
    before = F.concat(F.array(F.lit(-1)), F.col(places))
    between = F.transform(before, lambda x, i: F.slice(F.col(lines), x + 2, F.coalesce(F.get(F.col(places), i), F.size(lines)) - x - 1))
    return F.array_join(F.flatten(between), "\n")


def apply_line_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_texts: int = 20,
    min_left: float = 0.5,
) -> DataFrame:
    """The measures, the single-text verdict and the line-frequency verdict of every document.

    A line (lower case, trimmed) is boilerplate of its host when at least
    `min_texts` distinct texts of the host hold it, however many others the host
    has.  Exact copies count once, so a popular page isn't taken for boilerplate.
    The first text that holds the line keeps it, so no line vanishes from the
    corpus.  The others lose it wherever it stands in them.  `kept` is false when the single-text rules fail
    or less than `min_left` of the characters remain.

    Missing hosts form a host of their own; missing and empty texts have no
    lines and fail the single-text rules.  Lines are compared by 64-bit hash.
    Every row gets the result of its own text, also with a repeated or missing id.
    Returns id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, n_boilerplate_chars, kept and clean_text, the text without its
    boilerplate lines.
    """
    host = F.coalesce(F.concat(F.lit("="), F.col(host_col).cast("string")), F.lit(""))
    text = F.col(text_col).cast("string")
    docs = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), host.alias("_host"), F.xxhash64(text).alias("_text_hash"))
    lines = docs.select("_id", "_host", "_text_hash", F.posexplode(F.split(F.lower("_text"), "\n")).alias("place", "line")).where(F.col("line").rlike(tables.WORD))
    lines = tables.saved(
        lines.select("_id", "_host", "_text_hash", "place", F.xxhash64("_host", F.trim("line")).alias("line_hash"), F.length("line").alias("chars")),
        "lines",
    )
    per_text = lines.groupBy("_host", "line_hash", "_text_hash").agg(F.min("_id").alias("first_id"))
    per_line = per_text.groupBy("_host", "line_hash").agg(
        F.count("*").alias("texts"), F.min_by("_text_hash", F.struct(F.col("first_id").isNull(), "first_id", "_text_hash")).alias("first_text")
    )
    boilerplate = per_line.where(F.col("texts") >= min_texts).select("line_hash", "first_text")
    text_key = ["_host", "_text_hash"]
    removed = lines.join(tables.saved(boilerplate, "boilerplate"), "line_hash").where(F.col("_text_hash") != F.col("first_text"))
    # Copies of a text have the same lines at the same places.
    removed = removed.groupBy(*text_key, "place").agg(F.first("chars").alias("chars"))
    removed = removed.groupBy(text_key).agg(F.sum("chars").alias("n_boilerplate_chars"), F.sort_array(F.collect_list("place")).alias("_places"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # Whole texts move only if those that lose lines are too many to broadcast their places.
    cleaned = docs.join(checked_broadcast(tables.saved(removed, "removed")), text_key, "left").fillna(0, ["n_boilerplate_chars"])
    cleaned = cleaned.withColumn("_all_lines", F.when(F.col("_places").isNotNull(), F.split("_text", "\n")))
    cleaned = cleaned.withColumn("clean_text", F.when(F.col("_places").isNull(), F.col("_text")).otherwise(_without("_all_lines", "_places"))).drop("_all_lines")
    chars = F.length("_text")
    enough = chars - F.col("n_boilerplate_chars") >= min_left * chars
    return text_measures(cleaned, "_text").withColumn("base_failed", failed).select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "n_boilerplate_chars", (~F.col("base_failed") & enough).alias("kept"), "clean_text",
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdicts of every document, with `source` as its host, and the CRC-32 of what is left of its text."""
    rules = apply_line_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rules.withColumn("clean_crc32", F.crc32(F.col("clean_text").cast("binary"))).drop("clean_text")
