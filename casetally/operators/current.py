"""Merge successive exports into a current table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_export_rows(records: DataFrame, key: str, *then: str, version: tuple[str, ...] = ("pulled_at", "export_file")) -> DataFrame:
    """Keep, for each `key`, the rows from its most recent export file.

    The most recent file is the one with the greatest ``pulled_at`` among the
    key's rows, the greater ``export_file`` name breaking ties, and after it the
    greatest values of the columns `then`.  All rows of the
    key in that file stay, so a record repeated inside one export stays
    repeated; rows from older exports are dropped.  A missing key is a key of
    its own.

    Records that carry a number for each export file can name it as the only
    `version`; it is never missing.  Its extremes are kept in place while rows
    are combined, where the maximum of several columns makes Spark sort the rows
    of each task.  Only keys of several exports then meet the records again, to
    take the older ones away.

    The latest (pulled_at, export_file) per key is an aggregate, combined in
    each task before the shuffle, and the records are kept by a semi join on
    (key, pulled_at, export_file).  Unlike a window over the key, this stays
    balanced when one key holds a large share of the records: the aggregate
    moves one row per key and task, and adaptive execution splits a skewed
    join partition.
    """
    version = (*version, *then)
    if len(version) == 1:
        (number,) = version
        exports = records.groupBy(key).agg(F.min(number).alias("_first"), F.max(number).alias("_last"))
        repeated = exports.where("_first < _last").select(F.col(key).alias("_k"), "_last")
        return records.join(repeated, records[key].eqNullSafe(repeated["_k"]) & (records[number] < repeated["_last"]), "left_anti")
    latest = records.groupBy(key).agg(F.max(F.struct(*version)).alias("_v"))
    latest = latest.select(F.col(key).alias("_k"), *[F.col(f"_v.{c}").alias(f"_{c}") for c in version])
    match = records[key].eqNullSafe(latest["_k"])
    for c in version:
        match &= records[c].eqNullSafe(latest[f"_{c}"])
    return records.join(latest, match, "left_semi")
