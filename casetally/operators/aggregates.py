"""Counts, shares, top-N with ties and zero-filled pivots.

Counts are of rows, never of distinct ids: a row multiplied by a lookup join
counts once per copy, as in the source reports.  A missing key is a group of
its own and counts in every share's denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.numeric import percent


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "total") -> DataFrame:
    """Rows per key (partial aggregation before the shuffle)."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def with_total(counts: DataFrame, count_col: str, name: str = "_total") -> DataFrame:
    """Add the sum of `count_col` over all rows of an aggregated table.

    A window over the aggregated rows supplies it, so the input is planned once;
    it gathers one row per group, not the records.
    """
    return counts.withColumn(name, F.sum(count_col).over(Window.partitionBy()))


def share_by(
    df: DataFrame,
    keys: str | Sequence[str],
    name: str = "per",
    count_name: str | None = None,
) -> DataFrame:
    """Percentage of all rows per key, unrounded; the shares sum to 100."""
    counts = with_total(count_by(df, keys, "_n"), "_n")
    out = counts.withColumn(name, percent(F.col("_n"), F.col("_total"))).drop("_total")
    if count_name:
        return out.withColumnRenamed("_n", count_name)
    return out.drop("_n")


def top_n_with_ties(
    df: DataFrame, measure: str, n: int, partition: Sequence[str] = ()
) -> DataFrame:
    """Keep rows that fewer than `n` rows (per partition) beat on `measure`.

    This is ``rank() <= n``: ties at the cut are all kept, so more than `n`
    rows may come back.  Spark plans the rank filter as a per-partition top-n
    before the shuffle, so only candidates move.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= n).drop("_rank")


def ordered(df: DataFrame, measure: str, *tiebreak: str, ascending: bool = False) -> DataFrame:
    """Sort by a measure (descending by default, nulls last), then by the keys."""
    m = F.col(measure).asc_nulls_last() if ascending else F.col(measure).desc_nulls_last()
    return df.orderBy(m, *[F.col(k).asc_nulls_last() for k in tiebreak])


def chart_positions(df: DataFrame, category: str, measure: str, partition: Sequence[str] = ()) -> DataFrame:
    """Bar-chart order of categories: position 1 for the greatest mean measure.

    Equal means are ordered by category (binary string order); positions run
    1..n without gaps.
    """
    means = df.groupBy(*partition, category).agg(F.avg(measure).alias(measure))
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc(), F.col(category).asc_nulls_last())
    return means.withColumn("position", F.row_number().over(w).cast("int"))


def pivot_counts(
    df: DataFrame,
    rows: Sequence[str],
    column: Column | str,
    values: Sequence,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Row counts per `rows` key, one column per value of `column`, zero-filled.

    The pivot values are passed explicitly, so Spark needs no extra job to
    find them and the output columns are known before any data is read.
    """
    column = F.col(column) if isinstance(column, str) else column
    names = list(names) if names is not None else [str(v) for v in values]
    aggs = [F.count(F.when(column == F.lit(v), F.lit(1))).alias(name) for v, name in zip(values, names)]
    if not aggs:
        return df.select(*rows).distinct()
    return df.groupBy(*rows).agg(*aggs)


def row_total(df: DataFrame, columns: Sequence[str], name: str = "total") -> DataFrame:
    """Add the sum of `columns` as a new column."""
    total = F.lit(0).cast("bigint")
    for c in columns:
        total = total + F.col(c)
    return df.withColumn(name, total)


def strict_mean(c: str) -> Column:
    """Mean that is null when any input is null (or when there are no rows)."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))
