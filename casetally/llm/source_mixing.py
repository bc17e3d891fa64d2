"""Mix sources to target weights with Sainte-Laguë apportionment.

The corpus is dealt into seeded shards.  In each shard, blocks of equally many
words are awarded one by one to the source with the highest quotient
target / (2 * blocks + 1), which gives every source an integer quota per
shard.  A source then fills its quota from its documents in seeded order,
starting over when the quota exceeds what it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from casetally.llm import tables

WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, share: float, repeats: float, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words wanted from each source: one row per `source_key` with source_size and target.

    Sources in code-point order, the missing one last, weigh `weights` in turn.
    Together they get `share` times all words, but none more than `repeats`
    times its own; what is over goes to the others by weight.  With sources
    sorted by the level at which they fill up, those that fill are a prefix, so
    two running sums settle every target.
    """
    per_source = sizes.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    t = per_source.withColumn("weight", weight).withColumn("cap", repeats * F.col("source_size"))
    by_level = W.orderBy(F.col("cap") / F.col("weight"), "source_key")
    everything = W.partitionBy()
    before = by_level.rowsBetween(W.unboundedPreceding, -1)
    budget = share * F.sum("source_size").over(everything)
    t = t.withColumns(
        {
            "budget": budget,
            "level": (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
        }
    ).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    spent, used = F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)), F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0))
    open_level = (F.col("budget") - spent.over(everything)) / used.over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(open_level * F.col("weight"))
    return t.select("source_key", "source_size", target.alias("target"))


def apportion(votes: DataFrame, group: str, party: str, block: int) -> DataFrame:
    """Sainte-Laguë awards per `group`: `quota` blocks for each `party` by its `votes` (words wanted).

    As many blocks are awarded as the group's votes hold, rounded.  In the end
    every party has votes / divisor blocks, rounded, for a divisor common to the
    group.  As rounding moves each of n parties by at most half a block, the
    divisor lies between votes / (blocks + n / 2) and votes / (blocks - n / 2) of
    the group.  Only the quotients between these bounds compete: about two for
    each party, however large the quotas are.
    """
    total = F.sum("votes").over(W.partitionBy(group))
    seats = F.round(total / block)
    rounding = F.count(F.when(F.col("votes") > 0, 1)).over(W.partitionBy(group)) / 2
    awarded = lambda blocks: F.when(total > 0, F.col("votes") / total * blocks).otherwise(0.0)
    # One block more on either side allows for the precision of the divisions.
    v = votes.withColumns({
        "seats": seats, "sure": F.greatest(F.floor(awarded(seats - rounding) - 0.5) - 1, F.lit(0)), "most": F.ceil(awarded(seats + rounding) + 0.5) + 1,
    })
    v = v.withColumn("rest", F.col("seats") - F.sum("sure").over(W.partitionBy(group)))
    bids = v.withColumn("bid", F.explode(F.sequence(F.lit(0).cast("long"), F.col("most") - F.col("sure"))))
    quotient = F.col("votes") / (2 * (F.col("sure") + F.col("bid")) + 1)
    rank = F.row_number().over(W.partitionBy(group).orderBy(F.desc(quotient), party, "bid"))
    won = F.sum(F.when((F.col("rank") <= F.col("rest")) & (F.col("votes") > 0), 1).otherwise(0))
    return (
        bids.withColumn("rank", rank)
        .groupBy(group, party)
        .agg((F.first("sure") + won).cast("long").alias("quota"))
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.5,
    repeats: int = 2,
    block: int = 64,
    shard_words: int = 2_000_000,
    seed: int = 17,
    turn_col: str | None = None,
) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    Returns id, size (words), source_size, target (of its source) and taken.
    taken is at most `repeats` times size; except for one document per source
    and shard, where the quota ends, it is a multiple of size.  Missing and
    empty texts have size 0 and are not taken; missing sources are one source.
    The same rows and seed give the same mix, whatever their partitioning.
    The seeded order is that of `turn_col`, by default the id.
    """
    sizes = docs.select(
        F.col(id_col).alias("_id"),
        F.col(source_col).cast("string").alias("source"),
        tables.word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(turn_col or id_col), F.lit(seed)).alias("turn"),
    )
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sizes = tables.saved(sizes.withColumn("source_key", key), "sizes")
    all_words = sizes.agg(F.sum("size")).first()[0] or 0
    sizes = sizes.withColumn("shard", F.pmod("turn", F.lit(all_words // shard_words + 1)))
    targets = source_targets(sizes, share, float(repeats))
    strata = sizes.groupBy("shard", "source_key").agg(F.sum("size").alias("stratum_size")).join(targets, "source_key")
    wanted = F.when(F.col("source_size") > 0, F.col("target") * F.col("stratum_size") / F.col("source_size"))
    strata = tables.saved(strata.withColumn("votes", F.coalesce(wanted, F.lit(0.0))), "strata")
    quotas = strata.join(apportion(strata.select("shard", "source_key", "votes"), "shard", "source_key", block), ["shard", "source_key"])
    words = F.least(F.col("quota") * block, repeats * F.col("stratum_size"))
    quotas = quotas.select("shard", "source_key", "source_size", "target", "stratum_size", words.alias("words"))
    in_order = W.partitionBy("shard", "source_key").orderBy("turn", "size", "_id").rowsBetween(W.unboundedPreceding, -1)
    rounds = F.when(F.col("stratum_size") > 0, F.floor(F.col("words") / F.col("stratum_size"))).otherwise(0)
    last = F.col("words") - rounds * F.col("stratum_size") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    taken = rounds * F.col("size") + F.greatest(F.least(last, F.col("size")), F.lit(0))
    return sizes.join(quotas, ["shard", "source_key"]).select(
        F.col("_id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each: sources weigh 3, 1, 2 in turn, 1.5 times all words."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
