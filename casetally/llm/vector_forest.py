"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves a bounded sample of the vectors again and again by a random
direction, and every vector of the table is filed in one leaf of each tree.  A
query walks all trees at once: one priority queue holds the branches not taken,
nearest to their cut first, until enough leaves are open.  What those leaves
hold is ranked by exact cosine.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from casetally.llm import tables

#: Cosines this close count as equal until they are computed on the original vectors.
TIE = 1e-9


@dataclass
class Forest:
    """Trees in arrays: node i of a tree sends x right when x @ direction[i] > cut[i]; leaves have no children."""

    direction: list[np.ndarray]
    cut: list[np.ndarray]
    child: list[np.ndarray]  # nodes x 2, -1 for a leaf

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, leaf: int, seed: int = 5) -> Forest:
        """Each cut runs between two random vectors of the node, at the median."""
        rng, forest = np.random.default_rng(seed), cls([], [], [])
        for _ in range(trees):
            direction, cut, child, waiting = [], [], [], [np.arange(len(sample))]
            for rows in waiting:  # grows while it is read
                a, b = sample[rng.choice(rows, 2)] if len(rows) else (np.zeros(sample.shape[1]),) * 2
                side = sample[rows] @ (a - b)
                middle = np.median(side) if len(rows) else 0.0
                right = side > middle
                direction.append(a - b)
                cut.append(middle)
                if len(rows) > leaf and right.any():
                    child.append((len(waiting), len(waiting) + 1))
                    waiting += [rows[~right], rows[right]]
                else:
                    child.append((-1, -1))
            forest.direction.append(np.array(direction))
            forest.cut.append(np.array(cut))
            forest.child.append(np.array(child))
        return forest

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row in every tree: rows x trees."""
        out = np.zeros((len(x), len(self.cut)), np.int64)
        for t, (direction, cut, child) in enumerate(zip(self.direction, self.cut, self.child)):
            inner = np.arange(len(x))
            while len(inner := inner[child[out[inner, t], 0] >= 0]):
                at = out[inner, t]
                right = (x[inner] * direction[at]).sum(axis=1) > cut[at]
                out[inner, t] = child[at, right.astype(int)]
        return out

    def search(self, x: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs that one query opens, best first."""
        margins = [d @ x - c for d, c in zip(self.direction, self.cut)]
        queue, found = [(0.0, t, 0) for t in range(len(self.cut))], []
        while queue and len(found) < leaves:
            missed, t, node = heapq.heappop(queue)
            while self.child[t][node, 0] >= 0:
                margin, (left, right) = margins[t][node], self.child[t][node]
                near, far = (right, left) if margin > 0 else (left, right)
                heapq.heappush(queue, (max(missed, abs(margin)), t, int(far)))
                node = near
            found.append((t, int(node)))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, query_every: int = 50, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    trees: int = 16, leaf: int = 256, sample_rows: int = 100_000, open_leaves: int = 300,
    block_rows: int = 20_000,
) -> DataFrame:
    """The `k` nearest other vectors, by cosine, of every vector whose id is divisible by `query_every`.

    Trees are grown on at most `sample_rows` vectors drawn by hash; all vectors
    are filed and searched.  The bounded sample also bounds the number of leaves,
    so that `open_leaves` is a fixed share of a large table, and recall doesn't
    fall as the table grows.  Leaves grow instead, and one task compares about
    `block_rows` of a leaf's vectors with as many of its queries.  Of equal vectors, the k + 1 with the smallest ids
    stand for all, which loses no neighbour, so copies don't crowd a leaf.
    Missing and zero vectors and those with missing or non-finite components
    take no part, nor do those of another length than most and rows without an id.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    v = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("x"))
    sound = ~F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))) & F.exists("x", lambda c: c != 0)
    v = tables.saved(v.where(F.col("id").isNotNull() & F.col("x").isNotNull() & sound), "vectors")
    usual = v.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    kind = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], kind)
    v = v.where(F.size("x") == usual["n"])
    copy = F.row_number().over(W.partitionBy("x").orderBy("id"))
    index = v.withColumn("copy", copy).where(F.col("copy") <= k + 1).select("id", "x")
    drawn = v.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("x").toPandas()
    unit = lambda x: x / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(axis=1, keepdims=True)
    sample = np.unique(unit(np.stack(drawn["x"])), axis=0)
    grown = Forest.grow(sample, trees, leaf)
    forest = spark.sparkContext.broadcast(grown)
    # A leaf holds at most `leaf` of the sample, and so about that share of the table.
    asking = F.col("id") % query_every == 0
    size = v.agg(F.count("*").alias("held"), F.count_if(asking).alias("asked")).first()
    all_leaves = sum(int((c[:, 0] < 0).sum()) for c in grown.child)
    held_parts = math.ceil(size["held"] * min(1, leaf / len(sample)) / block_rows)
    asked_parts = max(1, math.ceil(size["asked"] * min(1, open_leaves / all_leaves) / block_rows))

    def part(ids: pa.Array, parts: int) -> np.ndarray:
        """A part for each id, the same whenever a task runs again."""
        return ((ids.to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % parts

    def blocks(b: pa.RecordBatch, tree: np.ndarray, leaf_of: np.ndarray, asks: bool) -> Iterator[pa.RecordBatch]:
        """The rows once for each part of the other side that they meet in their leaf."""
        own = part(b.column("id"), asked_parts if asks else held_parts)
        for other in range(held_parts if asks else asked_parts):
            block = other * asked_parts + own if asks else own * asked_parts + other
            yield pa.RecordBatch.from_arrays(
                [pa.array(tree.astype(np.int32)), pa.array(leaf_of), pa.array(block), b.column("id"), b.column("x"), pa.array(np.full(len(own), asks))],
                ["tree", "leaf", "block", "id", "x", "asks"],
            )

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                found = forest.value.leaves(unit(_matrix(b.column("x"))))
                for t in range(trees):
                    yield from blocks(b, np.full(len(found), t), found[:, t], asks=False)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                opened = [forest.value.search(q, open_leaves) for q in unit(_matrix(b.column("x")))]
                row = np.repeat(np.arange(len(opened)), [len(o) for o in opened])
                tree, leaf_of = np.array([p for o in opened for p in o]).T
                yield from blocks(b.take(pa.array(row)), tree, leaf_of, asks=True)

    filed = f"tree int, leaf long, block long, id long, x {v.schema['x'].dataType.simpleString()}, asks boolean"
    queries = v.where(asking)
    both = index.mapInArrow(file, filed).unionByName(queries.mapInArrow(ask, filed))

    def rank(table: pa.Table) -> pa.Table:
        asks = np.array(table.column("asks").to_pylist(), bool)
        x, ids = _matrix(table.column("x").combine_chunks()), table.column("id").to_numpy()
        held, own = unit(x[~asks]), ids[~asks]
        parts = [[], [], []]
        for q, i in zip(unit(x[asks]), ids[asks]):
            near = held @ q
            near[own == i] = -2
            best = np.flatnonzero(near >= (np.partition(near, -k)[-k] - TIE if len(near) > k else -1.5))
            best = best[near[best] > -1.5]
            for part, values in zip(parts, (np.full(len(best), i), own[best], near[best])):
                part.append(values)
        query, found = (np.concatenate([np.zeros(0, np.int64), *p]) for p in parts[:2])
        return pa.table({"query_id": query, "vec_id": found, "near": np.concatenate([np.zeros(0), *parts[2]])})

    near = both.groupBy("tree", "leaf", "block").applyInArrow(rank, "query_id long, vec_id long, near double")
    near = near.groupBy("query_id", "vec_id").agg(F.max("near").alias("near"))
    # All that tie with the k-th stay until the exact score settles their order.
    kth = F.nth_value("near", k).over(W.partitionBy("query_id").orderBy(F.desc("near")).rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    near = near.withColumn("kth", kth).where(F.col("kth").isNull() | (F.col("near") >= F.col("kth") - TIE))
    exact = v.select("id", F.col("x").cast("array<double>").alias("x")).dropDuplicates(["id"])
    near = near.join(exact.withColumnsRenamed({"id": "query_id"}), "query_id").join(exact.withColumnsRenamed({"id": "vec_id", "x": "y"}), "vec_id")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    near = near.withColumn("score", dot("x", "y") / (F.sqrt(dot("x", "x")) * F.sqrt(dot("y", "y"))))
    order = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
