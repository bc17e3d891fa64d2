"""Compress vectors to short codes with one codebook per part, fitted by Lloyd's algorithm on cover trees.

A vector is cut into equal parts, and each part is replaced by the number of
its nearest codebook entry.  Every block of rows keeps a cover tree of each
part: nodes with a centre, the radius that covers all points below, and running
sums of the points in tree order.  If even the farthest point of a node has the
same nearest entry, by the triangle inequality, its whole subtree is assigned at
once and its sum is one difference.  Only ambiguous nodes are opened, and only
ambiguous leaves compare points exactly.

Vectors are rounded down to integers first.  All sums and distances are exact,
so the result doesn't depend on how the rows are split.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm import tables

#: Components are kept in steps of one to so many.
SCALE = 1024
#: Above this size, squared distances of long parts might no longer be exact.
LARGEST = 2**21
#: Rows that share cover trees.  Building one compares all pairs of its points.
BLOCK_ROWS = 2048
#: Nodes with no more points aren't divided.
LEAF_POINTS = 8


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of `a` to all of `b`, exact for integers."""
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


@dataclass
class CoverTree:
    """The points of one part in tree order; node i covers points[start[i]:end[i]].

    Its children are nodes first[i] to last[i]; a leaf has none.
    """

    order: np.ndarray
    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        """Halve the covering radius from level to level.

        The centres below a node lie further apart than the new radius, and
        every point belongs to one within it.
        """
        apart = np.sqrt(np.maximum(_squared(points, points), 0)).astype(np.float32)
        order = np.arange(len(points))
        nodes = [[0, float(apart[0].max()), 0, len(points), 0, 0]]
        at = 0
        while at < len(nodes):
            centre, radius, start, end = nodes[at][:4]
            here = order[start:end]
            if end - start > LEAF_POINTS and radius > 0:
                centres, owner = _net(apart, here, centre, radius / 2)
                # A node that falls apart into single points saves no comparison.
                if len(centres) <= len(here) // 2:
                    by_owner = np.argsort(owner, kind="stable")
                    order[start:end] = here[by_owner]
                    ends = start + np.cumsum(np.bincount(owner, minlength=len(centres)))
                    nodes[at][4:] = [len(nodes), len(nodes) + len(centres)]
                    for c, s, e in zip(centres, [start, *ends[:-1]], ends):
                        nodes.append([c, float(apart[c, order[s:e]].max()), int(s), int(e), 0, 0])
            at += 1
        centre, radius, *bounds = zip(*nodes)
        return cls(order.astype(np.int32), points[order].astype(np.int32), points[list(centre)].astype(np.int32), np.array(radius), *[np.array(b, np.int32) for b in bounds])

    def assign(self, book: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ranges of points and their nearest row of `book` (all rows differ): start, end and entry.

        Of equally near rows the first one counts.
        """
        nodes = np.zeros(1, np.int64)
        while len(nodes):
            if len(book) > 1:
                to_entries = np.sqrt(_squared(self.centre[nodes].astype(np.float64), book))
                nearest = to_entries.argmin(axis=1)
                two = np.partition(to_entries, 1, axis=1)
                sure = 2 * self.radius[nodes] * (1 + 1e-6) + 1e-3 < two[:, 1] - two[:, 0]
            else:
                nearest, sure = np.zeros(len(nodes), np.int64), np.ones(len(nodes), bool)
            yield self.start[nodes[sure]], self.end[nodes[sure]], nearest[sure]
            open_nodes = nodes[~sure]
            leaf = self.first[open_nodes] == self.last[open_nodes]
            points = _ranges(self.start[open_nodes[leaf]], self.end[open_nodes[leaf]])
            if len(points):
                yield points, points + 1, _squared(self.points[points].astype(np.float64), book).argmin(axis=1)
            nodes = _ranges(self.first[open_nodes[~leaf]], self.last[open_nodes[~leaf]])


def _net(apart: np.ndarray, points: np.ndarray, first: int, radius: float) -> tuple[list[int], np.ndarray]:
    """Centres further than `radius` apart, `first` among them, and for each point the centre that covers it."""
    owner = np.full(len(points), -1)
    centres, centre = [], first
    while True:
        owner[(owner < 0) & (apart[centre, points] <= radius)] = len(centres)
        centres.append(centre)
        free = np.argmax(owner < 0)
        if owner[free] >= 0:
            return centres, owner
        centre = int(points[free])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    sizes = (ends - starts).astype(np.int64)
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _distinct(book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries that no earlier one equals, in order, and their numbers in `book`."""
    numbers = np.sort(np.unique(book, axis=0, return_index=True)[1])
    return book[numbers].astype(np.float64), numbers


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """id, vector in whole steps of 1/1024 (rounded down), and the columns `others` as they are.

    Rows without a vector, and those with a missing or non-finite component, are left out.
    """
    x = F.col(vector_col)
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    within = lambda v: F.greatest(F.least(v, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
    steps = F.transform(x, lambda v: F.floor(within(v.cast("double") * SCALE)).cast("int"))
    complete = vectors.where(x.isNotNull()).where(F.forall(x, lambda v: F.coalesce(finite(v), F.lit(False))))
    return complete.select(F.col(id_col).alias("id"), steps.alias("vector"), *others)


def _blocks(whole: DataFrame, parts: int) -> DataFrame:
    """Rows of up to `BLOCK_ROWS` vectors: `rows` (their columns but the vector) and `trees` (one cover tree per part)."""
    names = [c for c in whole.columns if c != "vector"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, BLOCK_ROWS):
                block = b.slice(at, BLOCK_ROWS)
                vectors = np.array(block.column("vector").flatten().to_numpy(), np.float64).reshape(block.num_rows, -1)
                if np.abs(vectors).max() >= LARGEST:
                    raise ValueError(f"a component is {LARGEST // SCALE} or more")
                trees = pickle.dumps([CoverTree.of(p) for p in np.split(vectors, parts, axis=1)])
                sink = pa.BufferOutputStream()
                rows = block.select(names)
                with pa.ipc.new_stream(sink, rows.schema) as out:
                    out.write_batch(rows)
                yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()]), pa.array([trees], pa.binary())], ["rows", "trees"])

    return whole.mapInArrow(build, "rows binary, trees binary")


def _improved(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """One round: every entry becomes the rounded-down mean of the parts nearest to it; unused entries stay."""
    shared = blocks.sparkSession.sparkContext.broadcast([_distinct(b) for b in books])
    width = books[0].shape[1]
    names = ["part", "entry", "n", *[f"s{i}" for i in range(width)]]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(shared.value), max(len(n) for _, n in shared.value), width + 1), np.int64)
        for b in batches:
            for trees in b.column(0).to_pylist():
                for total, tree, (book, _) in zip(totals, pickle.loads(trees), shared.value):
                    running = np.zeros((len(tree.points) + 1, width + 1), np.int64)
                    running[1:, 0] = 1
                    running[1:, 1:] = tree.points
                    np.cumsum(running, axis=0, out=running)
                    for start, end, entry in tree.assign(book):
                        np.add.at(total, entry, running[end] - running[start])
        part, entry = np.nonzero(totals[:, :, 0])
        found = np.column_stack([part, entry, totals[part, entry]])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found.T], names)

    sums = blocks.select("trees").mapInArrow(summed, ", ".join(f"{n} long" for n in names))
    sums = sums.groupBy("part", "entry").agg(*[F.sum(n).alias(n) for n in names[2:]])
    improved = [b.copy() for b in books]
    for part, entry, n, *total in sums.collect():  # at most one row for each entry
        improved[part][shared.value[part][1][entry]] = np.array(total, np.int64) // n
    return improved


@dataclass
class Compressed:
    """`codes`: id, code (bytes, one entry number per part), error and the further columns; `books`: entries by part."""

    codes: DataFrame
    books: list[np.ndarray]


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4, others: tuple[str, ...] = ()
) -> Compressed:
    """Fit a codebook of at most 256 `entries` for each part, and encode every vector.

    The codebooks start as the parts of the vectors with the smallest ids
    (missing ids last, equal ones by vector) and are improved for `rounds`.
    `error` is the squared distance between a vector, in steps of 1/1024, and
    what its code stands for.  Of equally near entries the first counts.

    Rows that miss a vector or a component, or hold a component that isn't
    finite, are left out.  So are empty vectors and those of another length than
    the first one's.  A length that doesn't divide into `parts`, or a component
    of 2048 or more, raises an error.  Repeated rows each count.  Without
    vectors there are no codes and no entries.
    """
    whole = whole_vectors(vectors, id_col, vector_col, *others).where(F.size("vector") > 0)
    by_id = [F.col("id").asc_nulls_last(), "vector"]
    first = whole.orderBy(*by_id).limit(1).collect()
    length = len(first[0]["vector"]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components don't divide into {parts} parts")
    whole = whole.where(F.size("vector") == length)
    start = np.array([r["vector"] for r in whole.orderBy(*by_id).limit(entries).collect()], np.int64).reshape(-1, length)
    books = np.split(start, parts, axis=1)
    blocks = tables.saved(_blocks(whole, parts), "cover-trees")
    for _ in range(rounds if len(start) else 0):
        books = _improved(blocks, books)
    return Compressed(_encoded(blocks, books, whole.drop("vector")), books)


def _encoded(blocks: DataFrame, books: list[np.ndarray], like: DataFrame) -> DataFrame:
    """The rows of `blocks` with the code and error of each vector."""
    shared = blocks.sparkSession.sparkContext.broadcast([_distinct(b) for b in books])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for packed, trees in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                rows = pa.ipc.open_stream(packed).read_next_batch()
                codes, error = np.zeros((rows.num_rows, len(books)), np.uint8), np.zeros(rows.num_rows, np.int64)
                for i, (tree, (book, numbers)) in enumerate(zip(pickle.loads(trees), shared.value)):
                    nearest = np.zeros(rows.num_rows, np.int64)
                    for start, end, entry in tree.assign(book):
                        nearest[_ranges(start, end)] = np.repeat(entry, end - start)
                    codes[tree.order, i] = numbers[nearest]
                    error[tree.order] += ((tree.points - book[nearest].astype(np.int64)) ** 2).sum(axis=1)
                columns = [*rows.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "code", "error"])

    return blocks.mapInArrow(encode, tables.extended(like, "code binary, error long"))


def entries_text(books: list[np.ndarray]) -> str:
    """All codebook components by part, entry and position, joined by commas."""
    return ",".join(str(x) for book in books for x in book.ravel())


def label_errors(codes: DataFrame, label: Column) -> DataFrame:
    """`codes` with label_error, the error summed over all rows of the same label; missing labels go together."""
    codes = codes.withColumn("_label", F.coalesce(F.concat(F.lit("="), label.cast("string")), F.lit("")))
    errors = codes.groupBy("_label").agg(F.sum("error").alias("label_error"))
    return codes.join(errors, "_label").drop("_label")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-byte code of every embedding, its error and that of its label, and a fingerprint of the codebooks."""
    found = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), others=("label",))
    fingerprint = hashlib.sha256(entries_text(found.books).encode()).hexdigest()
    codes = label_errors(tables.saved(found.codes, "vector-codes"), F.col("label"))
    return codes.select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(fingerprint).alias("codebooks_sha256")
    )
