"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature is cut into bins, and the model is a table of one number per bin
(and per pair of bins for a few feature pairs).  The tables are learned by
cyclic boosting: feature after feature, a shallow tree over the bins is fitted
to what the model still gets wrong and a small part of it is added to that
feature's table.  Scoring a text is a sum of table entries, so every part of a
score can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm import tables
from casetally.llm.language_id import held_out
from casetally.llm.text_blocks import TextBlock, shingle_hashes, text_blocks

FEATURES = (
    "log_words", "word_length", "upper_share", "digit_share", "comma_stop_share", "exclamation_share", "bar_share",
    "symbol_share", "markup_share", "line_words", "same_as_last_share", "distinct_words", "distinct_runs", "long_words",
)
_BYTES = np.arange(256)
_CLASSES = [
    np.isin(_BYTES, list(chars))
    for chars in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b",.;:?", b"!", b"|", b"#*$%&@=+~^\\/", b"<>{}[]_")
]


def text_features(block: TextBlock) -> np.ndarray:
    """rows x FEATURES, from the whole texts of a block; an empty text has zeros."""
    starts, ends, first = block.words()
    n = np.diff(first)
    some, hashes = np.maximum(n, 1), block.word_hashes(starts, ends)
    lengths = np.concatenate([[0], np.cumsum(ends - starts)])
    chars = lengths[first[1:]] - lengths[first[:-1]]
    same = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes):
        same[2:] = np.cumsum(hashes[1:] == hashes[:-1])
    long_words = np.concatenate([[0], np.cumsum(ends - starts > 20)])
    distinct = np.zeros((len(n), 2))
    for i in np.flatnonzero(n):
        own = hashes[first[i] : first[i + 1]]
        runs = shingle_hashes(own, 3)
        distinct[i] = len(np.unique(own)) / len(own), len(np.unique(runs)) / len(runs)
    counts = [block.sums(kind[block.data]) for kind in _CLASSES]
    lines = block.sums(block.data == 10) + 1
    columns = [np.log1p(n), chars / some, *(c / np.maximum(chars, 1) for c in counts), np.log1p(n / lines)]
    columns += [(same[first[1:]] - same[np.minimum(first[:-1] + 1, first[1:])]) / some, *distinct.T]
    columns.append((long_words[first[1:]] - long_words[first[:-1]]) / some)
    return np.where(n[:, None] > 0, np.column_stack(columns), 0.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, splits: int, smooth: float) -> np.ndarray:
    """A step function over ordered bins: cut `splits` times where the fit gains most."""
    value = lambda g, w: g * g / (w + smooth)
    cuts, g, w = [0, len(gradient)], np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    for _ in range(splits):
        best = (1e-12, None)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gain = value(g[at] - g[a], w[at] - w[a]) + value(g[b] - g[at], w[b] - w[at]) - value(g[b] - g[a], w[b] - w[a])
                best = max(best, (float(gain.max()), int(at[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.empty(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = (g[b] - g[a]) / (w[b] - w[a] + smooth)
    return out


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[np.ndarray, float]:
    """The best cut of a bin grid into four quarters, as a table, and its gain."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))

    def quarters(x: np.ndarray) -> list[np.ndarray]:
        corner, down, right, whole = x[1:-1, 1:-1], x[-1:, 1:-1], x[1:-1, -1:], x[-1, -1]
        return [corner, right - corner, down - corner, whole - right - down + corner]

    if min(gradient.shape) < 2:
        return np.zeros_like(gradient), 0.0
    parts = list(zip(quarters(g), quarters(w)))
    gain = sum(a * a / (b + smooth) for a, b in parts)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    out = np.empty_like(gradient)
    for (a, b), rows, columns in zip(parts, (slice(0, i + 1),) * 2 + (slice(i + 1, None),) * 2, (slice(0, j + 1), slice(j + 1, None)) * 2):
        out[rows, columns] = a[i, j] / (b[i, j] + smooth)
    return out, float(gain.max())


@dataclass
class AdditiveModel:
    """Bin edges and tables; the sum of a row's entries is the log-odds of a good text."""

    edges: list[np.ndarray] = field(default_factory=list)
    constant: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability from 0 to 1 that each row is a good text."""
        total = np.full(len(x), self.constant)
        if self.edges:
            b = self.bins(x)
            total += sum(t[b[:, i]] for i, t in enumerate(self.single))
            for (i, j), t in self.pairs.items():
                total += t[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def fit_additive(
    x: np.ndarray, y: np.ndarray, bins: int = 48, rounds: int = 300, rate: float = 0.1, pairs: int = 8, smooth: float = 5.0
) -> AdditiveModel:
    """Boost one table per feature in turn, then one per pair for the `pairs` pairs that gain most.

    Without rows the model gives 0.5 to everything; with one label only, nearly
    that label.
    """
    if not len(y):
        return AdditiveModel()
    rate_of_good = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, bins + 1)[1:-1])) for i in range(x.shape[1])]
    model = AdditiveModel(edges, float(np.log(rate_of_good / (1 - rate_of_good))))
    b, sizes = model.bins(x), [len(e) + 1 for e in edges]
    model.single = [np.zeros(n) for n in sizes]
    total = np.full(len(y), model.constant)
    for _ in range(rounds):
        for i, n in enumerate(sizes):
            p = 1 / (1 + np.exp(-total))
            step = rate * _tree(np.bincount(b[:, i], y - p, n), np.bincount(b[:, i], p * (1 - p), n), 3, smooth)
            model.single[i] += step
            total += step[b[:, i]]

    def grid(i: int, j: int) -> tuple[np.ndarray, float]:
        p, cell, shape = 1 / (1 + np.exp(-total)), b[:, i] * sizes[j] + b[:, j], (sizes[i], sizes[j])
        sums = [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (y - p, p * (1 - p))]
        return _pair_tree(*sums, smooth)

    gains = {(i, j): grid(i, j)[1] for i in range(len(sizes)) for j in range(i)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pairs = {p: np.zeros((sizes[p[0]], sizes[p[1]])) for p in chosen}
    for _ in range(rounds // 3):
        for i, j in chosen:
            step = rate * grid(i, j)[0]
            model.pairs[i, j] += step
            total += step[b[:, i], b[:, j]]
    return model


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = 20_000
) -> AdditiveModel:
    """Learn `label_col` (0 or 1) of `labels` from at most `rows` of the labelled documents, drawn by hash.

    Missing labels teach nothing.  The drawn labels go to the texts, which stay
    where they are read; only their features reach the driver.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label"))
    marked = marked.orderBy(F.xxhash64("_id"), "_id", "label").limit(rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(marked), "_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in text_blocks(b.column("text")):
                x = text_features(block)
                label = b.column("label").slice(block.first_row, len(x))
                yield pa.RecordBatch.from_arrays([label, pa.array(list(x), pa.list_(pa.float64()))], ["label", "x"])

    found = texts.select("text", "label").mapInArrow(measure, "label double, x array<double>").collect()
    found.sort()
    return fit_additive(np.array([r["x"] for r in found]).reshape(-1, len(FEATURES)), np.array([r["label"] for r in found]))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add score and predicted (1 from `threshold` on) to `docs`; columns of those names are replaced.

    Missing texts are scored as empty ones.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [shared.value.score(text_features(block)) for block in text_blocks(b.column(at))]
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(np.concatenate([np.zeros(0), *found]))], [*b.schema.names, "score"]
            )

    scored = docs.mapInArrow(score, tables.extended(docs, "score double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    out = held_out("doc_id", 4, 2)
    model = fit_quality(docs, labels.where(~out))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted")
