"""Language identification with a string kernel.

Two texts are as similar as the number of character 1-, 2- and 3-grams that
both hold (blended spectrum, presence only), divided by the geometric mean of
their own numbers.  Nyström landmarks turn the kernel into a short feature
vector, and one ridge regression per language, that language against the rest,
scores it.  Texts are scored in batches by matrix products.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from casetally.llm import tables

UNKNOWN = "und"
BATCH = 128


@dataclass
class NGrams:
    """Which 1-, 2- and 3-grams of letters a text holds.

    `symbols` maps code points to numbers below `size`: 0 for anything but
    letters, 1 for letters outside the alphabet, and one for each letter in it,
    upper and lower case alike.
    """

    symbols: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: list[str], size: int) -> NGrams:
        letters = Counter(c for t in texts for c in t.lower() if c.isalpha())
        common = sorted(letters, key=lambda c: (-letters[c], c))[: size - 2]
        symbols = np.array([chr(i).isalpha() for i in range(0x110000)], np.uint8)
        for i, c in enumerate(common):
            symbols[ord(c)] = i + 2
            if len(c.upper()) == 1:
                symbols[ord(c.upper())] = i + 2
        return cls(symbols, size)

    def present(self, text: str) -> np.ndarray:
        """A flag for each possible n-gram."""
        s = self.symbols[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int32)
        out, a = np.zeros(self.size + self.size**2 + self.size**3, bool), self.size
        out[s] = True
        pairs = s[:-1] * a + s[1:]
        out[a + pairs] = True
        out[a + a * a + pairs[:-1] * a + s[2:]] = True
        out[0] = out[a] = out[a + a * a] = False  # nothing but blanks and marks
        return out


@dataclass
class Kernel:
    """Similarity of texts to the landmark texts."""

    ngrams: NGrams
    columns: np.ndarray  # the n-grams that landmarks hold
    landmarks: np.ndarray  # columns x landmarks, 0 or 1, divided by the root of the landmark's own number

    @classmethod
    def of(cls, texts: list[str], alphabet: int) -> Kernel:
        ngrams = NGrams.of(texts, alphabet)
        held = np.array([ngrams.present(t) for t in texts])
        columns = np.flatnonzero(held.any(axis=0))
        norms = np.sqrt(np.maximum(held.sum(axis=1), 1))
        return cls(ngrams, columns, (held[:, columns] / norms[:, None]).T.astype(np.float32))

    def rows(self, texts: list[str]) -> np.ndarray:
        """texts x landmarks."""
        held, norms = np.empty((len(texts), len(self.columns)), np.float32), np.empty(len(texts))
        for i, text in enumerate(texts):
            present = self.ngrams.present(text)
            held[i], norms[i] = present[self.columns], max(1, np.count_nonzero(present))
        return (held @ self.landmarks) / np.sqrt(norms)[:, None]


@dataclass
class LanguageModel:
    """Languages and, for each, the weight of every landmark and a constant."""

    languages: list[str]
    kernel: Kernel | None
    weights: np.ndarray | None

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and how sure it is, from 0 to 1."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        for at in range(0, len(known), BATCH):
            rows = known[at : at + BATCH]
            kernel = self.kernel.rows([texts[i] for i in rows])
            margins = kernel @ self.weights[:-1] + self.weights[-1]
            for i, best, margin in zip(rows, margins.argmax(axis=1), margins.max(axis=1)):
                names[i], scores[i] = self.languages[best], min(1.0, max(0.0, (margin + 1) / 2))
        return names, scores


def fit_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 400,
    landmarks_per_language: int = 32,
    alphabet: int = 64,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit on at most `per_language` different texts of each language, those with the smallest hashes.

    Every text is used whole, and copies count once.  Kernel rows are computed
    where the texts are; only those rows and the landmark texts reach the
    driver.  Rows without text or language teach nothing; without any such row
    the model knows no language.
    """
    sample = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sample = sample.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = sample.withColumn("hash", F.xxhash64("text"))
    # Hashes are spread evenly, so about twice the texts needed lie below this limit, however many a language has.
    # The model holds landmarks for every language, so a row for each is small.
    share = F.least(F.lit(1.0), 2.0 * (per_language + 50) / F.approx_count_distinct("hash"))
    limits = F.broadcast(sample.groupBy("lang").agg(((share * 2 - 1) * 2.0**63).alias("limit")))
    sample = sample.join(limits, "lang").where(F.col("hash") <= F.col("limit")).dropDuplicates(["lang", "hash"])
    turn = F.row_number().over(W.partitionBy("lang").orderBy("hash"))
    sample = sample.select("lang", "text", turn.alias("turn")).where(F.col("turn") <= per_language)
    sample = tables.saved(sample, "languages")
    chosen = sample.where(F.col("turn") <= landmarks_per_language).orderBy("lang", "turn").collect()
    if not chosen:
        return LanguageModel([], None, None)
    texts = [r["text"] for r in chosen]
    kernel = Kernel.of(texts, alphabet)
    shared = sample.sparkSession.sparkContext.broadcast(kernel)

    def kernel_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, BATCH):
                part = b.slice(at, BATCH)
                rows = shared.value.rows(part.column("text").to_pylist()).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(list(rows))], ["lang", "kernel"])

    rows = sample.select("text", "lang").mapInArrow(kernel_rows, "lang string, kernel array<double>").collect()
    languages = sorted({r["lang"] for r in rows})
    x = np.array([r["kernel"] for r in rows])
    y = np.array([[1.0 if r["lang"] == name else -1.0 for name in languages] for r in rows])
    values, vectors = np.linalg.eigh(kernel.rows(texts).astype(np.float64))
    keep = values > 1e-6 * values.max()
    to_features = vectors[:, keep] / np.sqrt(values[keep])
    features = np.hstack([x @ to_features, np.ones((len(x), 1))])
    penalty = ridge * np.eye(features.shape[1])
    penalty[-1, -1] = 1e-9
    fitted = np.linalg.solve(features.T @ features + penalty * len(x) / 100, features.T @ y)
    return LanguageModel(languages, kernel, np.vstack([to_features @ fitted[:-1], fitted[-1:]]))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score to `docs`; their other columns stay as they are.

    A missing text and one without any letter get "und" and 0.  A column of
    `docs` named lang_pred or score is replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, scores = shared.value.predict(b.column(at).to_pylist())
            columns = [*b.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*b.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, tables.extended(docs, "lang_pred string, score double"))


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that models don't learn from, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = held_out("doc_id", 5, 0)
    model = fit_languages(docs.where(~out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")
