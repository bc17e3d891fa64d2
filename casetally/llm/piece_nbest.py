"""The N best segmentations of whole texts into SentencePiece pieces, and decoding.

A segmentation's score is the sum of its pieces' scores in the model file.  No
piece runs on into a new word, so the lattice of a text falls apart into those
of its words, and most words of a corpus repeat.  Forward Viterbi passes give
the best score up to every position of new words.  Where a text's runners-up
differ from its best segmentation, an A* search goes backwards through the
word's lattice with those scores as its heuristic; as they are exact, it meets
segmentations in the order of their scores.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm import tables
from casetally.llm.text_blocks import TextBlock, text_blocks
from casetally.llm.word_store import Growing, WordPlaces, hash_words, stretches

MARK = "▁"
#: Characters without a piece cost so much more than the worst piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Words that a worker keeps the segmentations of: about 100 MB.
REMEMBERED = 1_000_000


class Pieces:
    """A model's pieces and scores, and the lattices of single words."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.bytes_of = [b"" if model.is_control(i) else model.id_to_piece(i).replace(MARK, " ").encode() for i in every]
        self.byte_ids = {}
        for i in every:
            if model.is_byte(i):
                self.byte_ids[int(model.id_to_piece(i)[1:-1], 16)] = i
                self.bytes_of[i] = bytes([int(model.id_to_piece(i)[1:-1], 16)])
        usable = [i for i in every if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
        self.unknown, self.ids = model.unk_id(), {model.id_to_piece(i).replace(MARK, " "): i for i in usable}
        if any(" " in p.lstrip(" ") or "\n" in p for p in self.ids):
            raise ValueError("this model has pieces that run over the end of a word")
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids), default=1)
        self.no_piece = min(self.scores.values(), default=0.0, key=lambda s: s if s > -1e8 else 0.0) - UNKNOWN_PENALTY
        names = sorted(self.ids)
        keys = np.array([self._key(p) for p in names], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array([self.ids[p] for p in names], np.int64)[order]
        self.key_scores = np.array([self.scores[p] for p in names])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self._slot(self.keys)] = True

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for c in piece:
            key = (key * int(_BASE) + ord(c) + 1) % 2**64
        return key

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * _BASE) >> np.uint64(44)

    def spelled(self, character: str) -> list[int]:
        """Ids for a character without a piece: its bytes, if the model has them."""
        return [self.byte_ids.get(b, self.unknown) for b in character.encode()] if self.byte_ids else [self.unknown]

    def viterbi(self, words: list[str]) -> tuple[list[list[int]], np.ndarray]:
        """For words from the longest to the shortest: the best ids, and how far the second best score lies behind (infinity: there is none)."""
        m, n = len(words), len(words[0])
        sizes = np.fromiter(map(len, words), np.int64, m)
        codes = np.zeros((m, n), np.uint64)
        codes[np.arange(n) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint64(1)
        hashes, powers = [np.zeros(m, np.uint64)], [np.uint64(1)]
        for j in range(n):
            hashes.append(hashes[-1] * _BASE + codes[:, j])
            powers.append(np.uint64(int(powers[-1]) * int(_BASE) % 2**64))
        best, second = np.full((n + 1, m), -np.inf), np.full((n + 1, m), -np.inf)
        piece, length = np.full((n + 1, m), -1), np.ones((n + 1, m), np.int64)
        best[0] = 0
        for j in range(1, n + 1):
            long_enough = np.searchsorted(-sizes, -j, "right")
            for k in range(1, min(j, self.longest) + 1):
                keys = hashes[j][:long_enough] - hashes[j - k][:long_enough] * powers[k]
                rows = np.flatnonzero(self.maybe[self._slot(keys)])
                at = np.minimum(np.searchsorted(self.keys, keys[rows]), len(self.keys) - 1)
                known = self.keys[at] == keys[rows]
                rows, at = rows[known], at[known]
                ids, scores = self.key_ids[at], self.key_scores[at]
                if k == 1:
                    missing = np.setdiff1d(np.arange(long_enough), rows, assume_unique=True)
                    rows, ids = np.concatenate([rows, missing]), np.concatenate([ids, np.full(len(missing), -1)])
                    scores = np.concatenate([scores, np.full(len(missing), self.no_piece)])
                first, next_best = best[j - k, rows] + scores, second[j - k, rows] + scores
                better = first > best[j, rows]
                second[j, rows] = np.maximum(np.maximum(second[j, rows], next_best), np.minimum(best[j, rows], first))
                best[j, rows] = np.maximum(best[j, rows], first)
                piece[j, rows[better]], length[j, rows[better]] = ids[better], k
        every = np.arange(m)
        return [self._back(w, piece[:, i], length[:, i]) for i, w in enumerate(words)], best[sizes, every] - second[sizes, every]

    def _back(self, word: str, piece: np.ndarray, length: np.ndarray) -> list[int]:
        out, j = [], len(word)
        piece, length = piece.tolist(), length.tolist()
        while j:
            out.append([piece[j]] if piece[j] >= 0 else self.spelled(word[j - 1]))
            j -= length[j]
        return [i for ids in reversed(out) for i in ids]

    def n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The `n` best (score, ids) of a word, or all if it has fewer."""
        ends, forward = [[] for _ in range(len(word) + 1)], [0.0] + [-np.inf] * len(word)
        for j in range(1, len(word) + 1):
            for i in range(max(0, j - self.longest), j):
                part = word[i:j]
                if part in self.ids:
                    ends[j].append((i, self.scores[part], (self.ids[part],)))
                elif i == j - 1:
                    ends[j].append((i, self.no_piece, tuple(self.spelled(part))))
            forward[j] = max(forward[i] + score for i, score, _ in ends[j])
        # Scores this close tie; of those the path nearest to the word's start goes on, so ties don't fan out.
        rank = lambda score: -round(score, 9)
        turn, found = count(), []
        queue = [(rank(forward[-1]), len(word), next(turn), 0.0, None)]
        while queue and len(found) < n:
            _, j, _, behind, path = heapq.heappop(queue)
            if not j:
                ids = []
                while path:
                    own, path = path
                    ids += own
                found.append((behind, tuple(ids)))
            for i, score, own in ends[j]:
                heapq.heappush(queue, (rank(forward[i] + score + behind), i, next(turn), score + behind, (own, path)))
        return sorted(found, key=lambda f: -f[0])


class Segmenter:
    """Segments texts and remembers words, which it tells apart by 64-bit hashes."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.pieces, self.remembered = Pieces(path), remembered
        self.n_best = lru_cache(maxsize=20_000)(self.pieces.n_best)
        self._forget()

    def _forget(self) -> None:
        self.places, self.ids = WordPlaces(), Growing(np.int32)
        self.starts, self.lengths, self.gaps = Growing(np.int64), Growing(np.int32), Growing(np.float64)

    def _learn(self, new: list[str]) -> None:
        ids, gaps = [[]] * len(new), np.zeros(len(new))
        order = sorted(range(len(new)), key=lambda i: -len(new[i]))
        long = sum(len(w) > 64 for w in new)
        for i in order[:long]:
            two = self.pieces.n_best(new[i], 2)
            ids[i], gaps[i] = two[0][1], two[0][0] - two[1][0] if len(two) > 1 else np.inf
        for at in range(long, len(order), 5000):
            part = order[at : at + 5000]
            found, gaps[part] = self.pieces.viterbi([new[i] for i in part])
            for i, one in zip(part, found):
                ids[i] = one
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self.starts.extend(self.ids.used + np.cumsum(lengths) - lengths)
        self.lengths.extend(lengths)
        self.gaps.extend(gaps)
        self.ids.extend(np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum())))

    def segment(self, block: TextBlock, n: int) -> Iterator[list[tuple[float, np.ndarray]]]:
        """For each text up to `n` pairs of loss against the best score and ids, best first."""
        if self.lengths.used > self.remembered:
            self._forget()
        block, starts = _spaced(block)
        ends = np.append(starts[1:], len(block.data))
        places, new = self.places.find(hash_words(block, starts, ends, fold=False), self.lengths.used)
        raw = block.data.tobytes()
        self._learn([raw[i:j].decode() for i, j in zip(starts[new].tolist(), ends[new].tolist())])
        last = np.searchsorted(starts, block.offsets)
        for i, j in zip(last[:-1], last[1:]):
            at = places[i:j]
            lengths = self.lengths.values[at]
            ids = stretches(self.ids.values, self.starts.values[at], lengths)
            out = [(0.0, ids)]
            if n > 1 and len(at):
                # Only the n - 1 words that lose least can differ in the n best segmentations.
                gaps, after = self.gaps.values[at], np.cumsum(lengths)
                near = np.argpartition(gaps, n - 2)[: n - 1] if len(at) >= n else np.arange(len(at))
                mixes: list[tuple[float, tuple]] = [(0.0, ())]
                for w in sorted(near[np.isfinite(gaps[near])].tolist()):
                    found = self.n_best(raw[starts[i + w] : ends[i + w]].decode(), n)
                    best = tuple(ids[after[w] - lengths[w] : after[w]].tolist())
                    runners_up = [(found[0][0] - score, own) for score, own in found if own != best][: n - 1]
                    others = [(loss + more, (*changed, (w, own))) for more, own in runners_up for loss, changed in mixes]
                    mixes = sorted([*mixes, *others], key=lambda x: x[0])[:n]
                for loss, changed in mixes[1:]:
                    parts, done = [], 0
                    for w, own in changed:
                        parts += [ids[done : after[w] - lengths[w]], np.array(own, np.int32)]
                        done = after[w]
                    out.append((loss, np.concatenate([*parts, ids[done:]])))
            yield out


def _spaced(block: TextBlock) -> tuple[TextBlock, np.ndarray]:
    """The texts with a space before each that isn't empty, and where their words start.

    A word has the spaces before it, and a line end is a word by itself.
    """
    filled = np.diff(block.offsets) > 0
    data = np.insert(block.data, block.offsets[:-1][filled], ord(" "))
    offsets = block.offsets + np.concatenate([[0], np.cumsum(filled)])
    space, line_end = data == ord(" "), data == ord("\n")
    begins = line_end | space
    begins[1:] &= line_end[1:] | ~space[:-1]
    begins[1:] |= line_end[:-1] & ~space[1:]
    begins[offsets[:-1][filled]] = True
    return TextBlock(block.first_row, data, offsets), np.flatnonzero(begins)


@lru_cache(maxsize=1)
def _segmenter(path: str, remembered: int = REMEMBERED) -> Segmenter:
    """One segmenter for all tasks that a Python worker runs."""
    return Segmenter(path, remembered)


def segment_texts(
    docs: DataFrame, model: str, n: int = 4, id_col: str = "doc_id", text_col: str = "text", remembered: int = REMEMBERED
) -> DataFrame:
    """Up to `n` segmentations of every whole text: id, rank (from 1), loss and ids.

    loss is how far the score lies behind the best one's.  Equal scores come in
    a fixed order.  Missing and empty texts have one segmentation, without ids.
    Each worker remembers up to `remembered` words, which changes its time and
    memory but not the result.
    """
    docs = docs.select(F.col(id_col).alias(id_col), F.col(text_col).cast("string").alias("_text"))

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(model, remembered)
        for b in batches:
            for block in text_blocks(b.column(1)):
                rows = np.arange(block.first_row, block.first_row + len(block.offsets) - 1)
                found = list(segmenter.segment(block, n))
                own, flat = np.repeat(rows, [len(f) for f in found]), [x for f in found for x in f]
                ranks = np.concatenate([np.arange(1, len(f) + 1, dtype=np.int32) for f in found])
                ids = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *(len(x[1]) for x in flat)]), pa.int32()), pa.array(np.concatenate([x[1] for x in flat]).astype(np.int32))
                )
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(own)), pa.array(ranks), pa.array([x[0] for x in flat], pa.float64()), ids], [id_col, "rank", "loss", "ids"]
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.mapInArrow(segment, f"`{id_col}` {kind}, rank int, loss double, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text that `ids_col` stands for; other columns stay, one named `text_col` is replaced.

    Missing ids give a missing text.
    """
    encoded = encoded.drop(text_col)
    names, at = encoded.columns, encoded.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = pa.array(_segmenter(model).pieces.bytes_of, pa.large_binary())
        for b in batches:
            for i in range(0, b.num_rows, 500):
                part = b.slice(i, 500)
                ids = part.column(at)
                # Taken pieces lie one behind the other, so each text is a range of their bytes.
                _, ends, joined = bytes_of.take(ids.flatten()).buffers()
                lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                edge = np.frombuffer(ends, np.int64)[np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])].tolist()
                joined = joined.to_pybytes() if joined else b""
                # The first piece stands for a space that the text doesn't have.
                texts = [
                    joined[i:j].removeprefix(b" ").decode(errors="replace") if known else None
                    for i, j, known in zip(edge[:-1], edge[1:], ids.is_valid().to_pylist())
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*names, text_col])

    return encoded.mapInArrow(decode, tables.extended(encoded, f"`{text_col}` string"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_segmentations(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """The four best segmentations of every document, decoded again.

    Returns doc_id, rank, loss, n_pieces, ids_hash and text_hash, the hash of the
    decoded text.  It equals that of the document's text, or of an empty one if
    that is missing, unless the model lacks pieces for some characters.

    `model` defaults to piece_bpe_32k.model in the folder named by TOKENIZER_DIR.
    """
    model = model or default_model()
    found = decode_pieces(segment_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), model), model)
    hashes = [F.xxhash64("ids").alias("ids_hash"), F.xxhash64("text").alias("text_hash")]
    return found.select("doc_id", "rank", "loss", F.size("ids").alias("n_pieces"), *hashes)
