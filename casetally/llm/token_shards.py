"""Token-id shards compressed with a Re-Pair grammar.

Documents are encoded in the order of their ids and their token ids packed into
shards.  In each shard the most frequent pairs of neighbouring ids become new
symbols, again and again; the shard stores those rules, how many ids each rule
stands for, and the shortened sequence.  The lengths allow any range of ids to
be decoded without expanding the rest.

A shard set is a Parquet table with one row per shard, so tasks write it to any
store that Spark reaches, and a failed task leaves nothing behind:

  part, shard      place in the order; parts follow their documents' ids
  first_id         smallest document id
  ids_before       token ids of the part's earlier shards
  n_ids            token ids of this shard, expanded
  doc_ids          document ids, in order
  doc_lengths      token ids of each document
  terminals        symbols from this number on are rules
  rules            two little-endian unsigned 32-bit symbols per rule
  rule_lengths     expanded length of each rule, unsigned 32-bit
  symbols          the sequence, unsigned 32-bit symbols
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from casetally.llm.text_blocks import TextBlock, text_blocks
from casetally.llm.word_store import Growing, WordPlaces, hash_words, stretches
from casetally.sources.locations import run_dir

SHARD_IDS = 2_000_000
SCHEMA = (
    "part int, shard int, first_id long, ids_before long, n_ids long, doc_ids array<long>, doc_lengths array<long>,"
    " terminals long, rules binary, rule_lengths binary, symbols binary"
)


_LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
_MARK = np.array([32 < i < 127 and not chr(i).isalnum() for i in range(256)])


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    For tokenizers that drop white space, ignore case and never join letters
    with the marks after them.  For those the result equals that of the whole
    text, at a fraction of the time, since most words of a corpus repeat.  Marks
    behind a word count as a word of their own.

    Words are told apart by 64-bit hashes.
    """

    def __init__(self, path: str, remembered: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.terminals = self.tokenizer.get_vocab_size(with_added_tokens=True)
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        names = map(self.tokenizer.id_to_token, range(self.terminals))
        self.ends_word = np.array([bool(suffix) and (name or "").endswith(suffix) for name in names])
        self._forget()

    def _forget(self) -> None:
        self.places = WordPlaces()
        self.starts, self.lengths, self.ids = Growing(np.int64), Growing(np.int64), Growing(np.uint32)

    def _learn(self, words: list[bytes]) -> None:
        """Encode and store words.

        Those of letters go through the tokenizer together and are told apart by their last tokens.
        """
        texts = [w.decode() for w in words]
        letters = [i for i, t in enumerate(texts) if t.isalpha()]
        runs = [letters[i : i + 500] for i in range(0, len(letters), 500)]
        joined = self.tokenizer.encode_batch_fast([" ".join(texts[i] for i in run) for run in runs], add_special_tokens=False)
        alone = [i for i, t in enumerate(texts) if not t.isalpha()]
        order, found, lengths = [], [], []
        for run, e in zip(runs, joined):
            ids = np.array(e.ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(run):
                order += run
                found.append(ids)
                lengths.append(np.diff(ends, prepend=0))
            else:
                alone += run
        single = [e.ids for e in self.tokenizer.encode_batch_fast([texts[i] for i in alone], add_special_tokens=False)]
        found.append(np.fromiter(chain.from_iterable(single), np.uint32))
        lengths.append(np.fromiter(map(len, single), np.int64, len(single)))
        size = np.concatenate(lengths)
        in_order = np.argsort(np.array(order + alone, np.int64))
        self.starts.extend((self.ids.used + np.cumsum(size) - size)[in_order])
        self.lengths.extend(size[in_order])
        self.ids.extend(np.concatenate(found))

    def _words(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of each word, and the number of words before each text."""
        data, (starts, ends, _) = block.data, block.words()
        # Strings of special tokens count only as they are written, so their words stay whole.
        special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        special = np.unique(np.searchsorted(starts, special, "right") - 1)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = _LETTER[data[:-1]] & _MARK[data[1:]]
        cut[block.offsets] = False
        for i in special:
            cut[starts[i] : ends[i]] = False
        special = starts[special]
        cuts = np.flatnonzero(cut)
        cut[starts] = True
        starts = np.flatnonzero(cut)
        cut[:] = False
        cut[ends], cut[cuts] = True, True
        ends = np.flatnonzero(cut)
        hashes = hash_words(block, starts, ends, fold=True, as_written=np.searchsorted(starts, special).tolist())
        return starts, ends, hashes, np.searchsorted(starts, block.offsets)

    def encode(self, block: TextBlock, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text followed by `end`, and the number of ids of each text."""
        if self.lengths.used > self.remembered:
            self._forget()
        starts, ends, hashes, last = self._words(block)
        at, new = self.places.find(hashes, self.lengths.used)
        raw = block.data.tobytes()
        self._learn([raw[i:j] for i, j in zip(starts[new].tolist(), ends[new].tolist())])
        lengths = self.lengths.values[at]
        ids = stretches(self.ids.values, self.starts.values[at], lengths)
        counts = np.diff(np.concatenate([[0], np.cumsum(lengths)])[last])
        out = np.full(len(ids) + len(counts), end, np.uint32)
        own = np.ones(len(out), bool)
        own[np.cumsum(counts + 1) - 1] = False
        out[own] = ids
        return out, counts + 1


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(path)


def repair(ids: np.ndarray, terminals: int, per_round: int = 8192, least: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The shortened sequence and the rules (pairs of symbols) that restore it.

    Each round replaces up to `per_round` of the most frequent pairs that occur
    `least` times or more; where occurrences overlap, every other one.  The last
    round leaves no such pair.
    """
    slot = lambda x: (x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
    symbols, rules = ids.astype(np.uint32), np.zeros((0, 2), np.uint32)
    while len(symbols) >= 2 * least:
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        slots = slot(pairs).astype(np.int64)
        # Pairs that share a slot with few others can't be frequent.
        ordered = np.sort(pairs[(np.bincount(slots, minlength=1 << 20) >= least)[slots]])
        if not len(ordered):
            break
        edge = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
        counts = np.diff(edge)
        often = np.flatnonzero(counts >= least)
        if not len(often):
            break
        often = often[np.argsort(-counts[often], kind="stable")[:per_round]]
        chosen = np.sort(ordered[edge[often]])
        maybe = np.zeros(1 << 20, bool)
        maybe[slot(chosen)] = True
        at = np.flatnonzero(maybe[slots])
        rule = np.minimum(np.searchsorted(chosen, pairs[at]), len(chosen) - 1)
        hit = chosen[rule] == pairs[at]
        at, rule = at[hit], rule[hit]
        run = np.concatenate([[True], np.diff(at) != 1])
        place = np.arange(len(at))
        every_other = (place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0
        at, rule = at[every_other], rule[every_other]
        symbols = symbols.copy()
        symbols[at] = terminals + len(rules) + rule
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules = np.concatenate([rules, np.column_stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)]).astype(np.uint32)])
    return symbols, rules


def rule_lengths(rules: np.ndarray, terminals: int) -> np.ndarray:
    """How many ids each rule stands for; rules refer to earlier ones only."""
    out, done = np.zeros(len(rules), np.uint32), 0
    size = lambda x: np.where(x < terminals, 1, out[np.maximum(x.astype(np.int64) - terminals, 0)]) if len(out) else np.ones(len(x))
    while done < len(rules):
        known = (rules[done:] < terminals + done).all(axis=1)
        step = len(known) if known.all() else int(known.argmin())
        out[done : done + step] = size(rules[done : done + step, 0]) + size(rules[done : done + step, 1])
        done += step
    return out


def expand(symbols: np.ndarray, rules: np.ndarray, terminals: int) -> np.ndarray:
    """The ids that a sequence of symbols stands for."""
    while (nested := symbols >= terminals).any():
        out = np.repeat(symbols, 1 + nested)
        at = np.flatnonzero(nested)
        at += np.arange(len(at))
        pair = rules[symbols[nested] - terminals]
        out[at], out[at + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def decode_range(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, terminals: int, start: int, n: int) -> np.ndarray:
    """`n` ids from position `start` on, expanding only the symbols that hold them."""
    sizes = np.ones(len(symbols), np.int64)
    nested = symbols >= terminals
    sizes[nested] = lengths[symbols[nested] - terminals]
    ends = np.cumsum(sizes)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + n, "left")
    skip = start - (ends[first] - sizes[first]) if first < len(ends) else 0
    return expand(symbols[first : last + 1], rules, terminals)[skip : skip + n]


def write_token_shards(
    docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end: int = 1, shard_ids: int = SHARD_IDS
) -> None:
    """Encode whole texts with the tokenizer file and write the shard set to `path`.

    `tokenizer` must suit `WordEncoder`.  Each text is followed by the id `end`;
    a missing text counts as empty.  Rows with a repeated id are all written,
    in the order of their texts, and those without an id come first.  No rows give an empty shard set.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    in_order = rows.repartitionByRange("id").sortWithinPartitions("id", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        doc_ids, ids, lengths, shard, before = [], [], [], 0, 0

        def row() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            symbols, rules = repair(flat, encoder.terminals)
            listed = pa.concat_arrays(doc_ids).to_pylist()
            values = [
                part, shard, listed[0], before, len(flat), listed, np.concatenate(lengths), encoder.terminals,
                rules.tobytes(), rule_lengths(rules, encoder.terminals).tobytes(), symbols.tobytes(),
            ]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, ARROW)], schema=ARROW)

        for b in batches:
            for block in text_blocks(b.column("text")):
                found, n = encoder.encode(block, end)
                doc_ids.append(b.column("id").slice(block.first_row, len(n)))
                ids.append(found)
                lengths.append(n)
                if sum(map(len, ids)) >= shard_ids:
                    yield row()
                    shard, before = shard + 1, before + sum(map(len, ids))
                    doc_ids, ids, lengths = [], [], []
        if ids:
            yield row()

    in_order.mapInArrow(pack, SCHEMA).write.parquet(path)


_LIST = pa.list_(pa.int64())
ARROW = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("first_id", pa.int64()), ("ids_before", pa.int64()), ("n_ids", pa.int64())]
    + [("doc_ids", _LIST), ("doc_lengths", _LIST), ("terminals", pa.int64())]
    + [(name, pa.binary()) for name in ("rules", "rule_lengths", "symbols")]
)


def read_token_shards(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a shard set: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    start counts the ids of all documents before; ids_crc32 is the CRC-32 of the
    document's ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SCHEMA).parquet(path)
    parts = shards.groupBy("part").agg(F.min("first_id").alias("first_id"), F.sum("n_ids").alias("part_ids"))
    # One row per writing task.
    earlier = W.orderBy("first_id", "part").rowsBetween(W.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).alias("base"))
    kind = "part int, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for s in b.to_pylist():
                read = lambda name: np.frombuffer(s[name], np.uint32)
                ids = expand(read("symbols"), read("rules").reshape(-1, 2), s["terminals"])
                ends = np.cumsum(s["doc_lengths"])
                starts = ends - s["doc_lengths"]
                sums = [zlib.crc32(ids[i:j]) for i, j in zip(starts, ends)]
                columns = [np.full(len(ends), s["part"], np.int32), pa.array(s["doc_ids"], pa.int64()), s["ids_before"] + starts, ends - starts, np.array(sums, np.int64)]
                columns = [pa.array(c) for c in columns]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, kind.replace(",", " ").split()[::2])

    narrow = shards.select("part", "ids_before", "doc_ids", "doc_lengths", "terminals", "rules", "symbols")
    found = narrow.mapInArrow(unpack, kind).join(bases, "part")
    return found.withColumn("start", F.col("start") + F.col("base")).drop("part", "base")


def document_token_shards(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document into a shard set and list what it reads back: doc_id, start, n_tokens, ids_crc32.

    `tokenizer` defaults to word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    path = run_dir(spark, "token-shards")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer)
    return read_token_shards(spark, path, with_ids=False)
