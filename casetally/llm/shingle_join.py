"""N-gram Jaccard join: groups of texts whose sets of word n-grams overlap enough.

Think of a matrix with a row per text and a column per n-gram.  Its product
with its transpose holds the overlap of every pair of texts.  Four things keep
the exact join from computing all of it:

* Texts with equal sets are one row, and texts that share one of their smallest
  n-gram hashes are compared with one of them first: the one with the fewest
  n-grams of its own, most likely the original that the others were made from.
  That links most copies; what is linked already needs no further comparison.
* Of each row only the first columns count, in an order that puts the n-grams
  of many texts last, the most frequent at the very end.  Two sets that overlap
  enough share one of these.
* Columns that only linked texts share are left out, and so are entries
  without another text of fitting size in their column.  The later a column
  stands in a row, the less of the row is left to overlap.
* Pairs whose parities differ in too many bits are left out.  A parity tells whether an odd number of a
  set's n-grams falls on a bit, so each differing bit stands for at least one
  n-gram that the sets don't share.

Both steps on columns run in blocks of columns of bounded size.  What a block
tells of a pair doesn't depend on the number of blocks.

The pairs that remain are compared on their whole texts.  N-grams are compared
by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm import tables
from casetally.llm.components import components
from casetally.llm.text_blocks import mix, shingle_hashes, text_blocks

#: The n-grams of most texts that are put last; any choice gives the same groups.
COMMON = 200_000
SKETCH = 8
#: Most entries of a block of columns, and most bytes, since each text brings its facts and parity along.
BLOCK_ENTRIES, BLOCK_BYTES = 1_000_000, 32 << 20
#: Texts whose sets are held at once.
TEXTS_AT_ONCE = 1000
#: Pairs that a task makes at once, and those it holds before it returns them.
PAIRS_AT_ONCE, PAIRS_HELD = 200_000, 1_000_000
#: Numbers that a task reads at once to compare parities.
PARITIES_AT_ONCE = 2_000_000
MEMBERS_PER_TASK_GROUP = 256
#: Most rows of ids that are sent to all executors instead of shuffling the texts.
BROADCAST_IDS = 200_000
_TOP = np.uint64(1 << 63)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of `TEXTS_AT_ONCE` rows."""
    for b in batches:
        for at in range(0, b.num_rows, TEXTS_AT_ONCE):
            yield b.slice(at, TEXTS_AT_ONCE)


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for block in text_blocks(column):
        starts, ends, first = block.words()
        hashes = block.word_hashes(starts, ends)
        for i, j in zip(first[:-1], first[1:]):
            found = np.sort(shingle_hashes(hashes[i:j], words))
            yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) > 1 else found


def _common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of up to `COMMON` n-grams that most texts hold, sorted, and the rank of each; the most frequent has the highest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        n_held = 0

        def often() -> pa.RecordBatch:
            every = np.sort(np.concatenate(held))
            edge = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1], [True]]))
            n = np.diff(edge)
            keep = n >= max(4, len(held) // 1000)
            return pa.RecordBatch.from_arrays([pa.array(every[edge[:-1]][keep].view(np.int64)), pa.array(n[keep])], ["shingle", "n"])

        for b in batches:
            for one in _sets(b.column("text"), words):
                held.append(one)
                n_held += len(one)
                if n_held > BLOCK_ENTRIES:
                    yield often()
                    held.clear()
                    n_held = 0
        if held:
            yield often()

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.orderBy(F.desc("n"), "shingle").limit(COMMON).toPandas()["shingle"]
    hashes = found.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], (len(hashes) - order).astype(np.uint64)


def _fingerprints(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text: n (n-grams), set_a and set_b (hashes of the set), sketch, rare, the first columns of its row, and the parity.

    `rare` counts the n-grams that aren't among the common ones.
    `first` holds the sorted column keys: an n-gram's hash without its lowest
    bit, or for a common one its rank behind a bit.
    """
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, rank = common.value
        maybe = np.zeros(1 << 22, bool)
        maybe[often >> np.uint64(42)] = True
        for b in _slices(batches):
            rows = []
            for s in _sets(b.column("text"), words):
                key = s >> np.uint64(1)
                at = np.flatnonzero(maybe[s >> np.uint64(42)])
                if len(at) and len(often):
                    place = np.minimum(np.searchsorted(often, s[at]), len(often) - 1)
                    known = often[place] == s[at]
                    key[at[known]] = rank[place[known]] | _TOP
                    key.sort()
                rare = len(s) - np.count_nonzero(key & _TOP)
                key = key[: len(s) - -(-percent * len(s) // 100) + 1] if len(s) else key
                mixed = mix(s)
                rows.append(
                    (len(s), int(mixed.sum().view(np.int64)), int(np.bitwise_xor.reduce(mix(mixed)).view(np.int64)), s[:SKETCH].view(np.int64), rare,
                     key.view(np.int64).copy(), _parity(mixed))
                )
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), _FINGERPRINT.values())] if rows else [pa.array([], t) for t in _FINGERPRINT.values()]
            yield pa.RecordBatch.from_arrays([b.column("id"), *columns], ["id", *_FINGERPRINT])

    return docs.mapInArrow(describe, "id long, n long, set_a long, set_b long, sketch array<long>, rare long, first array<long>, parity binary")


_FINGERPRINT = {
    **dict.fromkeys(("n", "set_a", "set_b"), pa.int64()), "sketch": pa.list_(pa.int64()), "rare": pa.int64(), "first": pa.list_(pa.int64()), "parity": pa.binary(),
}


def _bits(n: np.ndarray) -> np.ndarray:
    """The bits in the parity of a set of n: a power of two from 64 on, and at least n."""
    return 2 ** np.ceil(np.log2(np.maximum(n, 64))).astype(np.int64)


def _parity(hashes: np.ndarray) -> bytes:
    """For each bit, whether an odd number of hashes falls on it."""
    bits = int(_bits(np.array(len(hashes))))
    counts = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


class _Parities:
    """The parities of texts with `n` n-grams each, one after the other in `values`; a longer one is folded to the length of a shorter one."""

    def __init__(self, n: np.ndarray, values: np.ndarray):
        self.bits, self.of = _bits(n), {}
        start = np.cumsum(self.bits // 64) - self.bits // 64
        rows, longer = np.zeros(0, np.int64), np.zeros((0, 0), np.uint64)
        width = int(self.bits.max(initial=64)) // 64
        while width:
            own = np.flatnonzero(self.bits == 64 * width)
            folded = longer[:, :width] ^ longer[:, width:] if len(rows) else np.zeros((0, width), np.uint64)
            rows, longer = np.concatenate([own, rows]), np.concatenate([values[start[own, None] + np.arange(width)], folded])
            place = np.zeros(len(n), np.int32)
            place[rows] = np.arange(len(rows))
            self.of[64 * width] = place, longer
            width //= 2

    def apart(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """In how many bits the parities of the texts x and y differ."""
        bits, out = np.minimum(self.bits[x], self.bits[y]), np.zeros(len(x), np.int64)
        for width in np.unique(bits).tolist():
            place, parity = self.of[width]
            same, step = np.flatnonzero(bits == width), 1 + PARITIES_AT_ONCE * 64 // width
            for at in range(0, len(same), step):
                some = same[at : at + step]
                out[some] = np.bitwise_count(parity[place[x[some]]] ^ parity[place[y[some]]]).sum(axis=1, dtype=np.int64)
        return out


def _similar(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) whose whole sets overlap by `percent` of their union.

    The text of b travels once with up to `MEMBERS_PER_TASK_GROUP` texts it is
    compared with, so a text with very many partners is spread over tasks.
    """
    pairs = tables.saved(pairs.select("a", "b"), "pairs")
    groups = pairs.groupBy("b").agg(F.floor(F.count("*") / MEMBERS_PER_TASK_GROUP).cast("long").alias("groups"))
    members = pairs.join(groups, "b").select("b", F.pmod(F.xxhash64("a"), F.col("groups") + 1).alias("part"), F.col("a").alias("id"), F.lit(True).alias("member"))
    centres = members.select("b", "part", F.col("b").alias("id"), F.lit(False).alias("member")).distinct()
    ids = tables.saved(members.unionByName(centres), "compared")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.join(ids, "id").repartition("b", "part").sortWithinPartitions("b", "part", "member")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.zeros(0, np.uint64)
        for batch in batches:
            found = [], []
            ids, bs, member = (batch.column(c).to_pylist() for c in ("id", "b", "member"))
            for a, b, is_member, s in zip(ids, bs, member, _sets(batch.column("text"), words)):
                if not is_member:
                    centre = s
                elif len(s) and len(centre):
                    shared = int((centre[np.minimum(np.searchsorted(centre, s), len(centre) - 1)] == s).sum())
                    if 100 * shared >= percent * (len(s) + len(centre) - shared):
                        found[0].append(a)
                        found[1].append(b)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])

    return tables.saved(texts.select("b", "part", "member", "id", "text").mapInArrow(compare, "a long, b long"), "similar")


def _by_column(rows: DataFrame, facts: tuple[str, ...]) -> DataFrame:
    """The entries of `rows` in blocks of columns: block, keys, places, counts, facts and parity.

    `rows` has the column keys of each text in `first`, and its parity, which may
    be empty.  `facts` names columns of whole numbers.  They and the parity
    travel once for all entries of a text in a block; `counts` says how many keys
    each text has there, and `places` how many 256ths of the text's keys precede a key.
    Inside a block 32 bits tell keys apart; two that are taken for one only
    bring more pairs to compare.
    """
    n = F.size("first").cast("long")
    size = n * (F.octet_length("parity") + 8 * len(facts) + 13)
    entries, held = rows.agg(F.sum(n), F.sum(size)).first()
    blocks = max((entries or 0) // BLOCK_ENTRIES, (held or 0) // BLOCK_BYTES) + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            first, parity = b.column("first"), b.column("parity").to_pylist()
            keys = first.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            lengths = first.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            owner = np.repeat(np.arange(len(first)), lengths)
            place = np.arange(len(keys)) - (np.cumsum(lengths) - lengths)[owner]
            place = (256 * place // lengths[owner]).astype(np.uint8)
            known = np.stack([b.column(c).to_numpy(zero_copy_only=False) for c in facts], axis=1)
            keys = mix(keys)
            block, keys = (keys % np.uint64(blocks)).astype(np.int64), (keys >> np.uint64(32)).astype(np.uint32)
            order = np.argsort(block, kind="stable")
            edge = np.searchsorted(block[order], np.arange(blocks + 1))
            for i in np.flatnonzero(np.diff(edge)):
                at = order[edge[i] : edge[i + 1]]
                own, counts = np.unique(owner[at], return_counts=True)
                values = [v.tobytes() for v in (keys[at], place[at], counts.astype(np.uint32), known[own])]
                values.append(b"".join([parity[j] for j in own]))
                yield pa.RecordBatch.from_arrays([pa.array([int(i)]), *[pa.array([v], pa.binary()) for v in values]], ["block", *_BLOCK])

    return rows.select("first", "parity", *facts).mapInArrow(cut, "block long, " + ", ".join(f"{c} binary" for c in _BLOCK))


_BLOCK = ("keys", "places", "counts", "facts", "parity")


def _columns(batches: Iterator[pa.RecordBatch], n_facts: int) -> tuple[np.ndarray, ...]:
    """One block: keys in order, unique over all blocks, the place and owner of each, facts by owner, parities, and where columns of texts that aren't linked start and end."""
    keys, places, counts, facts, parity = [], [], [], [], []
    for batch in batches:
        for k, at, c, f, p in zip(*(batch.column(name) for name in _BLOCK)):
            keys.append(np.frombuffer(k.as_buffer(), np.uint32))
            places.append(np.frombuffer(at.as_buffer(), np.uint8))
            counts.append(np.frombuffer(c.as_buffer(), np.uint32))
            facts.append(np.frombuffer(f.as_buffer(), np.int64).reshape(-1, n_facts))
            parity.append(np.frombuffer(p.as_buffer(), np.uint64))
    keys, places, counts, facts, parity = map(np.concatenate, (keys, places, counts, facts, parity))
    owner = np.repeat(np.arange(len(counts), dtype=np.uint32), counts)
    order = np.argsort(keys)
    keys, places, owner = keys[order].astype(np.int64), places[order], owner[order]
    edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    component = facts[:, 1][owner]
    mixed = np.minimum.reduceat(component, edge[:-1]) != np.maximum.reduceat(component, edge[:-1])
    return keys + (batch.column("block")[0].as_py() << 32), places, owner, facts, parity, edge[:-1][mixed], edge[1:][mixed]


def _fitting(column: np.ndarray, n: np.ndarray, places: np.ndarray, percent: int) -> np.ndarray:
    """Which entries may be the first that their text shares with another one of the same column.

    `n` is the size of the entry's set.  What precedes the entry isn't shared
    then, so only the rest of the set can overlap, which limits the size of the other set.
    """
    least = -(-percent * n // 100)
    before = -(-places.astype(np.int64) * (n - least + 1) // 256)
    most = (100 + percent) * (n - before) // percent - n
    width = int(n.max(initial=0)) + 1
    sizes = np.sort(column * width + n)
    up_to = np.searchsorted(sizes, column * width + np.minimum(most, width - 1), "right")
    return up_to - np.searchsorted(sizes, column * width + least) > (n <= most)


def _candidates(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs a < b of texts in different components that may overlap enough, by their first columns.

    `rows` has id, component, n, first and parity.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, places, owner, facts, _, starts, ends = _columns(batches, 3)
        column = np.repeat(np.arange(len(starts)), ends - starts)
        at = np.arange(len(column)) + (starts - np.cumsum(ends - starts) + ends - starts)[column]
        at = at[_fitting(column, facts[owner[at], 2], places[at], percent)]
        yield pa.RecordBatch.from_arrays([pa.array(facts[owner[at], 0]), pa.array(keys[at])], ["id", "key"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, owner, facts, parity, starts, ends = _columns(batches, 3)
        ids, n, parities = facts[:, 0], facts[:, 2], _Parities(facts[:, 2], parity)
        component = np.unique(facts[:, 1], return_inverse=True)[1].astype(np.uint32)[owner]
        held, n_held = [], 0

        def found() -> pa.RecordBatch:
            pairs = np.unique(np.concatenate(held)) if held else np.zeros(0, np.uint64)
            x, y = ids[_upper(pairs)], ids[_lower(pairs)]
            return pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

        for pairs in _pairs_by_column(owner, component, starts, ends):
            pairs = np.unique(pairs)
            x, y = _upper(pairs), _lower(pairs)
            fits = 100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y])
            pairs, x, y = pairs[fits], x[fits], y[fits]
            both = n[x] + n[y]
            held.append(pairs[parities.apart(x, y) <= both - 2 * -(-percent * both // (100 + percent))])
            n_held += len(held[-1])
            if n_held > PAIRS_HELD:
                yield found()
                held, n_held = [], 0
        yield found()

    columns = tables.saved(_by_column(rows.withColumn("parity", F.lit(b"")), ("id", "component", "n")).groupBy("block").applyInArrow(shared, "id long, key long"), "shared")
    columns = columns.groupBy("id").agg(F.collect_list("key").alias("first"))
    rows = tables.saved(rows.drop("first").join(columns, "id"), "columns")
    return _by_column(rows, ("id", "component", "n")).groupBy("block").applyInArrow(pair, "a long, b long").distinct()


def _pairs_by_column(owner: np.ndarray, component: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs of texts in different components, for columns that stand at starts to ends.

    Short columns of equal length are paired at once, long ones one by one.
    """
    lengths = ends - starts
    for n in np.unique(lengths[lengths <= 32]):
        i, j = np.triu_indices(n, 1)
        own = starts[lengths == n]
        for at in range(0, len(own), 1 + PAIRS_AT_ONCE // len(i)):
            first = own[at : at + 1 + PAIRS_AT_ONCE // len(i), None]
            x, y = (first + i).ravel(), (first + j).ravel()
            apart = component[x] != component[y]
            yield _packed(owner[x[apart]], owner[y[apart]])
    for a, b in zip(starts[lengths > 32], ends[lengths > 32]):
        yield from _across(owner[a:b], component[a:b])


def _across(owner: np.ndarray, component: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs of texts in different components.

    Texts of the largest component are paired with the others only, so the work
    isn't the square of its size.
    """
    _, place, n = np.unique(component, return_inverse=True, return_counts=True)
    rest, every = place != n.argmax(), np.arange(len(owner))
    others, step = np.flatnonzero(rest), 1 + PAIRS_AT_ONCE // len(owner)
    for at in range(0, len(others), step):
        x = others[at : at + step, None]
        i, y = np.nonzero((place[x] != place) & (~rest | (x < every)))
        yield _packed(owner[x[i, 0]], owner[y])


def _packed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Pairs of 32-bit numbers as one number each, the smaller one in the upper half."""
    return (np.minimum(x, y).astype(np.uint64) << np.uint64(32)) | np.maximum(x, y)


def _upper(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> np.uint64(32)).astype(np.int64)


def _lower(pairs: np.ndarray) -> np.ndarray:
    return (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)


def link_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """The group of every text: id, n_shingles and component_id.

    Texts are compared as sets of `words`-word n-grams, with A-Z as a-z; a text
    with fewer words is one n-gram.  Two texts link when their sets share at
    least `percent` per cent of their union, and component_id is the smallest id
    that links reach.  Missing texts and texts without words have 0 n-grams and
    link with nothing.  Rows with a repeated id share their links.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = tables.saved(_fingerprints(docs, words, percent), "fingerprints")
    same = ["n", "set_a", "set_b"]
    sets = tables.saved(prints.where("n > 0").groupBy(*same).agg(F.min("id").alias("id")), "sets")

    # Texts with equal small hashes, each with the one that has the least of its own.
    sketched = sets.join(prints.select("id", *same, "sketch", "rare"), ["id", *same])
    sketched = sketched.select("id", "n", "rare", F.explode("sketch").alias("hash"))
    leaders = sketched.groupBy("hash").agg(F.min(F.struct("rare", (-F.col("n")).alias("shorter"), "id", "n")).alias("leader"))
    near = sketched.join(leaders, "hash").select(F.col("id").alias("a"), "n", "leader.id", F.col("leader.n").alias("m"))
    fits = lambda n, m: F.least(n, m) * 100 >= percent * F.greatest(n, m)
    near = near.withColumnRenamed("id", "b").where((F.col("a") != F.col("b")) & fits(F.col("n"), F.col("m")))
    first = components(_similar(near.select("a", "b").distinct(), docs, words, percent)).withColumnRenamed("node", "id")
    sets = tables.saved(
        sets.join(first, "id", "left").withColumn("component", F.coalesce("component", "id")), "components"
    )

    # What still links texts of different components.
    rows = tables.saved(prints.select("id", *same, "first", "parity").join(sets, ["id", *same]), "rows")
    links = _similar(_candidates(rows, percent).where("a <> b"), docs, words, percent)
    of = sets.select("id", "component")
    joined = links.join(of.toDF("a", "from"), "a").join(of.toDF("b", "to"), "b").select("from", "to")
    second = components(joined).toDF("component", "final")
    groups = sets.join(second, "component", "left").select(*same, F.coalesce("final", "component").alias("component_id"))
    return prints.select("id", *same).join(groups, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word n-grams, three quarters in common."""
    return link_similar_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
