"""The conversation trie and vector codes against brute force, and the personal-data finder on written-anew forms."""

from __future__ import annotations

import collections
import hashlib

import numpy as np
import pytest

from casetally.llm import personal_data, turn_trie, vector_codes
from casetally.llm.char_tagger import Tagger


def trie_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = collections.Counter(k[:-1] for k in members if k)
    leaves, saved = collections.Counter(), collections.Counter()
    for k, convs in members.items():
        for depth in range(len(k) + 1):
            leaves[k[:depth]] += children[k] == 0
            saved[k[:depth]] += (len(convs) - 1) * len(k[-1][1]) if k else 0
    rows = set()
    for k, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(k))
        parent = min(members[k[:-1]]) if k else None
        rows.add((min(convs), len(k), parent, len(convs), children[k], leaves[k], saved[k], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("small", [turn_trie.SMALL, 6])
def test_trie_equals_brute_force(spark, small):
    """Made-up chats with a hot first turn, a long chain, repeated turns and one conversation without turns."""
    rng = np.random.default_rng(4)
    chats = {c: [("user", "hello")] * (c % 3 > 0) + [("bot", "ab"[x] * 2) for x in rng.integers(0, 2, rng.integers(0, 5))] for c in range(9, 60)}
    chats[100] = [("user", "hello")] + [("bot", "on and on")] * 40
    chats[101] = chats[100][:33] + [("", "é")]
    rows = [(c, i, r or None, t, "x") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in chats] * 2, "conv_id long")
    got = turn_trie.conversation_trie(turns, ids, small=small)
    assert {tuple(r) for r in got.collect()} == trie_by_hand(chats)


def test_trie_of_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 5, "user", None), (1, None, None, "first"), (None, 0, "user", "nobody's"), (2, 0, "", "first"), (2, 1, "user", "")]
    got = {tuple(r)[:5] for r in turn_trie.conversation_trie(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(1, 0, None, 2, 1), (1, 1, 1, 2, 1), (1, 2, 1, 2, 0)}
    assert turn_trie.conversation_trie(spark.createDataFrame([], schema)).count() == 0


def codes_by_hand(vectors: np.ndarray, entries: int, parts: int = 4) -> tuple[list[str], list[int]]:
    whole = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64)
    codes, errors = [], np.zeros(len(whole), np.int64)
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for _ in range(4):
            nearest = ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for i in set(nearest.tolist()):
                book[i] = part[nearest == i].sum(axis=0) // (nearest == i).sum()
        apart = ((part[:, None] - book) ** 2).sum(axis=2)
        codes.append(apart.argmin(axis=1))
        errors += apart.min(axis=1)
    return [bytes(c).hex() for c in np.array(codes, np.uint8).T], errors.tolist()


def test_codes_equal_plain_lloyd(spark):
    """Clusters, a vector that a third of the rows repeat, and repeated first entries."""
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(12, 8))[rng.integers(0, 12, 900)] + 0.05 * rng.normal(size=(900, 8))).astype(np.float32)
    vectors[rng.random(900) < 0.3] = vectors[7]
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1.0), (5001, [1.0] * 7 + [None], 1.0), (5002, [float("nan")] * 8, 1.0), (5003, [float("inf")] * 8, 1.0), (5004, [1.0], 1.0), (5005, [], 1.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, error double").repartition(5)
    found = vector_codes.compress_vectors(table, entries=32).codes.orderBy("id").collect()
    codes, errors = codes_by_hand(vectors, 32)
    assert [r["id"] for r in found] == list(range(900))
    assert [bytes(r["code"]).hex() for r in found] == codes
    assert [r["error"] for r in found] == errors


def test_cover_trees_settle_subtrees_at_once():
    """Tight clusters are assigned by their nodes, not point by point."""
    rng = np.random.default_rng(6)
    centres = rng.integers(-1000, 1000, (20, 4))
    points = centres[rng.integers(0, 20, 2000)] + rng.integers(-2, 3, (2000, 4))
    tree = vector_codes.CoverTree.of(points.astype(np.float64))
    ranges = [r for starts, ends, _ in tree.assign(centres.astype(np.float64)) for r in zip(starts, ends)]
    assert sum(e - s for s, e in ranges) == 2000
    assert len(ranges) < 200


def test_codes_of_empty_tables_and_label_errors(spark):
    empty = vector_codes.compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert empty.codes.count() == 0
    codes = spark.createDataFrame([(1, 5, "a"), (2, 7, None), (None, 1, None), (1, 5, "a")], "id long, error long, label string")
    got = vector_codes.label_errors(codes, codes["label"]).collect()
    assert sorted((r["error"], r["label_error"]) for r in got) == [(1, 8), (5, 10), (5, 10), (7, 8)]


def test_tagger_gradient():
    rng = np.random.default_rng(7)
    tagger = Tagger.new(2, 3, rng)
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}
    x, tags = rng.integers(0, 130, (4, 7)), np.array([[0, 1, 2, 2, 0, 3, 4]] * 4)
    grads = tagger.gradients(x, tags)[1]
    for name, place in {"inputs": (1, x[0, 2], 2), "states": (0, 1, 5), "out": (4, 3), "bias": (1,), "moves": (0, 1)}.items():
        weight, losses = tagger.weights[name], []
        for step in (1e-4, -2e-4):
            weight[place] += step
            losses.append(tagger.gradients(x, tags)[0])
        weight[place] += 1e-4
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(grads[name][place], rel=1e-3, abs=1e-5)


def test_patterns():
    text = "a.b+c@mail.example.com x@y 1.2.3.4 1.2.3.400 4539 1488-0343 6467 4539148803436466 +1 (017) 555-7713 +12"
    found = [(personal_data.KINDS[k], text[s:e]) for k, s, e in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b+c@mail.example.com"), ("ip", "1.2.3.4"), ("phone", "+1 (017) 555-7713")]
    assert personal_data.pattern_spans("card 4539-1488 03436467.") == [(2, 5, 23)]
    for long in ("a" * 200_000, "1" * 200_000, "@" * 50_000, "+1" + " " * 200_000):  # linear time
        assert personal_data.pattern_spans(long) == []


def test_best_apart():
    spans = [(0, 0, 5, 2.0), (1, 4, 9, 3.0), (2, 9, 12, 1.0), (3, 5, 9, 1.5)]
    assert personal_data.best_apart(spans) == [(0, 0, 5), (2, 9, 12), (3, 5, 9)]


def test_finder_adds_forms_that_patterns_miss(spark, prose):
    """All addresses and numbers here are made up for the test."""
    rng = np.random.default_rng(8)
    n = lambda *sizes: [str(rng.integers(10 ** (s - 1), 10**s)) for s in sizes]
    forms = [
        lambda: "{}.{}@mail.example.com".format("sa", *n(2)),
        lambda: "{}.{}.{}.{}".format(*n(2, 2, 2, 1)),
        lambda: "+1 ({}) {}-{}".format(*n(3, 3, 4)),
    ]
    docs = [(i, f"{prose(i, 12)} {forms[i % 3]()} {prose(-i, 12)}") for i in range(400)]
    finder = personal_data.fit_finder(spark.createDataFrame(docs, "doc_id long, text string"))
    long = prose(1, 3000)
    odd = {
        1: (f"{long} lo@mail.example.com and lo.31[@]mail.example.com {long}", ["email"], ["email"]),
        2: (f"{prose(2, 30)} (555) 555-0134 {prose(3, 30)}", [], ["phone"]),
        3: (f"{prose(4, 400)}. Version 3.0, 12 items", [], []),
        4: (None, [], []),
        5: ("", [], []),
    }
    table = spark.createDataFrame([(i, t, "x") for i, (t, _, _) in odd.items()] + [(None, "", "x")], "doc_id long, text string, known string")
    for row in personal_data.find_personal_data(table, finder).where("doc_id is not null").collect():
        text, known, added = odd[row["doc_id"]]
        assert ([s["kind"] for s in row["known"]], [s["kind"] for s in row["added"]]) == (known, added), text and text[-200:]
    nothing = personal_data.fit_finder(table.where("doc_id > 3"))
    assert nothing.tagger is None
    assert personal_data.find_personal_data(table, nothing).count() == 6
