"""Boilerplate that repeats within texts, tables loaded twice, impossible record lengths, uneven sources and large groups of copies."""

from __future__ import annotations

import heapq
import random

from casetally.llm import line_frequency, shingle_join, source_mixing, warc


def test_boilerplate_counts_wherever_it_stands(spark, documents, prose):
    """Each text holds a menu line five times; loading the table twice changes no verdict."""
    menu = prose(0, 12)
    rows = [(i, "\n".join([prose(i, 30), menu, menu, prose(-i, 30), menu, menu, menu]), "host") for i in range(1, 31)]
    once = line_frequency.apply_line_rules(documents(rows)).collect()
    assert {r["doc_id"]: r["n_boilerplate_chars"] for r in once} == {i: 5 * len(menu) * (i > 1) for i in range(1, 31)}
    twice = line_frequency.apply_line_rules(documents(rows + rows)).collect()
    assert sorted(map(tuple, once + once)) == sorted(map(tuple, twice))


def test_boilerplate_lines_are_taken_out_of_the_text(documents, prose):
    menu = prose(0, 12)
    rows = [(i, "\n".join([menu.upper(), prose(i, 60), "", f" {menu}", prose(-i, 30), menu]), "host") for i in range(1, 31)]
    rows += [(40, f"{menu}\n", "host"), (41, None, "host"), (42, menu, "other")]
    found = {r["doc_id"]: r["clean_text"] for r in line_frequency.apply_line_rules(documents(rows)).collect()}
    assert found == {1: rows[0][1], **{i: f"{prose(i, 60)}\n\n{prose(-i, 30)}" for i in range(2, 31)}, 40: "", 41: None, 42: menu}


def test_quoted_record_with_an_impossible_length(spark, tmp_path):
    """The payloads quote version lines with made-up lengths."""
    quotes = [f"a {warc.MAGIC}Content-Length: {n}\r\n\r\nb" for n in ("9223372036854775807", "99999999999999999999", "-7", "3000000000")]
    pages = [(i, None, q) for i, q in enumerate(quotes)] * 2
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    found = warc.read_warc(spark, str(tmp_path / "archive")).collect()
    assert sorted(r["payload_bytes"] for r in found) == sorted(2 * [len(q) for q in quotes])


def test_pages_listed_twice_keep_their_number(spark, tmp_path):
    pages = [(1, None, "same"), (2, None, "same"), (3, None, "other")] * 2
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = warc.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r["page_id"], r["record_type"]) for r in found) == [(1, "response")] * 2 + [(2, "revisit")] * 2 + [(3, "response")] * 2


def _awards(votes: dict[str, float], blocks: int) -> dict[str, int]:
    """Blocks awarded one by one to the highest quotient."""
    won = dict.fromkeys(votes, 0)
    queue = [(-v, name) for name, v in votes.items() if v > 0]
    heapq.heapify(queue)
    for _ in range(blocks):
        _, name = queue[0]
        won[name] += 1
        heapq.heapreplace(queue, (-votes[name] / (2 * won[name] + 1), name))
    return won


def test_one_large_source_beside_many_small_ones(spark):
    groups = {
        "hot": {"big": 1_000_000.0} | {f"s{i:04}": 32.0 + i % 19 for i in range(3000)},
        "few": {"a": 5000.0, "b": 700.0, "c": 0.0},
        "tiny": {f"t{i}": 5.0 for i in range(40)},
    }
    rows = [(g, name, v) for g, votes in groups.items() for name, v in votes.items()]
    found = source_mixing.apportion(spark.createDataFrame(rows, "g string, p string, votes double"), "g", "p", 64).collect()
    for g, votes in groups.items():
        assert {r["p"]: r["quota"] for r in found if r["g"] == g} == _awards(votes, round(sum(votes.values()) / 64)), g


def test_changed_copies_are_compared_with_their_original(spark, documents, prose, monkeypatch):
    """Each copy is near the original only, which has the largest id, so hardly a pair of copies needs a comparison."""
    original, r = prose(1, 200).split(), random.Random(3)
    rows = [(1000, " ".join(original), "a")]
    for i in range(300):
        words = list(original)
        for at in r.sample(range(8), 4):
            words[25 * at + 12] = f"new{i}at{at}"
        rows.append((i, " ".join(words), "a"))
    pairs, candidates = [], shingle_join._candidates
    monkeypatch.setattr(shingle_join, "_candidates", lambda *given: pairs.append(candidates(*given)) or pairs[0])
    found = shingle_join.link_similar_texts(documents(rows)).collect()
    assert {x.component_id for x in found} == {0} and len(found) == 301
    assert pairs[0].count() < 300


def test_more_blocks_leave_no_more_pairs_to_compare(documents, monkeypatch):
    # Made up: every 2 neighbours share 60 of their 140 words, every 10th text has a near copy.
    def text(i):
        return " ".join([f"w{i // 2}x{j}" for j in range(60)] + [f"v{i}x{j}" for j in range(80)])

    rows = [(i, text(i), "a") for i in range(200)] + [(1000 + i, f"{text(i)} end{i}", "a") for i in range(0, 200, 10)]
    # Without small hashes no copies are linked before the search for pairs.
    monkeypatch.setattr(shingle_join, "SKETCH", 0)
    candidates, counts = shingle_join._candidates, []
    monkeypatch.setattr(shingle_join, "_candidates", lambda *given: counts.append((found := candidates(*given)).count()) or found)
    for entries in (1_000_000, 3000):
        monkeypatch.setattr(shingle_join, "BLOCK_ENTRIES", entries)
        groups = {r.doc_id: r.component_id for r in shingle_join.link_similar_texts(documents(rows)).collect()}
        assert groups == {i: i % 1000 for i, _, _ in rows}
    assert counts == [20, 20]


def test_blocks_of_long_texts_stay_small(spark, monkeypatch):
    """Every text brings its parity into each block, so long parities need more blocks, not larger ones."""
    monkeypatch.setattr(shingle_join, "BLOCK_BYTES", 1 << 20, raising=False)
    rows = [(i, [i * 10 + j for j in range(10)], bytes(1024)) for i in range(2000)]
    blocks = shingle_join._by_column(spark.createDataFrame(rows, "id long, first array<long>, parity binary"), ("id",))
    held = [r[1] for r in blocks.selectExpr("block", "length(parity) AS size").groupBy("block").sum("size").collect()]
    assert len(held) > 1 and max(held) < 1 << 20
