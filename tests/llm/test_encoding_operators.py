"""Token shards, archives, tool calls, segmentations and vector search: round trips and brute force."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from casetally.llm import piece_nbest, token_shards, tool_calls, vector_forest, warc
from casetally.llm.components import components
from casetally.llm.text_blocks import text_blocks

ODD = [None, "", " ", "Don't stop... it's 4.5!", "İstanbul é é <|endoftext|> <|ENDOFTEXT|>", "a b\x1cc \n\n x", "x" * 3000]


def test_token_shards_round_trip(documents, prose, spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = dict(enumerate(ODD + [prose(i % 5, 200) for i in range(40)]))
    token_shards.write_token_shards(documents([(i, t, "a") for i, t in texts.items()]).repartition(4), str(tmp_path / "s"), path, shard_ids=1500)
    found = {r.doc_id: r for r in token_shards.read_token_shards(spark, str(tmp_path / "s")).collect()}
    start, tokenizer = 0, Tokenizer.from_file(path)
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert list(found[i].ids) == ids.tolist()
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_token_shards_of_rows_without_an_id(documents, spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(None, "b c", "a"), (None, None, "a"), (4, "Word(s), it's", "a"), (4, "Word(s), it's", "a"), (-2, "x", "a")]
    token_shards.write_token_shards(documents(rows), str(tmp_path / "s"), path)
    found = token_shards.read_token_shards(spark, str(tmp_path / "s")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, -2, 4, 4] and [r.n_tokens for r in found][:3] == [1, 3, 2]
    assert list(found[-1].ids) == [*Tokenizer.from_file(path).encode("Word(s), it's", add_special_tokens=False).ids, 1]


def test_no_frequent_pair_is_left():
    passage = np.random.default_rng(1).integers(0, 1000, 700).astype(np.uint32)
    symbols, rules = token_shards.repair(np.tile(passage, 300), 1000)
    assert (token_shards.expand(symbols, rules, 1000) == np.tile(passage, 300)).all()
    assert max(Counter(zip(symbols.tolist(), symbols[1:].tolist())).values()) < 8


def test_long_words_of_equal_letters_are_segmented():
    pieces = piece_nbest.Segmenter(piece_nbest.default_model()).pieces
    found = pieces.n_best("a" * 5000, 4)
    assert len({ids for _, ids in found}) == 4 and all(b"".join(pieces.bytes_of[i] for i in ids) == b"a" * 5000 for _, ids in found)


def test_grammar_restores_any_range():
    ids = np.random.default_rng(4).integers(0, 6, 5000).astype(np.uint32)
    ids[100:400] = 3
    symbols, rules = token_shards.repair(ids, 6)
    lengths = token_shards.rule_lengths(rules, 6)
    assert len(symbols) < len(ids) / 2 and (token_shards.expand(symbols, rules, 6) == ids).all()
    for start, n in ((0, 1), (99, 303), (4990, 10), (17, 0), (0, 5000)):
        assert (token_shards.decode_range(symbols, rules, lengths, 6, start, n) == ids[start : start + n]).all()


def test_archives_reject_quoted_records(spark, tmp_path):
    # Made up: payloads that hold version lines, a whole record, and copies.
    quoted = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    html = {1: "plain", 2: f"a{quoted}b", 3: quoted, 4: None, 5: "", 6: "plain", 7: "WARC/1.1\r\n", 8: "é" * 9000, 9: f"a{quoted}b", 10: "last"}
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\n" if i % 2 else None, h) for i, h in html.items()], "page_id long, url string, html string")
    warc.write_warc(pages.coalesce(2), str(tmp_path / "w"))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (usual, "2000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found = {int(r.record_id[10:-1]): r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
        assert sorted(found) == sorted(html)
        for i, h in html.items():
            first = min(j for j, other in html.items() if (other or "") == (h or ""))
            payload = (h or "").encode() if first == i else b""
            digest = base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
            assert (found[i].record_type, found[i].payload_bytes) == ("response" if first == i else "revisit", len(payload))
            assert found[i].stated_digest == digest and (first != i or found[i].payload_digest == digest)
            assert found[i].refers_to == (None if first == i else f"<urn:page:{first}>")


def test_tool_calls(spark):
    calls = [
        ("c", 1, "b", "add", '{"y": 2, "x": 1.5}', ["a"]), ("c", 1, "a", "add", '{"x": "1"}', None), ("c", 1, "a", "add", '{"x": "1"}', None),
        ("c", 2, "e", "none", "{}", ["b"]), ("c", 3, "f", "add", "[1", ["g"]), ("c", 3, "g", "add", '{"x":1,"y":1,"z":1}', ["f"]), (None, 1, "a", "add", None, None),
    ]
    calls = spark.createDataFrame(calls, "conv_id string, turn int, call_id string, name string, arguments string, depends_on array<string>")
    results = spark.createDataFrame([("c", "a", 'say "1"'), ("c", "b", "3"), ("c", "b", "4"), ("c", "zz", None)], "conv_id string, call_id string, content string")
    schemas = spark.createDataFrame([("add", [("x", "number", True), ("y", "integer", True)])], "name string, parameters array<struct<name string, type string, required boolean>>")
    rows = tool_calls.link_tool_calls(calls, results, schemas).collect()
    found = {(r.conv_id, r.call_id): r for r in rows}
    assert len(rows) == 7 and {k[1]: (r.status, r.level) for k, r in found.items() if k[0]} == {
        "a": ("answered", 0), "b": ("answered", 1), "e": ("unanswered", 0), "f": ("cyclic", None), "g": ("cyclic", None), "zz": ("orphan", None),
    }
    errors = {k[1]: r.errors for k, r in found.items() if k[0]}
    assert errors["a"] == ["x is no number", "missing y"] and errors["b"] == [] and errors["e"] == ["unknown tool"]
    assert errors["f"] == ["no JSON object"] and errors["g"] == ["unknown z"]
    assert found["c", "b"].message == '{"arguments":{"x":1.5,"y":2},"id":"b","name":"add","result":"3"}'
    assert json.loads(found["c", "a"].message)["result"] == 'say "1"' and all(json.loads(r.message) for r in rows)


def test_segmentations_match_enumeration():
    segmenter = piece_nbest.Segmenter(piece_nbest.default_model())
    p = segmenter.pieces

    def every(w):
        if not w:
            return [(0.0, ())]
        heads = [(k, p.scores[w[:k]], (p.ids[w[:k]],)) for k in range(1, len(w) + 1) if w[:k] in p.ids]
        if w[:1] not in p.ids:
            heads.append((1, p.no_piece, tuple(p.spelled(w[0]))))
        return [(score + s, ids + own) for k, score, ids in heads for s, own in every(w[k:])]

    for text in ("hello wor", "a  b\nc ", "çé😀 xx", " a", "x"):
        scores = {ids: s for s, ids in every(" " + text)}
        best = sorted(scores.values(), reverse=True)
        (found,) = segmenter.segment(next(text_blocks(pa.array([text]))), 6)
        assert [loss for loss, _ in found] == [best[0] - s for s in best[:6]]
        assert len({tuple(ids) for _, ids in found}) == len(found)
        assert all(best[0] - scores[tuple(ids.tolist())] == loss for loss, ids in found)


def test_pieces_decode_to_the_text(documents, prose):
    model = piece_nbest.default_model()
    texts = dict(enumerate([*ODD, prose(3, 4000)]))
    found = piece_nbest.decode_pieces(piece_nbest.segment_texts(documents([(i, t, "a") for i, t in texts.items()]), model, n=3), model).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in found) and {r.doc_id for r in found} == set(texts)
    other = sentencepiece.SentencePieceProcessor(model_file=model)
    assert all(other.decode(list(r.ids)) == r.text for r in found if r.doc_id == len(ODD))


def test_segmented_documents_are_decoded(documents, prose, spark, tmp_path):
    docs = documents([(i, t, "a") for i, t in enumerate([*ODD[:-1], prose(3, 400)])])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = {r.doc_id: r.h for r in docs.selectExpr("doc_id", "xxhash64(coalesce(text, '')) h").collect()}
    found = piece_nbest.document_segmentations(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == set(expected) and all(r.text_hash == expected[r.doc_id] for r in found)


def test_neighbours_match_brute_force(spark):
    r = np.random.default_rng(6)
    x = r.normal(size=(3000, 12)).astype(np.float32)
    x[500:1500] = x[500]  # a vector that a third of the rows share
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000 + 50 * i, v) for i, v in enumerate(odd)] + [(None, x[0].tolist())]
    found = vector_forest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), open_leaves=60).collect()
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        near = u @ u[q]
        near[q] = -2
        own = [f for f in sorted(found, key=lambda f: f["rank"]) if f.query_id == q]
        best = np.lexsort((np.arange(3000), -near.round(9)))[:5]
        assert len(own) == 5 and all(abs(f.score - near[f.vec_id]) < 1e-9 for f in own)
        hits += len({f.vec_id for f in own} & set(best.tolist()))
    assert hits >= 0.9 * 300 and {f.query_id for f in found} == set(range(0, 3000, 50))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (100, 101)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}}
