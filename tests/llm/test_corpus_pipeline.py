"""The corpus pipeline and its stages on repeated rows, missing ids and columns with clashing names."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from casetally.llm import piece_nbest


def test_one_row_of_each_group_stays(documents, prose, spark):
    rows = [(i, prose(i, 60), "a") for i in range(6)] * 2 + [(7, None, "a")] * 2
    rows += [(None, prose(0, 60), "a"), (None, prose(50, 60), "a"), (None, prose(50, 60), "a"), (5, prose(51, 60), "a")]
    found = corpus_pipeline.keep_one_of_each_group(spark, documents(rows).repartition(3), "").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter({r[:2] for r in rows} - {(None, prose(0, 60))})


def test_repeated_rows_are_mixed_one_by_one(documents, prose, spark):
    rows = [(i or None, prose(i, 40), "a") for i in range(40)] * 3
    found = Counter(r.doc_id for r in corpus_pipeline.mix(spark, documents(rows), "").collect())
    assert abs(found.total() - 1.5 * len(rows)) <= 1 and len(found) == 40
    assert all(3 <= n <= 6 for n in found.values())


CLASHING = ["score", "predicted", "lang_pred", "times", "copy", "_row", "_turn", "component_id", "size"]


def _with_clashing_columns(spark, prose):
    """Made-up texts; those of symbols are labelled as bad, and two are near copies."""
    texts = {i: prose(i, 80) for i in range(60)} | {100 + i: "### $$$ %%% " * (20 + i) for i in range(60)}
    texts |= {60: texts[0] + " ka", 61: "", 62: None}
    rows = [(i, t, "ab"[i % 2], "x" if i % 3 else None, *[f"{i} {c}" for c in CLASHING]) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, " + ", ".join(f"`{c}` string" for c in CLASHING))
    labels = spark.createDataFrame([(i, int(i < 100)) for i in texts if i % 4 and i not in (61, 62)], "doc_id long, quality int")
    return docs, labels, texts


def test_stages_keep_the_columns_of_documents(spark, prose, tmp_path):
    docs, labels, texts = _with_clashing_columns(spark, prose)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    given = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        rows = found.collect()
        assert found.columns == docs.columns and rows, name
        assert all(r[c] == given[r.doc_id][c] for r in rows for c in ["text", "source", *CLASHING]), name
        kept = {r.doc_id for r in rows}
        if name == "quality":
            assert kept - {61, 62} == set(range(61))
        if name == "language":
            assert kept == set(range(61)) and {r.lang for r in rows} == {"x"}
        if name == "near duplicates":
            assert set(range(60)) <= kept and 60 not in kept


def test_documents_become_piece_ids(spark, prose, tmp_path):
    docs, labels, texts = _with_clashing_columns(spark, prose)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    found = piece_nbest.decode_pieces(corpus_pipeline.run(spark, str(tmp_path)), piece_nbest.default_model()).collect()
    assert {r.doc_id for r in found} <= set(range(60)) and len({r.doc_id for r in found}) > 50
    assert all(r.text == texts[r.doc_id] for r in found)
