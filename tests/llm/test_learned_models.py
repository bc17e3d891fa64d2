"""Classifiers on given documents: what they may learn from, what they reach on held-out rows, and very uneven tables."""

from __future__ import annotations

import random
from zlib import crc32

from pyspark.sql import functions as F

from casetally.llm import language_id, quality_gam, vector_forest


def _changed_where_held_out(spark, data_dir, to, name, column, folds, fold, value):
    """Copy documents and labels to a new folder, with `column` of `name` wrong for every held-out document."""
    out = language_id.held_out("doc_id", folds, fold)
    for table in ("documents", "labels"):
        rows = spark.read.parquet(f"{data_dir}/{table}.parquet")
        if table == name:
            rows = rows.withColumn(column, F.when(out, value).otherwise(F.col(column)))
        rows.write.parquet(f"{to}/{table}.parquet")


def test_languages_of_held_out_documents(spark, medium_dir, tmp_path):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    found = {r.doc_id: r for r in language_id.document_languages(spark, medium_dir).collect()}
    assert found.keys() == docs.keys()
    assert all(r.held_out == (crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    judged = [r.lang_pred == docs[i].lang for i, r in found.items() if r.held_out and docs[i].lang and (docs[i].text or "").strip()]
    assert sum(judged) > 0.97 * len(judged) > 100
    _changed_where_held_out(spark, medium_dir, tmp_path, "documents", "lang", 5, 0, F.lit("zz"))
    again = language_id.document_languages(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.lang_pred for r in again} == {i: r.lang_pred for i, r in found.items()}


def test_quality_of_held_out_documents(spark, medium_dir, tmp_path):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    found = {r.doc_id: r for r in quality_gam.document_quality(spark, medium_dir).collect()}
    assert len(found) == spark.read.parquet(f"{medium_dir}/documents.parquet").count()
    assert all(r.held_out == (crc32(str(i).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) for i, r in found.items())
    judged = [r.predicted == labels[i] for i, r in found.items() if r.held_out and labels.get(i) is not None]
    assert sum(judged) > 0.93 * len(judged) > 40
    _changed_where_held_out(spark, medium_dir, tmp_path, "labels", "quality", 4, 2, 1 - F.col("quality"))
    again = quality_gam.document_quality(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.predicted for r in again} == {i: r.predicted for i, r in found.items()}


def test_a_language_with_most_rows_and_many_copies(spark):
    """Made-up languages: one has a text in thousands of copies, one only long texts, one few rows."""
    r = random.Random(4)
    write = lambda letters, n: "".join(r.choices(letters + " ", k=n))
    letters = {"aa": "abcdefgh", "bb": "hijklmno", "cc": "opqrstuv"}
    rows = [(write(letters["aa"], 90), "aa") for _ in range(3000)] + [(write(letters["aa"], 90), "aa")] * 3000
    rows += [(write(letters["bb"], 25_000), "bb") for _ in range(60)] + [(write(letters["cc"], 90), "cc") for _ in range(15)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"), per_language=40)
    texts = [(write(letters[name], n), name) for name in letters for n in (60, 400, 30_000) for _ in range(10)]
    assert model.predict([t for t, _ in texts])[0] == [name for _, name in texts]


def test_split_leaves_give_the_same_neighbours(spark):
    r = random.Random(9)
    near_one = [[5 + r.gauss(0, 0.1) for _ in range(6)] for _ in range(600)]  # most vectors lie close together
    rows = list(enumerate([*near_one, *([r.gauss(0, 1) for _ in range(6)] for _ in range(300))]))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole, split = (
        sorted(map(tuple, vector_forest.nearest_neighbours(vectors, query_every=3, leaf=100, open_leaves=30, block_rows=n).collect()))
        for n in (20_000, 20)
    )
    assert whole == split and len(whole) == 5 * 300
