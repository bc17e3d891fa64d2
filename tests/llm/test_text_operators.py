"""Quality rules, mixing, near duplicates, classifiers: brute-force versions and odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from casetally.llm import language_id, line_frequency, quality_gam, shingle_join, source_mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_rules(documents, prose):
    menu = "home " * 12 + "\n"
    rows = [(i, menu * 8 + prose(i, 60), "a") for i in range(30)]  # mostly a line that the whole host shares
    rows += [(i, prose(i, 60), "a") for i in range(100, 130)]
    rows += [(200, None, "a"), (201, "", None), (202, "tu tu tu tu é#  x\n\n tu tu\n tu tu", None), (203, " \t", "a"), (203, " \t", "a")]
    found = line_frequency.apply_line_rules(documents(rows)).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert all(r.kept for r in found if 100 <= r.doc_id < 130)


def test_boilerplate_lines_deplete_documents(documents, prose):
    line = prose(1, 60)
    rows = [(i, f"{line}\n{prose(i, 20)}", "a") for i in range(30)] + [(50 + i, line + "\n" + prose(90 + i, 20), "b") for i in range(5)]
    kept = {r.doc_id for r in line_frequency.apply_line_rules(documents(rows)).where("kept").collect()}
    assert kept == {0, 50, 51, 52, 53, 54}  # the line's first text, and a host where it is rare


def test_boilerplate_of_a_large_host(documents, prose):
    line = prose(1, 60)
    rows = [(i, f"{line}\n{prose(i, 20)}", "a") for i in range(25)]
    rows += [(100 + i, f"ka lo mi\n{prose(100 + i, 60)}", "a") for i in range(600)]  # a short line does whole texts no harm
    kept = {r.doc_id for r in line_frequency.apply_line_rules(documents(rows)).where("kept").collect()}
    assert kept == {0, *range(100, 700)}


def test_apportionment_matches_awards_one_by_one(spark):
    r = random.Random(3)
    votes = [(g, p, float(r.choice([0, 1, 50, 700, 7000])) + r.random()) for g in range(6) for p in "abcdefg"]
    found = source_mixing.apportion(spark.createDataFrame(votes, "g int, p string, votes double"), "g", "p", 64).collect()
    for g in range(6):
        own = {p: v for x, p, v in votes if x == g}
        quota = dict.fromkeys(own, 0)
        for _ in range(round(sum(own.values()) / 64)):
            quota[max(own, key=lambda p: own[p] / (2 * quota[p] + 1))] += 1
        assert quota == {x.p: x.quota for x in found if x.g == g}


def test_mixing(documents, prose):
    rows = [(i, prose(i, 40), random.Random(i).choice(["a", "a", "a", "b", "c", None])) for i in range(300)] + [(900, None, "b"), (901, "", "z")]
    mixed = source_mixing.mix_sources(documents(rows)).collect()
    again = source_mixing.mix_sources(documents(rows[::-1]).repartition(3)).collect()
    assert sorted(mixed) == sorted(again) and len(mixed) == len(rows)
    assert all(0 <= r.taken <= 2 * r["size"] for r in mixed)
    source = {r[0]: r[2] for r in rows}
    for s in ("a", "b", "c", None):
        own = [r for r in mixed if source[r.doc_id] == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 64
    assert sum({source[r.doc_id]: r.target for r in mixed}.values()) == pytest.approx(1.5 * sum(r["size"] for r in mixed))


def _groups(texts, words=5):
    sets, parent = {}, {i: i for i in texts}
    for i, t in texts.items():
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(t or "")]
        sets[i] = {tuple(w[j : j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = top(i), top(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_similar_texts_match_all_pairs(documents, prose):
    r, texts = random.Random(8), {}
    for i in range(150):
        words = prose(i % 12, 80 + i % 12).split()
        for _ in range(r.choice([0, 1, 2, 3, 5])):
            words[r.randrange(len(words))] = "new" + str(r.randrange(99))
        texts[i] = " ".join(words) if i % 7 else prose(5000, 70) + " " + " ".join(words[:40])  # a passage that many share
    texts |= {500: None, 501: "", 502: " \n", 503: "Ka lo", 504: "ka  LO", 505: "ka lo mi", 506: prose(7, 5000), 507: prose(7, 5000).upper()}
    found = shingle_join.link_similar_texts(documents([(i, t, "a") for i, t in texts.items()])).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == _groups(texts)


def test_languages_of_unseen_texts(spark):
    r = random.Random(1)
    alphabets = {"aa": "abcdefgh ", "bb": "hijklmnoé ", "cc": "opqrstuvж "}
    write = lambda s: "".join(r.choices(alphabets[s], k=120))
    known = [(write(s), s) for s in alphabets for _ in range(40)] + [(None, "aa"), ("abc", None), ("", "bb")]
    model = language_id.fit_languages(spark.createDataFrame(known, "text string, lang string"))
    new = [(write(s), s, 1) for s in alphabets for _ in range(20)] + [(None, "und", 1), ("12 !", "und", 1), ("", "und", 1)]
    found = language_id.identify_languages(spark.createDataFrame(new, "text string, lang string, score int"), model).collect()
    assert all(x.lang == x.lang_pred and 0 <= x.score <= 1 for x in found) and len(found) == len(new)


def test_additive_model_learns_an_interaction():
    r = np.random.default_rng(2)
    x = r.random((6000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = quality_gam.fit_additive(x[:4000], y[:4000], rounds=60)
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.95


def test_quality_of_unseen_texts(documents, prose, spark):
    text = lambda i: prose(i, 80) if i % 3 else "TU! " * 40 + prose(i, 10)
    docs = documents([(i, text(i), "a") for i in range(400)] + [(900, None, "a"), (901, "", "a")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5000, None)], "doc_id long, quality int")
    found = quality_gam.score_quality(docs, quality_gam.fit_quality(docs, labels)).collect()
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == (r.doc_id % 3 > 0) for r in found if r.doc_id < 400)


def test_empty_tables(documents, spark):
    none = documents([]).where("false")
    assert line_frequency.apply_line_rules(none).count() == 0
    assert source_mixing.mix_sources(none).count() == 0
    assert shingle_join.link_similar_texts(none).count() == 0
    model = language_id.fit_languages(none.withColumnRenamed("source", "lang"))
    assert language_id.identify_languages(documents([(1, "abc", "a")]), model).first().lang_pred == "und"
    quality = quality_gam.fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_gam.score_quality(none, quality).count() == 0


def test_texts_stay_in_place_for_few_changed_ones(spark, documents, prose):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the removed lines were large
    try:
        plan = line_frequency.apply_line_rules(documents([(i, prose(i, 60), "a") for i in range(5)]))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
