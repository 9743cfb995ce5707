"""Collocations against SQL and brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from cabwise.llm import collocations
from tests.llm.rows import ODD, WORDS


def _brute_force(rows, longest, least, top):
    f, n = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            w = [x for x in re.split(r"[ \t]+", piece) if x]
            n[lang] += len(w)
            for k in range(1, longest + 1):
                for i in range(len(w) - k + 1):
                    key = lang, tuple(w[i : i + k])
                    f[key] = f.get(key, 0) + 1
    f = {k: v for k, v in f.items() if v >= least}
    found = {}
    for (lang, p), a in f.items():
        inside = any(o == lang and len(q) > len(p) and b == a and any(q[i : i + len(p)] == p for i in range(len(q))) for (o, q), b in f.items())
        if len(p) > 1 and not inside:
            score, _, left, right = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p)))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return sorted((lang, i, p.decode(), -a, left, right, n[lang], -s) for lang, x in found.items() for i, (s, a, p, left, right) in enumerate(sorted(x)[:top], 1))


def _texts():
    r = random.Random(8)
    phrases = ["red tape", "by and large", "Time and tide wait for no", "the the", "a\tb", "x. y"]
    made = [(r.choice(["en", "de", None, "und"]), " ".join(r.choice(phrases + WORDS[:12]) + r.choice(["", "", ",", "\n"]) for _ in range(60))) for _ in range(120)]
    return made + [("en", t) for _, t in ODD] + [("de", None), (None, "")]


@pytest.mark.parametrize("rows_at_once", [200_000, 50])
def test_equals_brute_force(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr(collocations, "SORTED_ROWS", rows_at_once)
    rows = _texts()
    docs = spark.createDataFrame([(lang, t, 1, "x") for lang, t in rows], "lang string, text string, n int, phrase string").repartition(5)
    got = sorted(tuple(r) for r in collocations.collocations(docs, 5, 12, 40).collect())
    assert got == _brute_force(rows, 5, 12, 40)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_job_equals_reference_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    cursor = con.execute(collocations.COLLOCATIONS_SQL)
    expected = sorted(cursor.fetchall())
    got = collocations.collocations_job(spark, folder)
    assert got.columns == [d[0] for d in cursor.description]
    assert sorted(tuple(r) for r in got.collect()) == expected and expected


def test_prefix_sums_equal_counting():
    r = np.random.default_rng(2)
    rows, n = r.integers(0, 4, (400, 4)).astype(np.int32), r.integers(1, 5, 400)
    expected = Counter()
    for row, times in zip(rows.tolist(), n.tolist()):
        for k in range(1, 5):
            if 0 in row[:k]:
                break
            expected[tuple(row[:k])] += times
    got = {tuple(rows[i, :k].tolist()): total for i, k, total in collocations.frequent_prefixes(rows, n, 30)}
    assert got == {k: v for k, v in expected.items() if v >= 30}


def test_counts_add_up_in_place_and_languages_share_one_bitmap():
    r = np.random.default_rng(3)
    keys, sums, expected = np.zeros(0, np.uint64), np.zeros(0, np.int64), Counter()
    for _ in range(6):
        found = r.integers(0, 90, 70).astype(np.uint64)
        expected.update(found.tolist())
        keys, sums = collocations.add_counts(keys, sums, *np.unique(found, return_counts=True))
    assert list(zip(keys.tolist(), sums.tolist())) == sorted(expected.items())
    bitmap = np.zeros(1 << 21, np.int64)
    assert all(np.shares_memory(np.asarray(collocations.FrequentWords(lang, bitmap).frequent), bitmap) for lang in ("en", "de"))


def test_suffixes_end_where_triples_are_rare(spark, monkeypatch):
    """Made-up texts: all pairs of four words are frequent, but only one phrase of three is."""
    sent, suffixes = [], collocations._suffixes

    def watched(*args):
        sent.append(suffixes(*args))
        return sent[-1]

    monkeypatch.setattr(collocations, "_suffixes", watched)
    words = ["ash", "elm", "fir", "oak"]
    texts = [" ".join(p) for p in itertools.product(words, repeat=3)] * 3 + ["ash elm fir oak"] * 10
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(3)
    counts, _ = collocations.count_phrases(docs, 5, 10)
    longer = {r["phrase"] for r in sent[0].collect() if r["phrase"].count(" ") > 1}
    assert longer == {"ash elm fir oak", "ash elm fir", "elm fir oak"}
    assert {(r["phrase"], r["f"]) for r in counts.where("size > 2").collect()} == {("ash elm fir oak", 10), ("ash elm fir", 13), ("elm fir oak", 13)}


def test_suffixes_do_not_multiply_with_the_parts_of_a_table(spark, monkeypatch):
    sent, suffixes = [], collocations._suffixes

    def watched(*args):
        sent.append(suffixes(*args))
        return sent[-1]

    monkeypatch.setattr(collocations, "_suffixes", watched)
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(0, 80 * cores, 1, 8 * cores).selectExpr("'en' AS lang", "'ash elm fir oak' AS text")
    counts, _ = collocations.count_phrases(docs, 5, 10)
    assert sent[0].count() <= 5 * cores  # three pairs and two longer suffixes
    assert {r["f"] for r in counts.collect()} == {80 * cores} and counts.count() == 10
