"""Near duplicates and language-model scores against brute force on made-up texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from cabwise.llm import language_model, near_duplicates
from cabwise.llm.common import words_of
from tests.llm.rows import ODD, documents, prose


def _changed(text: str, *places: int) -> str:
    w = text.split()
    for p in places:
        w[p] = f"new{p}"
    return " ".join(w)


BASE = prose(50, 300)
TEXTS = ODD + [(100 + i, _changed(BASE, *range(i % 7))) for i in range(14)] + [(200 + i, prose(i, 80)) for i in range(30)] + [(300, BASE.upper()), (301, " ".join(BASE.split()[:150]))]


def _shingles(text: str | None) -> frozenset:
    w = words_of((text or "").encode())
    k = min(5, len(w))
    return frozenset(tuple(w[i : i + k]) for i in range(len(w) - k + 1)) if k else frozenset()


def _linked(a: frozenset, b: frozenset) -> bool:
    return a == b or len(a & b) >= 0.8 * len(a | b)


@pytest.mark.parametrize("block", [2048, 3])
def test_classes_and_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = [_shingles(t) for _, t in TEXTS]
    links = [[j for j, b in enumerate(sets) if i != j and _linked(a, b)] for i, a in enumerate(sets)]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(TEXTS))]
    ids = {g: min((TEXTS[i][0] for i in range(len(TEXTS)) if group[i] == g and TEXTS[i][0] is not None), default=None) for g in group}
    expected = sorted((TEXTS[i][0] or -1, ids[group[i]] or -1, len(links[i])) for i in range(len(TEXTS)))
    got = near_duplicates.similar_texts(documents(spark, TEXTS)).collect()
    assert sorted((r["doc_id"] or -1, r["class_id"] or -1, r["n_links"]) for r in got) == expected


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, TEXTS)
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    sets = [_shingles(r["text"]) for r in kept.collect()]
    assert not any(_linked(a, b) for i, a in enumerate(sets) for b in sets[:i])
    assert len(sets) == len(set(near_duplicates.similar_texts(docs).select("group_key").collect()))
    assert near_duplicates.keep_one(docs.limit(0)).count() == 0


def test_word_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 20)  # so that most words take the join
    texts = ODD + [(i, prose(i, 40)) for i in range(100, 160)]

    def tokens(text):
        return [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)})) if w] + [None]

    def held_out(i):
        return zlib.crc32(b"" if i is None else str(i).encode()) % 10 == 0

    counts = Counter(w for i, t in texts if not held_out(i) for w in tokens(t))
    n, kinds = sum(counts.values()), len(counts)
    expected = sorted(
        (i or -1, held_out(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n, round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (kinds + 1))) for w in tokens(t)), 3))
        for i, t in texts
    )
    rows = language_model.score_texts(documents(spark, texts)).collect()
    assert sorted((r[0] or -1, *r[1:5], round(r["base_score"], 3)) for r in rows) == expected
    assert all(r["score"] < 0 and math.isfinite(r["score"]) for r in rows)


def test_byte_model_is_a_distribution(spark):
    docs = documents(spark, [(i, prose(i, 50)) for i in range(40)])
    grams = language_model.count_words_and_grams(docs).where("gram is not null").select("gram", "n")
    contexts = [b"\xff" * 4, b"rive", b"zzzz", b" sto", b"\xffa b"]
    wanted = [((int.from_bytes(c, "big") << 8) + b,) for c in contexts for b in range(256)]
    logs = {r["gram"]: r["log"] for r in language_model.gram_scores(spark.createDataFrame(wanted, "gram long"), grams, 4).collect()}
    for c in contexts:
        assert sum(10 ** logs[(int.from_bytes(c, "big") << 8) + b] for b in range(256)) == pytest.approx(1, abs=0.02)


@pytest.mark.parametrize(("common", "crowd"), [(1 << 21, 1 << 18), (100, 20), (0, 1 << 18)])
def test_byte_scores_equal_brute_force(spark, monkeypatch, common, crowd):
    monkeypatch.setattr(language_model, "COMMON_GRAMS", common)
    monkeypatch.setattr(language_model, "PART_GRAMS", crowd)  # at 20, many pairs of bytes are split by a third
    texts = [(i, t) for i, t in ODD if i != 5] + [(i, prose(i, 30)) for i in range(100, 140)] + [(i, f"Zebra {i} \u00fc?") for i in range(200, 230)]
    followers = defaultdict(Counter)

    def places(text):
        b = b"\xff" * 4 + (text or "").encode() + b"\xff"
        return [(b[i - 4 : i], b[i]) for i in range(4, len(b))]

    for i, t in texts:
        if zlib.crc32(b"" if i is None else str(i).encode()) % 10:
            for context, byte in places(t):
                for k in range(5):
                    followers[context[k:]][byte] += 1

    def log(context, byte):
        p, out = 1.0, set()
        for k in range(5):
            left = {b: n for b, n in followers[context[k:]].items() if b not in out}
            if left:
                weight = sum(left.values()) + len(left)
                if byte in left:
                    return math.log10(p * left[byte] / weight)
                p *= len(left) / weight
                out |= set(left)
        return math.log10(p / (257 - len(followers[b""])))

    expected = sorted((i or -1, round(sum(log(*x) for x in places(t)), 4)) for i, t in texts)
    got = sorted((r["doc_id"] or -1, r["score"]) for r in language_model.score_texts(documents(spark, texts)).collect())
    assert [i for i, _ in got] == [i for i, _ in expected]
    assert [x for _, x in got] == pytest.approx([x for _, x in expected], abs=1e-3)


def test_what_a_large_corpus_has_once_is_learned(spark):
    learned, held_out = (next(i for i in range(1000, 2000) if (zlib.crc32(str(i).encode()) % 10 == 0) == out) for out in (False, True))
    bulk = [(i, prose(1, 100_000)) for i in range(12)]
    phrase = "QJXZVKWYPG"
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(documents(spark, [*bulk, (learned, phrase), (held_out, phrase)])).collect()}
    assert scores[held_out] == scores[learned]
    assert scores[held_out] > -10 + 10 * math.log10(0.5)  # each byte after the first has one follower, seen once


def test_scores_without_any_row_to_learn_from(spark):
    assert language_model.score_texts(documents(spark, [])).count() == 0
    lone = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0)
    (row,) = language_model.score_texts(documents(spark, [(lone, "nothing known")])).collect()
    assert row["n_known"] == 0 and row["train_tokens"] == 0 and math.isfinite(row["base_score"]) and math.isfinite(row["score"])
