"""Fingerprints against plain sets of phrases."""

from __future__ import annotations

import pyarrow as pa
import pytest

from cabwise.llm import fingerprints
from tests.llm.rows import ODD, documents, prose


def _phrases(text):
    """Each phrase is the shortest one not seen before, from units read one after the other."""
    seen, phrase = [], ()
    for word in "".join(c.lower() if c.isascii() and c.isalnum() or c > "\x7f" else " " for c in text).split(" "):
        units = [bytes([b]) for b in word.encode()] if len(word.encode()) > 24 else [word.encode()] * bool(word)
        for unit in units:
            phrase += (unit,)
            if phrase not in seen:
                seen.append(phrase)
                phrase = ()
    return set(seen)


@pytest.mark.parametrize("text", [prose(1, 300), "", "one", "a b " * 50, "x" * 200 + " and more", "漢字仮名" * 20])
def test_phrases_equal_plain_parsing(text):
    assert fingerprints.phrases(text.encode()) == {b"".join(b" " + u for u in p) for p in _phrases(text)}


def test_small_texts_are_compared_exactly():
    a, b = prose(1, 60), prose(1, 60) + " " + prose(2, 30)
    x, y = _phrases(a), _phrases(b)
    assert fingerprints.likeness(*(fingerprints.fingerprint(t.encode()) for t in (a, b))) == pytest.approx(len(x & y) / len(x | y))


def test_a_long_word_at_the_end_changes_little():
    text = prose(3, 1000)
    longer = text + " " + "q" * (len(text) // 33)
    assert fingerprints.likeness(*(fingerprints.fingerprint(t.encode()) for t in (text, longer))) > 0.9


def test_odd_rows(spark):
    rows = fingerprints.with_fingerprints(documents(spark, ODD).select("doc_id", "text"), {"text": "fingerprint"}).collect()
    assert len(rows) == len(ODD) and all(r["fingerprint"] == "" for r in rows if r["doc_id"] in (1, 2, 3, 8))
    assert fingerprints.with_fingerprints(documents(spark, []).select("doc_id", "text"), {"text": "fingerprint"}).count() == 0


def test_large_batches_are_read_a_few_texts_at_a_time(spark, monkeypatch):
    texts, steps = spark.createDataFrame([(1, "one")], "doc_id long, text string"), []
    monkeypatch.setattr(type(texts), "mapInArrow", lambda self, run, schema: steps.append(run))
    fingerprints.with_fingerprints(texts, {"text": "fingerprint"})
    made = [prose(i, 20) for i in range(600)]
    batches = list(steps[0](iter([pa.RecordBatch.from_pydict({"doc_id": list(range(600)), "text": made})])))
    assert max(b.num_rows for b in batches) <= fingerprints.TEXTS_AT_ONCE
    rows = pa.Table.from_batches(batches).to_pydict()
    assert rows == {"doc_id": list(range(600)), "fingerprint": [fingerprints.fingerprint(t.encode()) for t in made]}
