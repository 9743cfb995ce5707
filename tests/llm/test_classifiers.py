"""Held-out accuracy of the classifiers, and what they make of odd rows."""

from __future__ import annotations

import pytest

from cabwise.llm import quality, toxicity
from tests.llm.rows import ODD, documents, prose


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up insults make a text toxic, repeated words make it poor."""
    rows, labels = [], []
    for i in range(600):
        toxic, poor = i % 7 == 0, i % 5 == 0
        text = prose(i, 60) + (" you blorfhead" if toxic else "") + (" spam" * 200 if poor else "")
        rows.append((i, text))
        labels.append((i, int(not poor), int(toxic)))
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("module,label", [(toxicity, "toxic"), (quality, "quality")])
def test_held_out_rows_are_told_apart(labelled, module, label):
    docs, labels = labelled
    scored = module.score(docs, module.fit(docs, labels)).join(labels, "doc_id").where("held_out").collect()
    assert len(scored) > 80
    assert all(r["predicted"] == r[label] for r in scored)


@pytest.mark.parametrize("module", [toxicity, quality])
def test_odd_rows_and_no_labels(spark, labelled, module):
    docs, labels = labelled
    odd = documents(spark, ODD)
    for model in (module.fit(docs, labels), module.fit(odd, labels.limit(0)), module.fit(odd.limit(0), labels)):
        rows = module.score(odd, model).collect()
        assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    assert module.score(odd.limit(0), model).count() == 0


def test_rejected_rows_go_and_others_keep_their_columns(labelled):
    docs, labels = labelled
    kept = quality.drop_poor(docs, quality.fit(docs, labels))
    assert kept.schema == docs.schema
    assert kept.count() == labels.where("quality = 1").count()


@pytest.mark.parametrize("rule", [lambda a, b: a != b, lambda a, b: a and b])
def test_words_that_decide_only_as_a_pair(spark, rule):
    """Two made-up words, each in half of the texts; which of them occur together makes the label."""
    rows, labels = [], []
    for i in range(4000):
        a, b = i % 2 == 0, i // 2 % 2 == 0
        rows.append((i, " ".join([prose(i, 30), "plimsoll" * a, "quandary" * b])))
        labels.append((i, int(rule(a, b))))
    docs, labels = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, labels)).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["toxic"] for r in scored) > 0.95 * len(scored)
