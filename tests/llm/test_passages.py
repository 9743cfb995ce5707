"""Decontamination, licence scans and fingerprints against brute force on made-up texts."""

from __future__ import annotations

import re

import pytest

from cabwise.llm import decontamination, fingerprints, licenses
from tests.llm.rows import ODD, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}

ITEMS = [(1, prose(900, 40)), (1, prose(900, 40)), (2, "only six words in this item"), (3, None), (4, ""), (5, prose(900, 40)[40:] + " and more"), (6, "Café!"), (None, prose(901, 12))]
TEXTS = ODD + [
    (20, "before " + prose(900, 40).upper() + " after"), (21, "x " + " ".join(prose(900, 40).split()[3:14]) + " y"), (22, " ".join(prose(900, 40).split()[3:12])),
    (23, "Only six -- words in this item, ONLY SIX WORDS IN THIS ITEM"), (24, prose(901, 12)), (25, "only only six words in this item"),
]


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def brute(text: str | None) -> tuple[int, int, list[str]]:
    w, hit, found = words(text), set(), set()
    for name, item in ITEMS:
        v = words(item)
        k = min(10, len(v))
        windows = {tuple(v[i : i + k]) for i in range(len(v) - k + 1)} if k else set()
        for i in range(len(w) - k + 1):
            if k and tuple(w[i : i + k]) in windows:
                hit.update(range(i, i + k))
                found.add("" if name is None else str(name))
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize(("per_automaton", "per_task"), [(1_000_000, 2_000), (100, 2)])
def test_shared_passages_equal_brute_force(spark, monkeypatch, per_automaton, per_task):
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", per_automaton)
    monkeypatch.setattr(decontamination, "SLICE", per_task)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = decontamination.find_passages(documents(spark, TEXTS), items).collect()
    got = sorted((r["text"] or "", r["n_words"], sum(s["b"] - s["a"] for s in r["spans"]), r["items"]) for r in rows)
    assert got == sorted((t or "", *brute(t)) for _, t in TEXTS)


def test_passages_are_cut_out_and_clean_rows_stay(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    texts = TEXTS + [(30, prose(1, 50) + " " + prose(900, 40) + " " + prose(2, 50))]
    docs = documents(spark, texts)
    kept = decontamination.remove_passages(docs, items)
    assert kept.schema == docs.schema
    rows = [(r["doc_id"], r["text"]) for r in kept.collect()]
    clean = [(i, t) for i, t in texts if brute(t)[1] == 0]
    assert all(r in rows for r in clean)
    assert dict(rows)[30].split() == (prose(1, 50) + " " + prose(2, 50)).split()
    assert 20 not in dict(rows)  # nearly all of it is an item
    assert all(brute(t)[1] == 0 for _, t in rows)
    assert decontamination.remove_passages(docs, items.limit(0)).count() == len(texts)
    assert decontamination.remove_passages(docs.limit(0), items).count() == 0


def test_licences_and_their_places(spark):
    rows = ODD + [
        (40, "Released under the MIT License. Again: under the mit-license!"), (41, "Licensed under the Apache License, Version 2.0."), (42, "CC BY-NC 4.0"),
        (43, "This work is licensed under the GNU General Public License, version 3."), (44, "mit license apache cc nc by"), (45, "under the mit"),
    ]
    got = {r["doc_id"]: tuple(r)[1:] for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    assert got[40] == (10, 2, 1, 6, "mit", "mit", 1.0)
    assert got[41][1:6] == (1, 3, 3, "apache-2", "apache-2")
    assert got[42][1:6] == (1, 0, 0, "cc-by-nc", "cc-by-nc")
    assert got[43][1:6] == (0, None, None, "", "gpl-3") and got[43][6] > 0.9
    assert got[44][1] == got[45][1] == 0 and got[44][4] == got[45][4] == ""
    assert got[1] == got[2] == (0, 0, None, None, "", "", 0.0)
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def test_headers_and_titles_of_common_licences(spark):
    header = """
     * This program is free software{0} you can redistribute it and/or modify
     * it under the terms of the GNU {1} Public License as published by
     * the Free Software Foundation{2} either version {3} of the License, or
     * (at your option) any later version."""
    expected = {
        header.format(":", "General", ",", "3"): "gpl-3",
        header.format(";", "General", ";", "2"): "gpl-2",
        header.format(":", "Affero General", ",", "3"): "agpl-3",
        "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation": "gpl-2",
        "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991": "gpl-2",
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "gpl-3",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2",
        "refer to the ordinary GNU General Public License, version 2, instead of to this License": "",
        "Use of this source code is governed by a BSD-style license": "bsd",
        "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2,mit",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2,mit",
        "SPDX-License-Identifier: (GPL-2.0 OR BSD-3-Clause)": "bsd,gpl-2",
        "Licensed under GPLv3": "gpl-3",
        "License: BSD-3-Clause": "bsd",
    }
    rows = [(i, f"int a;\n{t}\nint b;") for i, t in enumerate(expected)] + [(99, header.format(";", "Lesser General", ";", "2.1")), (98, "GNU Lesser General Public License v2.1")]
    got = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    assert [got[i] for i in range(len(expected))] == list(expected.values())
    assert "lgpl-2.1" in got[98].split(",")
    assert "lgpl-2.1" in got[99].split(",") and "gpl-2" not in got[99].split(",")


def test_fingerprints_follow_likeness(spark):
    a, b = prose(1, 400), prose(2, 400)
    half = " ".join(a.split()[:200] + b.split()[200:])
    f = {t: fingerprints.fingerprint(t.encode()) for t in (a, b, half)}
    assert fingerprints.likeness(f[a], f[a]) == 1
    for x, y in ((a, half), (a, b), (b, half)):  # the estimate is close to the exact share of phrases
        p, q = fingerprints.phrases(x.encode()), fingerprints.phrases(y.encode())
        assert abs(fingerprints.likeness(f[x], f[y]) - len(p & q) / len(p | q)) < 0.12
    assert fingerprints.likeness(f[a], f[half]) > 2 * fingerprints.likeness(f[a], f[b])
    rows = fingerprints.with_fingerprints(documents(spark, ODD), {"text": "mark"}).collect()
    assert len(rows) == len(ODD)
    assert len({r["mark"] for r in rows if r["doc_id"] in (1, 2, 3)}) <= 2
    for x in rows:
        assert all(0 <= fingerprints.likeness(x["mark"], y["mark"]) <= 1 for y in rows)
