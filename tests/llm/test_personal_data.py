"""Personal data against plain patterns and counting. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import pytest

from cabwise.llm import personal_data
from tests.llm.rows import ODD, documents, prose

CARD_NUMBER = "4539578763621486"


def _plain(text):
    """The patterns as written down, each match checked afterwards."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        if 16 <= len(digits) <= 19 and total % 10 == 0:
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]


def test_spans_equal_plain_patterns():
    r = random.Random(5)
    parts = ["a", "B.c", "@", "@x.yz", ".", "-", "_", " ", "+", "+1 (234) 555-0199", "12", "255", "256", "0", "1.2.3.4", CARD_NUMBER, "4539 5787 6362 1486", "é", "\n", "(", ")"]
    found = 0
    for _ in range(30_000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 12)))
        expected = _plain(text)
        found += len(expected)
        assert personal_data.patterned_spans(text) == expected, repr(text)
    assert found > 10_000


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 150_000, "a@" * 150_000, "- " * 150_000):
        personal_data.patterned_spans(text)


@pytest.fixture(scope="module")
def rows():
    """Zorbina stands beside her address in different texts, other words do so now and then."""
    made = [(i, f"{prose(i, 30)} Zorbina wrote from zorbina@mail.example.com and {prose(500 + i, 30)}") for i in range(100, 106)]
    copies = [(i, f"Quentara sold {CARD_NUMBER} once, copied often") for i in range(200, 208)]
    return made + copies + [(i, prose(i, 60)) for i in range(300, 340)] + [(400, "mail a.b@c.de or call +1 (234) 555-0199 from 10.0.0.1")] + ODD


def test_revealing_words_equal_counting(spark, rows):
    near, texts_with, n = defaultdict(lambda: (set(), set())), defaultdict(set), len(rows)
    places = defaultdict(set)
    for k, (_, text) in enumerate(rows):
        for w in re.findall(r"[^\W\d_]{3,}", text or ""):
            texts_with[w.lower()].add(k)
        spans = _plain(text or "")
        free = re.sub(r"\x00+", lambda m: " " * len(m[0]), "".join("\0" if any(s <= i < e for _, s, e in spans) else c for i, c in enumerate(text or ""))) if spans else ""
        for kind, s, e in spans:
            words = [m for m in re.finditer(r"[^\W\d_]{3,}", free)]
            around = [m for m in words if m.end() <= s and m.start() >= s - 200][-10:] + [m for m in words if m.start() >= e and m.end() <= e + 200][:10]
            context = " ".join(m[0].lower() for m in around)
            for m in around:
                docs, contexts = near[(text or "")[s:e], m[0].lower()]
                docs.add(k)
                contexts.add(context)
                places[(text or "")[s:e], m[0].lower()].add((k, *m.span()))
            near[(text or "")[s:e], ""][0].add(k)
    expected = defaultdict(set)
    for (entity, word), (docs, contexts) in near.items():
        information = math.log2(n / len(near[entity, ""][0]))
        if word and len(contexts) >= 3 and math.log2(len(docs) * n / len(near[entity, ""][0]) / len(texts_with[word])) >= 0.9 * information:
            for k, s, e in places[entity, word]:
                expected[k].add(("term", s, e))
    assert any(rows[k][1][s:e] == "Zorbina" for k, x in expected.items() for _, s, e in x)
    assert not any("Quentara" in (rows[k][1] or "") for k in expected)  # copies of one text are no evidence
    got = sorted((r["doc_id"] or -1, [tuple(s) for s in r["spans"]]) for r in personal_data.find_personal_data(documents(spark, rows)).collect())
    assert got == sorted((i or -1, _plain(t or "") + sorted(expected[k])) for k, (i, t) in enumerate(rows))


def test_sanitised_texts_hold_no_entity(spark, rows):
    texts = {r["doc_id"]: r["text"] for r in personal_data.sanitised(documents(spark, rows)).collect()}
    assert texts[400] == "mail <email> or call <phone> from <ip>"
    assert "<name> " in texts[100] and "orbina" not in texts[100]
    assert texts[1] is None and texts[2] == "" and texts[300] == prose(300, 60)


def test_no_documents(spark):
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0
    assert personal_data.sanitised(documents(spark, [(1, None)])).collect()[0]["text"] is None
