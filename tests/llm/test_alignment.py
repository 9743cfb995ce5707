"""Token alignment against brute force over whole texts."""

from __future__ import annotations

import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cabwise.llm import alignment
from tests.llm.rows import ODD, documents, prose

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


A = Tokenizer.from_file(PATHS[0])
A.encode_special_tokens = True
B = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])


def _tokens(text):
    """(id, first byte, end) of each token under both tokenizers; none where a literal U+2581 comes back as a blank."""
    out = []
    for ids, size in (
        (A.encode(" " + text, add_special_tokens=False).ids, lambda i: len(A.id_to_token(i))),  # one character for each byte
        (B.encode(text), lambda i: 1 if B.is_byte(i) else len(B.id_to_piece(i).replace("▁", " ").encode())),
    ):
        at, tokens = 0, []
        for i in ids:
            tokens.append((i, at, at + size(i)))
            at += size(i)
        assert "▁" in text or at == len((" " + text).encode())
        out.append(tokens)
    return out if "▁" not in text else ([], [])


def _brute_force(rows):
    linked = []
    for _, text in rows:
        a, b = _tokens(text) if text else ([], [])
        links, k = [], 0
        for i, s, e in a:
            while k and b[k - 1][2] > s:
                k -= 1
            while k < len(b) and b[k][1] < e:
                if b[k][2] > s:
                    links.append((i, b[k][0]))
                k += 1
        joint = sorted({e for *_, e in a} & {e for *_, e in b})
        parts = [[[], []] for _ in joint]
        for side, tokens in enumerate((a, b)):
            for i, _, e in tokens:
                parts[bisect_left(joint, e)][side].append(str(i))
        groups = ["|".join(map(",".join, p)) for p in parts]
        linked.append((a, b, links, groups))
    counts = Counter(p for x in linked for p in set(x[2]))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return sorted(
        (d or -1, len(a), len(b), len(g), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), ";".join(g))
        for (d, _), (a, b, links, g) in zip(rows, linked)
    )


@pytest.mark.parametrize("pairs,tokens", [(1 << 22, 1 << 20), (1500, 40)])
def test_equals_brute_force(spark, monkeypatch, pairs, tokens):
    monkeypatch.setattr(alignment, "TABLE_PAIRS", pairs)
    monkeypatch.setattr(alignment, "TOKENS", tokens)
    r = random.Random(3)
    parts = ["river", "Stone", " ", "  ", "\n", "\t", "it's", "été", "漢字", "▁", "<s>", "<0x0A>", "!!", "42", "\U0001f600"]
    rows = [(i, t) for i, t in ODD if i != 5] if tokens == 40 else ODD
    rows = rows[:8] if tokens == 40 else rows + [(i, prose(i, 30)) for i in range(100, 120)]
    rows = rows + [(200 + i, "".join(r.choice(parts) for _ in range(r.randint(1, 20)))) for i in range(6 if tokens == 40 else 150)] + [(300, " starts with a blank "), (301, " ")]
    got = alignment.align_tokens(documents(spark, rows), *PATHS).collect()
    assert sorted((x[0] or -1, *x[1:]) for x in got) == _brute_force(rows)


def test_no_documents(spark):
    assert alignment.align_tokens(documents(spark, []), *PATHS).count() == 0
    assert [tuple(r)[1:] for r in alignment.align_tokens(documents(spark, [(1, None)]), *PATHS).collect()] == [(0, 0, 0, 0, 0, 0, "")]


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.random.default_rng(1).choice(1 << 31, 50_000, replace=False)
    number = alignment.PerfectHash(keys)
    assert sorted(number(keys).tolist()) == list(range(len(keys)))
