"""Token counts, files and packing against the tokenizer applied to whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabwise.llm import packing, token_files
from cabwise.llm.token_counts import CountTree, apply_edits, count_tokens
from cabwise.llm.tokens import PieceEncoder
from cabwise.workspace import fresh_dir
from tests.llm.rows import ODD, documents, prose


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(name: str, plain: bool = False):
    """The library called as it is; with ``plain``, strings naming special tokens are ordinary text."""
    tokenizer = Tokenizer.from_file(path(name))
    tokenizer.encode_special_tokens = plain
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("special", [True, False])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(name, special):
    encoder, ids = PieceEncoder(path(name), special), whole(name, plain=not special)
    parts = ["word", "Word,", " ", "  ", "\n", "\t", "it's", "'", "'S", "\0", "—", "42", "été", "é", "Σ", "İx", "<|endoftext|>", "!!", " ", "\x1c", "漢"]
    r = random.Random(4)
    for _ in range(800):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 25)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids(text), repr(text)


def test_edited_counts_equal_new_counts():
    encoder, ids, r = PieceEncoder(path("byte_bpe_50k.json")), whole("byte_bpe_50k.json"), random.Random(9)
    text = prose(3, 100)
    tree = CountTree.build(text, encoder)
    text, _ = tree.edit(text, 50, 50, prose(4, 30_000), encoder)
    text, encoded = tree.edit(text, 90_000, 90_001, "x", encoder)
    assert encoded < 1000 and tree.tokens[1] == len(ids(text))
    parts = ["word", ",", " ", "  ", "\n", "\t", "'s", "7", "é", "a longer passage of words"]
    for _ in range(80):
        text = "".join(r.choice(parts) for _ in range(r.choice([0, 4, 900])))
        tree = CountTree.build(text, encoder)
        for _ in range(6):
            start = r.randint(0, len(text) + 2)
            stop, new = start + r.choice([0, 1, 300]), "".join(r.choice(parts) for _ in range(r.choice([0, 1, 40])))
            expected = text[:start] + new + text[stop:]
            text, _ = tree.edit(text, start, stop, new, encoder)
            assert (text, tree.tokens[1], tree.chars[1]) == (expected, len(ids(expected)), len(expected))


def test_an_edit_encodes_its_surroundings_only(spark):
    edits = "array(named_struct('start', 50000, 'stop', 50010, 'new', 'x'))"
    counted = count_tokens(documents(spark, ODD), path("byte_bpe_50k.json")).selectExpr("*", f"{edits} as edits")
    rows = {r["doc_id"]: r for r in apply_edits(counted, path("byte_bpe_50k.json")).collect()}
    assert 0 < rows[5]["n_chars_encoded"] < 1000
    assert rows[5]["n_tokens"] == len(whole("byte_bpe_50k.json")(rows[5]["text"]))


@pytest.mark.parametrize("values", [[], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], list(range(1000))])
def test_packed_values_come_back(values):
    packed = token_files.pack_values(np.array(values, np.uint32))
    assert token_files.unpack_values(*packed, len(values)).tolist() == values


@pytest.mark.parametrize("rows", [ODD, []])
def test_token_files_round_trip(spark, rows):
    folder = fresh_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, rows), folder, path("word_bpe_49k.json"), end_id=2)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    ids = whole("word_bpe_49k.json")
    expected = [[*ids(t), 2] for _, t in rows]
    assert sorted((r["doc_id"] or -1, np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == sorted((i or -1, e) for (i, _), e in zip(rows, expected))
    at = 0
    for before, r in zip([None, *got], got):
        assert r["start"] == at and (before is None or (before["doc_id"] or -1) <= r["doc_id"])
        at += r["n_tokens"]


@pytest.mark.parametrize("rows,per_task", [(ODD + [(100 + i, prose(i, 20 + i)) for i in range(300)], 40), ([(i, "") for i in range(5000)], 900), ([], 10)])
def test_packing_loses_nothing_and_leaves_no_gaps(spark, rows, per_task):
    from cabwise.llm.common import staged

    pieces = packing.pieces(documents(spark, rows), path("byte_bpe_50k.json"), 0)
    packed = packing.pack(staged(pieces, "pieces"), items_per_task=per_task).collect()
    ids = whole("byte_bpe_50k.json")
    expected = []
    for i, t in rows:
        tokens = [*ids(t), 0]
        for k, (s, n) in enumerate(packing.piece_bounds(len(tokens), 2048)):
            assert n == 2048 or k == 0
            expected.append((i or -1, k, s, n, zlib.crc32(np.array(tokens[s : s + n], "<u4").tobytes())))
    assert sorted((r["doc_id"] or -1, *r[1:5]) for r in packed) == sorted(expected)
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(e[3] for e in expected)
    assert len(sequences) <= 1.02 * total / 2048 + 2
