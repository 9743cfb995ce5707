"""Token counts of texts that stay right under edits without counting whole texts again.

Each document keeps a segment tree over its pre-tokens: leaves hold the characters and
tokens of short stretches that end at a word's end, inner nodes their sums. An edit walks
down the character sums, encodes only the touched leaves with one neighbour on either
side, and updates the sums above them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from cabwise.llm.tokens import PieceEncoder

#: Characters in a new leaf, unless one word is longer.
LEAF_CHARS = 128
#: Where a text may be cut: after a character that isn't white space, before a blank or line break.
CUT = re.compile(r"(?<=\S)(?=[ \n])")


def leaves(text: str, encoder: PieceEncoder) -> list[tuple[int, int]]:
    """Characters and tokens of the short stretches that make up a text."""
    parts, start = [], 0
    while start < len(text):
        cut = CUT.search(text, start + LEAF_CHARS) if start + LEAF_CHARS < len(text) else None
        stop = cut.start() if cut else len(text)
        parts.append(text[start:stop])
        start = stop
    return [(len(p), len(encoder.encode(p)) // 4) for p in parts]


@dataclass
class CountTree:
    """Sums of characters and tokens as two heaps; node k has children 2k and 2k + 1, leaves fill the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def build(cls, text: str, encoder: PieceEncoder) -> CountTree:
        """The tree of a whole text; an empty text has one empty leaf."""
        return cls.of(leaves(text, encoder))

    @classmethod
    def of(cls, sizes: list[tuple[int, int]]) -> CountTree:
        """The tree over leaves of (characters, tokens)."""
        size = 1 << max(len(sizes) - 1, 0).bit_length()
        sizes = sizes + [(0, 0)] * (size - len(sizes))
        tree = cls([0] * size + [c for c, _ in sizes], [0] * size + [t for _, t in sizes])
        for k in range(size - 1, 0, -1):
            tree._sum(k)
        return tree

    def _sum(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds the character at ``at`` (or the last one) and where it starts."""
        k, start = 1, 0
        while k < len(self.chars) // 2:
            k *= 2
            if at >= start + self.chars[k] and self.chars[k + 1]:
                start += self.chars[k]
                k += 1
        return k, start

    def edit(self, text: str, start: int, stop: int, new: str, encoder: PieceEncoder) -> tuple[str, int]:
        """Replace ``text[start:stop]``; returns the new text and how many characters were encoded."""
        start = max(0, min(start, len(text)))
        stop = max(start, min(stop, len(text)))
        _, left = self.find(start)
        first, left = self.find(max(left - 1, 0))  # the neighbour before the touched leaf
        last, right = self.find(stop)
        right += self.chars[last]
        if right < len(text):  # and the one after it
            last, right = self.find(right)
            right += self.chars[last]
        changed = text[:start] + new + text[stop:]
        region = changed[left : right + len(changed) - len(text)]
        new_leaves, half = leaves(region, encoder), len(self.chars) // 2
        if len(new_leaves) > last + 1 - first:  # more leaves than there were: the tree grows, without encoding the others
            sizes = list(zip(self.chars[half:], self.tokens[half:]))
            grown = CountTree.of([x for x in sizes[: first - half] + new_leaves + sizes[last + 1 - half :] if x[0]])
            self.chars, self.tokens = grown.chars, grown.tokens
            return changed, len(region)
        new_leaves += [(0, 0)] * (last + 1 - first - len(new_leaves))
        for k, size in enumerate(new_leaves, first):
            self.chars[k], self.tokens[k] = size
        low, high = first // 2, last // 2
        while low:
            for k in range(low, high + 1):
                self._sum(k)
            low, high = low // 2, high // 2
        return changed, len(region)


TREE = "struct<chars:array<int>,tokens:array<int>>"


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` (doc_id, text) with n_tokens and the ``tree`` that later edits start from.

    A null text counts as empty and stays null; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.in_worker(tokenizer)
        for b in batches:
            trees = [CountTree.build(t or "", encoder) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["text"], pa.array([t.tokens[1] for t in trees], pa.int64()), _tree_array(trees)], ["doc_id", "text", "n_tokens", "tree"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, text string, n_tokens long, tree {TREE}")


def _tree_array(trees: list[CountTree]) -> pa.Array:
    kind = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
    return pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], kind)


def apply_edits(counted: DataFrame, tokenizer: str) -> DataFrame:
    """Counted documents (as from ``count_tokens``) after their ``edits``.

    ``edits`` is an array of (start, stop, new): characters replaced one edit after the
    other, positions clipped to the text as it then is; null is no edit and a null ``new``
    deletes. Adds n_tokens_before and n_chars_encoded, the characters that were encoded again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.in_worker(tokenizer)
        for b in batches:
            texts, trees, again = [], [], []
            for text, tree, edits in zip(b["text"].to_pylist(), b["tree"].to_pylist(), b["edits"].to_pylist()):
                state, encoded = CountTree(**tree), 0
                for e in edits or []:
                    text, n = state.edit(text or "", e["start"], e["stop"], e["new"] or "", encoder)
                    encoded += n
                texts.append(text)
                trees.append(state)
                again.append(encoded)
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(texts, pa.string()), pa.array([t.tokens[1] for t in trees], pa.int64()), _tree_array(trees), b["n_tokens"], pa.array(again, pa.int64())],
                ["doc_id", "text", "n_tokens", "tree", "n_tokens_before", "n_chars_encoded"],
            )

    id_type = counted.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, text string, n_tokens long, tree {TREE}, n_tokens_before long, n_chars_encoded long"
    return counted.select("doc_id", "text", "n_tokens", "tree", "edits").mapInArrow(run, columns)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
