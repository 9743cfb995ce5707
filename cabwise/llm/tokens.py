"""Token ids of texts by public vocabulary files of the tokenizers library.

Byte-level vocabularies are applied with a faster encoder that gives the same ids. So are those
with word ends, once every word of a text is followed by a blank that stands for its end.
All other files and texts go through the library itself.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

_LATIN = "a-zß-öø-įı-ɏ"
# the split pattern of byte-level vocabularies
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# the split pattern of vocabularies with word ends, in general and for lower-cased Latin text
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NOT_LETTERS = re.compile(rf"[0-9]|[^\s0-9{_LATIN}]+")
_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LATIN}]+|[0-9]|[^\s0-9{_LATIN}]+")
_TOUCHING = re.compile(rf"[^\s0-9{_LATIN}]{{2}}")
_LETTERS = frozenset(c for c in map(chr, range(0x250)) if re.match(rf"[\s{_LATIN}]", c))
#: Lower-cased text whose letters and numbers are certain: ASCII, Latin letters, common punctuation.
_OTHERS = re.compile(rf"[^\n -~{_LATIN}«»¡¿£§©°‐-‧€]")
#: Characters encoded at once.
CHUNK = 1 << 20


def chunks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in lists of about CHUNK characters."""
    held, size = [], 0
    for t in texts:
        if held and size + len(t) > CHUNK:
            yield held
            held, size = [], 0
        held.append(t)
        size += len(t)
    if held:
        yield held


def _byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_entries(vocabulary: dict[str, int], word_end: str = "") -> dict[bytes, int]:
    """The bytes that each entry of a byte-level vocabulary stands for; ``word_end`` at an entry's end becomes a blank."""
    alphabet, entries = _byte_alphabet(), {}
    for entry, i in vocabulary.items():
        ends = bool(word_end) and entry.endswith(word_end)
        letters = entry[: len(entry) - len(word_end)] if ends else entry
        entries[bytes(map(alphabet.__getitem__, letters)) + b" " * ends] = i
    return entries


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a vocabulary file of the tokenizers library.

    With ``special_tokens`` the strings that name special tokens get their ids, as the
    library does by default; otherwise they are ordinary text.
    """

    def __init__(self, path: str, special_tokens: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] if special_tokens else []
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        model, split, normalizer = parts["model"], parts["pre_tokenizer"] or {}, parts["normalizer"]
        word_end = model.get("end_of_word_suffix") or ""
        steps = [n["type"] for n in (normalizer or {}).get("normalizers", [])]
        patterns = [p.get("pattern", {}).get("Regex") for p in split.get("pretokenizers", [])]
        self.folds = bool(word_end) and steps == ["NFC", "Replace", "Lowercase"] and patterns[:1] == [_WORD_PATTERN]
        self.bpe = None
        if self.folds or split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not normalizer and not word_end:
            pattern = "[^ ]+ " if self.folds else _BYTE_LEVEL
            self.bpe = tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=byte_level_entries(model["vocab"], word_end), special_tokens={})

    @classmethod
    def in_worker(cls, path: str, special_tokens: bool = False) -> PieceEncoder:
        """The encoder that this Python worker keeps between its tasks."""
        import tokenizers

        kept = tokenizers.__dict__.setdefault("_piece_encoders", {})
        key = path, special_tokens
        if key not in kept:
            kept[key] = cls(path, special_tokens)
        return kept[key]

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; none for a null or empty one."""
        if not text:
            return b""
        ready = None if self.bpe is None or any(s in text for s in self.specials) else self._with_ends(text) if self.folds else text
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids if ready is None else self.bpe.encode_ordinary(ready)
        return array("I", ids).tobytes()

    @staticmethod
    def _with_ends(text: str) -> str | None:
        """The lower-cased text with a blank after every word; None if the library should split it."""
        text = text.lower()
        if _OTHERS.search(text):
            return None
        if "'" in text:
            return _WORDS.sub(r"\g<0> ", text).replace("\n", " ")
        if _TOUCHING.search(text):  # punctuation in a row is one word
            text = _NOT_LETTERS.sub(r" \g<0> ", text)
        else:
            for mark in set(text) - _LETTERS:
                text = text.replace(mark, f" {mark} ")
        return text.replace("\n", " ") + " "
