"""A byte-level language model: prediction by partial matching with a fixed, trained trie.

The trie holds how often each byte follows its last four, three, two, one and no bytes. A
byte unseen after the longer context costs an escape, and the shorter context then leaves
out all bytes that the longer one would have offered. Both ends of a text are marked by a
byte that UTF-8 never uses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Longest context in bytes.
ORDER = 4
EDGE = b"\xff"


def gram_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte of the texts (and their end marks) with its context as one number, big-endian.

    Returns the codes of all positions, and where those of each text start and end.
    """
    data = np.frombuffer(b"".join(EDGE * ORDER + t + EDGE for t in texts), np.uint8).astype(np.int64)
    codes = np.zeros(len(data), np.int64)
    for back in range(ORDER, -1, -1):
        codes[ORDER:] |= data[ORDER - back : len(data) - back] << (8 * back)
    ends = np.cumsum([len(t) + ORDER + 1 for t in texts])
    starts = ends - [len(t) + 1 for t in texts]
    return codes, starts, ends


@dataclass
class Level:
    """Contexts of one length: for each the chance to escape at first and the room left to the shorter context."""

    grams: np.ndarray
    log_share: np.ndarray
    contexts: np.ndarray
    log_escape: np.ndarray
    #: weight that the shorter context has left after leaving out what this one offers, and its new bytes
    rest: np.ndarray
    escape_rest: np.ndarray
    counts: np.ndarray


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(values, wanted), max(len(values) - 1, 0))
    return at, values[at] == wanted if len(values) else np.zeros(len(wanted), bool)


class ByteModel:
    """Log10 probabilities of bytes after their contexts.

    ``counts``: for each length 0 to ORDER of context, sorted gram codes and how often they
    occur. A gram's shorter forms must be there too, and all grams of each context.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        self.levels: list[Level] = []
        before = None
        for k, (grams, n) in enumerate(counts):
            contexts, first = np.unique(grams >> 8 if k else np.zeros_like(grams), return_index=True)
            kinds = np.diff(np.append(first, len(grams))).astype(float)
            weight = kinds + (np.add.reduceat(n, first) if len(grams) else 0)
            log_share = np.log10(n / np.repeat(weight, kinds.astype(int))) if len(grams) else np.zeros(0)
            rest, escape_rest = np.ones(len(contexts)), np.ones(len(contexts))
            if k and len(grams):
                up = self.levels[-1]
                shorter, _ = _find(up.contexts, contexts & ((1 << (8 * (k - 1))) - 1))
                offered = np.add.reduceat(before[1][_find(before[0], grams & ((1 << (8 * k)) - 1))[0]], first)
                rest = np.maximum(self._weight[shorter] - offered - kinds, 0)
                escape_rest = np.maximum(self._escape[shorter] - kinds, 0)
            self.levels.append(Level(grams, log_share, contexts, np.log10(kinds / weight), rest, escape_rest, n))
            self._weight, self._escape = weight, kinds
            before = (grams, n)

    def score_codes(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of each code's last byte after the others, by stepping down from the longest context."""
        out = np.zeros(len(codes))
        open_ = np.arange(len(codes))
        rest = escape_rest = None  # what the longer context left to this one; none before the first known context
        for k in range(ORDER, -1, -1):
            level, own = self.levels[k], codes[open_] & ((1 << (8 * (k + 1))) - 1)
            at, hit = _find(level.grams, own)
            context, known = _find(level.contexts, own >> 8 if k else np.zeros_like(own))
            first = np.isnan(rest) if rest is not None else np.ones(len(own), bool)
            weight = np.where(first, 1.0, rest if rest is not None else 1.0)
            share = np.where(first, level.log_share[at], np.log10(level.counts[at] / np.maximum(weight, 1e-9))) if len(level.grams) else np.zeros(len(own))
            out[open_[hit]] += np.minimum(share[hit], 0)
            left = np.where(escape_rest > 0, escape_rest / np.maximum(weight, 1e-9), 1.0) if escape_rest is not None else np.ones(len(own))
            escape = np.where(first, level.log_escape[context] if len(level.contexts) else 0.0, np.log10(np.clip(left, 1e-12, 1)))
            miss = ~hit
            out[open_[miss]] += np.where(known, escape, 0.0)[miss]
            rest = np.where(known, level.rest[context] if len(level.contexts) else np.nan, np.nan)[miss]
            escape_rest = np.where(known, level.escape_rest[context] if len(level.contexts) else np.nan, np.nan)[miss]
            open_ = open_[miss]
        out[open_] -= np.log10(max(257 - len(self.levels[0].grams), 1))  # bytes never seen share what is left
        return out


class CommonGrams:
    """Log10 probabilities of frequent grams, for direct lookup. ``grams`` are sorted."""

    def __init__(self, grams: np.ndarray, logs: np.ndarray):
        self.grams, self.logs = grams, logs
        self._keys, self._values = np.full(1 << 22, -1, np.int64), np.zeros(1 << 22)
        slots = self._slots(grams)
        self._keys[slots] = grams
        own = self._keys[slots] == grams  # of grams in one slot the last one stays, the others are searched for
        self._values[slots[own]] = logs[own]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return ((codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 22)).astype(np.int64)

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sums over the common grams of each text, and all others: the text's position, the gram, how often it occurs there."""
        codes, starts, ends = gram_codes(texts)
        slots = self._slots(codes)
        logs = np.append(self._values[slots], 0.0)
        missed = np.flatnonzero(self._keys[slots] != codes)
        at, hit = _find(self.grams, codes[missed])
        logs[missed] = 0.0
        logs[missed[hit]] = self.logs[at[hit]]
        sums = np.add.reduceat(logs, np.column_stack([starts, ends]).ravel())[::2]
        missed = missed[~hit]
        text = np.searchsorted(ends, missed, "right")
        inside = missed >= starts[text]  # not the marks before a text
        width = 8 * (ORDER + 1)
        others, times = np.unique(text[inside] << width | codes[missed[inside]], return_counts=True)
        return sums, others >> width, others & ((1 << width) - 1), times
