"""Fingerprints of texts whose likeness follows how well one text compresses the other.

A text is parsed into dictionary phrases in the manner of Lempel and Ziv: each phrase is
the longest one seen before plus one more word. The phrases are hashed, and the smallest
hashes make the fingerprint; two fingerprints estimate the share of phrases in common.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabwise.llm.common import words_of

#: Hashes in a fingerprint; texts with fewer phrases are compared exactly.
HASHES = 128
#: Longer words, such as whole sentences of scripts without blanks, are read byte by byte.
LONGEST_WORD = 24
#: Texts copied out of a batch at once, since a batch may hold ten thousand.
TEXTS_AT_ONCE = 256


def phrases(text: bytes) -> set[bytes]:
    """The dictionary of a text, whose units are words and the bytes of very long words."""
    units = words_of(text)
    if units and max(map(len, units)) > LONGEST_WORD:
        units = [u for w in units for u in ([w] if len(w) <= LONGEST_WORD else (w[i : i + 1] for i in range(len(w))))]
    seen: set[bytes] = set()
    phrase = b""
    for unit in units:
        phrase += b" " + unit
        if phrase not in seen:
            seen.add(phrase)
            phrase = b""
    return seen


def fingerprint(text: bytes | None) -> str:
    """Base64 of the smallest phrase hashes in ascending order; empty for a text without phrases."""
    found = phrases(text or b"")
    h = np.fromiter(map(zlib.crc32, found), np.uint32, len(found))
    h = (h ^ (h >> 16)) * np.uint32(0x7FEB352D)
    h = np.unique((h ^ (h >> 15)) * np.uint32(0x846CA68B))[:HASHES]
    return base64.b64encode(h.astype("<u4").tobytes()).decode()


def likeness(a: str, b: str) -> float:
    """Estimated share (0 to 1) of phrases in common; equal fingerprints give 1."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(base64.b64decode(f), "<u4") for f in (a, b))
    both, counts = np.unique(np.concatenate([x, y]), return_counts=True)
    smallest = max(len(x), len(y)) if max(len(x), len(y)) == HASHES else len(both)
    return float((counts[:smallest] == 2).mean())


def with_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``texts`` with a fingerprint column for each text column: {text column: new column}.

    The text columns themselves are left out of the result, the order of rows within a
    partition stays. A null text counts as empty.
    """
    kept = [c for c in texts.columns if c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (batch.slice(start, TEXTS_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, TEXTS_AT_ONCE)):
            made = [pa.array([fingerprint(t) for t in b[c].cast(pa.binary()).to_pylist()], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(b[c] for c in kept), *made], [*kept, *columns.values()])

    schema = texts.select(*kept).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    return texts.mapInArrow(run, schema)
