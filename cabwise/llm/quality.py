"""Quality of texts by a factorization machine over words, structure and length.

Structure statistics (repetition, capitals, symbols, separators, line shape) are binned
into terms of their own, so the machine can weigh them alone, with words, and in pairs.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm import factorization
from cabwise.llm.common import id_remainder, read_documents

#: Texts below this probability of good quality are rejected.
GOOD_SCORE = 0.3

_LETTERS_UP = bytes(range(65, 91))
_NOT_SYMBOLS = bytes(b for b in range(256) if b <= 32 or 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)
_DIGITS = bytes(range(48, 58))


def _share_bin(part: float, whole: float) -> int:
    """Bins a share: 0 for none, then by powers of two from under 1/256 up to all."""
    return 0 if part <= 0 or whole <= 0 else max(1, 10 + math.ceil(math.log2(min(1.0, part / whole))))


def word_terms(word: bytes) -> list[bytes]:
    """The word itself."""
    return [word]


def text_terms(text: bytes, words: list[bytes]) -> list[bytes]:
    """Binned statistics of structure and length; an empty text has bins of its own."""
    n, size = len(words), len(text)
    lines = text.split(b"\n")
    stats = {
        b"length": int(math.log2(size + 1)),
        b"words": int(math.log2(n + 1)),
        b"word length": min(20, size // n) if n else 0,
        b"repeats": _share_bin(n - len(set(words)), n),
        b"in a row": _share_bin(sum(a == b for a, b in pairwise(words)), n),
        b"capitals": _share_bin(size - len(text.translate(None, _LETTERS_UP)), size),
        b"symbols": _share_bin(len(text.translate(None, _NOT_SYMBOLS)), size),
        b"digits": _share_bin(size - len(text.translate(None, _DIGITS)), size),
        b"exclamations": _share_bin(text.count(b"!"), size),
        b"separators": _share_bin(text.count(b"|"), size),
        b"line length": int(math.log2(size / len(lines) + 1)),
        b"repeated lines": _share_bin(len(lines) - len(set(lines)), len(lines)),
    }
    return [b"\n%s:%d" % x for x in stats.items()]


def fit(docs: DataFrame, labels: DataFrame, settings: factorization.FitSettings = factorization.FitSettings()) -> factorization.FactorizationMachine:
    """A quality model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    Rows whose crc32(doc_id) leaves remainder 0 modulo 5 are held out and never learned from.
    """
    known = labels.where(id_remainder(F.col("doc_id"), 5) != 0).select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
    return factorization.fit(docs.select(F.col("doc_id").alias("id"), "text"), known, word_terms, text_terms, settings)


def score(docs: DataFrame, model: factorization.FactorizationMachine) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (1: good).

    Null texts score as empty ones; extra columns are ignored.
    """
    rows = docs.select(F.col("doc_id").alias("id"), (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "text")
    return factorization.scored(rows, model).select(
        F.col("id").alias("doc_id"), "held_out", "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def drop_poor(docs: DataFrame, model: factorization.FactorizationMachine) -> DataFrame:
    """The rows of ``docs`` that the model does not reject, with all their columns."""
    return factorization.kept_rows(docs, model, "text", lambda p: p >= GOOD_SCORE)


def quality_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    docs = read_documents(spark, source_dir)
    return score(docs, fit(docs, read_documents(spark, source_dir, "labels")))
