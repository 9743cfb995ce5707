"""A factorization machine over hashed terms, fitted on labelled texts and applied by Spark.

The model scores a set of terms x as b + sum(w_i) + sum over pairs <v_i, v_j>; the pair sum
costs linear time as half of (sum v)^2 - sum v^2 per factor. Terms are hashed into buckets;
buckets associated with the label take part, and the most even ones, which many texts have and
many lack: those may matter in pairs only. So noise words add nothing to long texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabwise.llm.common import words_of

#: Terms derived from one word (cached per word), and terms of the whole text.
WordTerms = Callable[[bytes], Iterable[bytes]]
TextTerms = Callable[[bytes, list[bytes]], Iterable[bytes]]


@dataclass(frozen=True)
class FitSettings:
    """Bounds and rates of a fit. ``max_rows`` is the largest labelled sample used."""

    max_rows: int = 20_000
    hash_bits: int = 20
    max_terms: int = 4096
    min_chi2: float = 12.0
    even_terms: int = 256
    factors: int = 8
    epochs: int = 12
    min_steps: int = 1000
    batch: int = 256
    rate: float = 0.05
    l2: float = 2e-4
    seed: int = 7


class TermBuckets:
    """Hash buckets of a text's terms, with a bounded cache from word to buckets."""

    def __init__(self, word_terms: WordTerms, text_terms: TextTerms, bits: int, kept: dict[int, int] | None = None):
        self.word_terms, self.text_terms, self.mask, self.kept = word_terms, text_terms, (1 << bits) - 1, kept
        self.cache: dict[bytes, tuple[int, ...]] = {}

    def _buckets(self, terms: Iterable[bytes]) -> tuple[int, ...]:
        hashed = (zlib.crc32(t) & self.mask for t in terms)
        if self.kept is None:
            return tuple(hashed)
        return tuple(self.kept[h] for h in hashed if h in self.kept)

    def of(self, text: bytes | None) -> set[int]:
        text = text or b""
        words = words_of(text)
        found = set(self._buckets(self.text_terms(text, words)))
        if len(self.cache) > 200_000:
            self.cache.clear()
        cache = self.cache
        for w in set(words):
            b = cache.get(w)
            if b is None:
                b = cache[w] = self._buckets(self.word_terms(w))
            if b:
                found.update(b)
        return found


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model: kept buckets, bias, linear weights and factors."""

    word_terms: WordTerms
    text_terms: TextTerms
    bits: int
    buckets: np.ndarray
    bias: float = 0.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    factors: np.ndarray = field(default_factory=lambda: np.zeros((0, 1), np.float32))

    def term_buckets(self) -> TermBuckets:
        kept = {int(b): i for i, b in enumerate(self.buckets)}
        return TermBuckets(self.word_terms, self.text_terms, self.bits, kept)

    def score(self, terms: set[int]) -> float:
        """Probability of label 1 for a set of kept terms."""
        i = np.fromiter(sorted(terms), np.int64, len(terms))
        v = self.factors[i]
        z = self.bias + self.weights[i].sum() + 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _fit_weights(rows: list[np.ndarray], y: np.ndarray, width: int, s: FitSettings):
    """Logistic loss by mini-batches with Adagrad; returns bias, weights and factors."""
    rng = np.random.default_rng(s.seed)
    rate = float(np.clip(y.mean(), 1e-4, 1 - 1e-4)) if len(y) else 0.5
    bias, w, v = float(np.log(rate / (1 - rate))), np.zeros(width, np.float32), rng.normal(0, 0.02, (width, s.factors)).astype(np.float32)
    gb, gw, gv = 1.0, np.full(width, 1e-2, np.float32), np.full(v.shape, 1e-2, np.float32)
    epochs = max(s.epochs, -(-s.min_steps * s.batch // max(len(rows), 1))) if width else 0
    for _ in range(min(epochs, s.min_steps)):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), s.batch):
            part = order[start : start + s.batch]
            x = np.zeros((len(part), width), np.float32)
            for k, r in enumerate(part):
                x[k, rows[r]] = 1
            xv = x @ v
            z = bias + x @ w + 0.5 * ((xv**2).sum(1) - x @ (v**2).sum(1))
            g = ((1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[part]) / len(part)).astype(np.float32)
            dw = x.T @ g + s.l2 * w
            dv = x.T @ (g[:, None] * xv) - (x.T @ g)[:, None] * v + s.l2 * v
            db = float(g.sum())
            gb, gw, gv = gb + db * db, gw + dw * dw, gv + dv * dv
            bias -= s.rate * db / np.sqrt(gb)
            w -= s.rate * dw / np.sqrt(gw)
            v -= s.rate * dv / np.sqrt(gv)
    return bias, w, v


def fit(
    docs: DataFrame, labels: DataFrame, word_terms: WordTerms, text_terms: TextTerms, settings: FitSettings = FitSettings()
) -> FactorizationMachine:
    """Fit a model on ``docs`` (id, text) with ``labels`` (id, label 0 or 1).

    At most ``settings.max_rows`` labelled ids, drawn by the hash of the id, take part, so
    what reaches the driver and is broadcast is bounded. Ids without a text row, and null
    ids or labels, are left out; with no labelled rows every text scores one half.
    """
    s = settings
    sample = labels.dropna().orderBy(F.xxhash64("id"), "id", "label").limit(s.max_rows)
    known = docs.join(F.broadcast(sample), "id").select("text", "label")

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = TermBuckets(word_terms, text_terms, s.hash_bits)
        seen = np.zeros((2, 1 << s.hash_bits), np.int64)
        rows = [0, 0]
        for b in batches:
            for text, label in zip(b["text"].cast(pa.binary()).to_pylist(), b["label"].to_pylist()):
                found = make.of(text)
                seen[label, np.fromiter(found, np.int64, len(found))] += 1
                rows[label] += 1
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_pydict(
            {"bucket": np.append(used, -1), "n0": np.append(seen[0, used], rows[0]), "n1": np.append(seen[1, used], rows[1])}
        )

    counts = known.mapInArrow(count_terms, "bucket long, n0 long, n1 long").groupBy("bucket").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    totals = counts.where("bucket = -1").select("n0", "n1").first()
    n0, n1 = (totals.n0, totals.n1) if totals else (0, 0)
    empty = FactorizationMachine(word_terms, text_terms, s.hash_bits, np.zeros(0, np.int64))
    if not n0 + n1:
        return empty
    # chi-square of the 2 x 2 table of term presence and label
    a, b, c, d = F.col("n1"), F.col("n0"), F.lit(float(n1)) - F.col("n1"), F.lit(float(n0)) - F.col("n0")
    chi2 = (a * d - b * c) ** 2 * float(n0 + n1) / ((a + b) * (c + d) * max(n1, 1.0) * max(n0, 1.0) + F.lit(1e-9))
    terms = counts.where("bucket >= 0")
    top = terms.select("bucket", chi2.alias("chi2")).where(F.col("chi2") >= s.min_chi2).orderBy(F.desc("chi2"), "bucket").limit(s.max_terms)
    # a term can decide in a pair without any association of its own, if it splits the texts
    even = terms.select("bucket", F.least(a + b, c + d).alias("less")).where("less > 0").orderBy(F.desc("less"), "bucket").limit(s.even_terms)
    buckets = np.array(sorted({r.bucket for part in (top, even) for r in part.select("bucket").collect()}), np.int64)
    chosen = FactorizationMachine(word_terms, text_terms, s.hash_bits, buckets)

    def training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = chosen.term_buckets()
        for b in batches:
            terms = [sorted(make.of(t)) for t in b["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.list_(pa.int32())), b["label"].cast(pa.int32())], ["terms", "label"])

    rows = known.mapInArrow(training_rows, "terms array<int>, label int").toArrow().sort_by("label")
    terms = [np.array(t, np.int64) for t in rows["terms"].to_pylist()]
    order = sorted(range(len(terms)), key=lambda i: (rows["label"][i].as_py(), terms[i].tobytes()))
    y = rows["label"].to_numpy().astype(np.float32)
    bias, w, v = _fit_weights([terms[i] for i in order], y[order], len(buckets), s)
    return FactorizationMachine(word_terms, text_terms, s.hash_bits, buckets, bias, w, v)


def scored(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` (id, held_out, text) as (id, held_out, score); a null text scores as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = model.term_buckets()
        for b in batches:
            scores = [model.score(make.of(t)) for t in b["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([b["id"], b["held_out"], pa.array(scores, pa.float64())], ["id", "held_out", "score"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "held_out", "text").mapInArrow(run, f"id {id_type}, held_out boolean, score double")


def kept_rows(docs: DataFrame, model: FactorizationMachine, text_col: str, keep: Callable[[float], bool]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text's score passes ``keep``."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = model.term_buckets()
        for b in batches:
            yield b.filter(pa.array([keep(model.score(make.of(t))) for t in b.column(at).cast(pa.binary()).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
