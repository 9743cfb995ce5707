"""Scores of texts under language models learned from the corpus itself.

Two scores come out of one reading: a smoothed word-frequency score, exact over all words
however rare, and the log probability under a byte-level model that predicts by partial
matching, learned from every sequence of bytes. Frequent words and byte sequences (grams)
are looked up in place; only rare ones are joined to the counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.byte_model import ORDER, ByteModel, CommonGrams, gram_codes
from cabwise.llm.common import id_remainder, read_documents, staged

#: At most so many of the most frequent grams are looked up by every task; all others are joined.
COMMON_GRAMS = 1 << 21
#: Different grams that one task turns into a part of the byte model, on average, and most that may share two bytes there.
PART_GRAMS = 1 << 18
#: Most frequent words, looked up by every task; all others are joined.
COMMON_WORDS = 1 << 18
#: Added to each word's count.
SMOOTHING = 0.1
#: Bytes handled at once.
CHUNK = 4_000_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens_of(text: bytes) -> list[bytes]:
    """ASCII letters lower-cased, split at ASCII white space."""
    return text.translate(_LOWER).split()


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for t in texts:
        if held and size + len(t) > CHUNK:
            yield held
            held, size = [], 0
        held.append(t)
        size += len(t)
    if held:
        yield held


def count_words_and_grams(docs: DataFrame) -> DataFrame:
    """Counts over all texts: rows of (word, n), the end of a text being the empty word, and of (gram, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows(w: list, g: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(w, pa.binary()), pa.array(g, pa.int64(), mask=g < 0), pa.array(n, pa.int64())], ["word", "gram", "n"])

        def word_rows() -> pa.RecordBatch:
            return rows(list(words), np.full(len(words), -1), np.fromiter(words.values(), np.int64, len(words)))

        for b in batches:
            for texts in _chunks([t or b"" for t in b["text"].cast(pa.binary()).to_pylist()]):
                for t in texts:
                    words.update(tokens_of(t))
                words[b""] += len(texts)
                codes, starts, ends = gram_codes(texts)
                keep = np.ones(len(codes), bool)
                for k in range(ORDER):
                    keep[starts - 1 - k] = False
                new, n = np.unique(codes[keep], return_counts=True)
                grams, at = np.unique(np.concatenate([grams, new]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n])).astype(np.int64)
                if len(words) > 500_000:
                    yield word_rows()
                    words.clear()
        if len(grams):
            yield rows([None] * len(grams), grams, counts)
        yield word_rows()

    return docs.select("text").mapInArrow(run, "word binary, gram long, n long").groupBy("word", "gram").agg(F.sum("n").alias("n"))


def _summed(grams: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the last ``length`` bytes of grams."""
    short, at = np.unique(grams & ((1 << (8 * length)) - 1), return_inverse=True)
    return short, np.bincount(at, n, len(short)).astype(np.int64)


def gram_scores(wanted: DataFrame, grams: DataFrame, parts: int) -> DataFrame:
    """Log10 probability (gram, log) of the last byte of each ``wanted`` gram after the others.

    The byte model is learned from all ``grams`` (gram, n) and never stands in one place:
    what it takes to score a gram, but for counts of single bytes and pairs, comes from
    grams with the same two bytes before the last. Where very many grams share these two,
    three bytes are used, and counts of three bytes are handed over too. ``wanted`` (gram)
    has no gram twice.
    """
    # the byte sequences of length three that occur in UTF-8 text: 2^24 at the very most
    triples = grams.groupBy(F.col("gram").bitwiseAND(F.lit(0xFFFFFF)).alias("gram")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow().sort_by("gram")
    codes, n, kinds = (triples[c].to_numpy() for c in ("gram", "n", "kinds"))
    pairs = _summed(codes, n, 2)
    middles, at = np.unique(codes >> 8, return_inverse=True)
    crowded = middles[np.bincount(at, kinds, len(middles)) > PART_GRAMS]
    shared = np.isin(codes >> 8, crowded)
    shared = codes[shared], n[shared]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b["gram"].to_numpy(), b["n"].to_numpy()) for b in batches]
        if not held:
            return
        codes, n = (np.concatenate(x) for x in zip(*held))
        asked = codes[n == 0]
        if len(asked):
            own = codes[n > 0], n[n > 0]
            short, times = _summed(*own, 3)
            alone = ~np.isin(short >> 8, crowded)
            short, times = np.append(short[alone], shared[0]), np.append(times[alone], shared[1])
            order = np.argsort(short)
            model = ByteModel([_summed(*pairs, 1), pairs, (short[order], times[order]), *(_summed(*own, k + 1) for k in range(3, ORDER + 1))])
            yield pa.RecordBatch.from_arrays([pa.array(asked), pa.array(model.score_codes(asked))], ["gram", "log"])

    rows = grams.select("gram", "n").union(wanted.select("gram", F.lit(0).cast("long").alias("n")))
    middle = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))
    longer = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFFFF))
    return rows.repartition(parts, middle, F.when(middle.isin(crowded.tolist()), longer)).mapInArrow(run, "gram long, log double")


def _least_common(grams: DataFrame) -> tuple[int, int]:
    """The count from which on a gram is common, and how many different grams there are."""
    size = F.floor(F.log2("n") * 8)
    sizes = grams.groupBy(size.alias("size")).agg(F.min("n").alias("least"), F.count("*").alias("kinds")).collect()
    least, kinds = 1 << 62, 0
    for r in sorted(sizes, key=lambda r: -r["size"]):
        kinds += r["kinds"]
        if kinds <= COMMON_GRAMS:
            least = r["least"]
    return least, kinds


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of each row of ``docs`` (doc_id, text), learned from those that aren't held out.

    Held out are rows whose crc32(doc_id) leaves remainder 0 modulo 10. Returns doc_id,
    held_out, n_tokens, n_known (tokens that training texts have), train_tokens, base_score
    (smoothed word frequencies) and score (byte model), both log10 probabilities of the
    whole text with its end. A null text counts as empty; other columns are ignored.
    """
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    counts = staged(count_words_and_grams(docs.where(~held_out)), "corpus-counts")
    grams = counts.where("gram is not null").select("gram", "n")
    least, kinds = _least_common(grams)
    parts = max(32, kinds // PART_GRAMS)
    common_grams = gram_scores(grams.where(F.col("n") >= least), grams, parts).toArrow().sort_by("gram")
    common_codes, common_logs = common_grams["gram"].to_numpy(), common_grams["log"].to_numpy()
    words = counts.where("gram is null").select("word", "n")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).first()
    weight = size["n"] + SMOOTHING * (size.kinds + 1)
    common = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    logs = np.log10((common["n"].to_numpy() + SMOOTHING) / weight)
    common_words = common["word"].combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = dict(zip(common_words.to_pylist(), logs.tolist()))
        end = known.pop(b"", None)
        lookup = CommonGrams(common_codes, common_logs)
        for b in batches:
            texts = [t or b"" for t in b["text"].cast(pa.binary()).to_pylist()]
            scores, grams_left, grams_times, bounds = [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
            for chunk in _chunks(texts):
                own, text, left, n = lookup.score(chunk)
                scores.append(own)
                grams_left.append(left)
                grams_times.append(n)
                bounds.append(bounds[-1][-1] + np.searchsorted(text, np.arange(len(chunk)), "right"))
            bounds = pa.array(np.concatenate(bounds), pa.int32())
            sizes, sums, hits, rare, times = [], [], [], [], []
            for t in texts:
                tokens = tokens_of(t)
                got = list(map(known.get, tokens))
                others = Counter(w for w, p in zip(tokens, got) if p is None)
                if end is None:
                    others[b""] += 1
                hit = [p for p in got if p is not None] + [end] * (end is not None)
                sizes.append(len(tokens) + 1)
                sums.append(sum(hit))
                hits.append(len(hit))
                rare.append(list(others))
                times.append(list(others.values()))
            yield pa.RecordBatch.from_arrays(
                [b["row"], b["doc_id"], b["held_out"], pa.array(sizes, pa.int64()), pa.array(hits, pa.int64()), pa.array(sums, pa.float64()), pa.array(np.concatenate(scores)),
                 pa.array(rare, pa.list_(pa.binary())), pa.array(times, pa.list_(pa.int32())),
                 *(pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x), pa.int64())) for x in (grams_left, grams_times))],
                ["row", "doc_id", "held_out", "n_tokens", "hits", "hit_sum", "gram_sum", "rare", "times", "rare_grams", "gram_times"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"row long, doc_id {id_type}, held_out boolean, n_tokens long, hits long, hit_sum double, gram_sum double, rare array<binary>, times array<int>, rare_grams array<long>, gram_times array<long>"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out.alias("held_out"), "text")
    scored = staged(numbered.mapInArrow(run, columns), "text-scores")

    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    n = F.coalesce("n", F.lit(0))
    rest = rare.join(words, "word", "left").groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_hits"), F.sum(F.col("times") * F.log10((n + SMOOTHING) / weight)).alias("rare_sum")
    )
    left = scored.select("row", F.explode(F.arrays_zip("rare_grams", "gram_times")).alias("x")).select("row", F.col("x.rare_grams").alias("gram"), F.col("x.gram_times").alias("times"))
    logs = gram_scores(left.select("gram").distinct(), grams, parts)
    grams_rest = left.join(logs, "gram").groupBy("row").agg(F.sum(F.col("times") * F.col("log")).alias("rare_gram_sum"))
    return scored.drop("rare", "times", "rare_grams", "gram_times").join(rest, "row", "left").join(grams_rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("hits") + F.coalesce("rare_hits", F.lit(0))).alias("n_known"), F.lit(size["n"]).cast("long").alias("train_tokens"),
        (F.col("hit_sum") + F.coalesce("rare_sum", F.lit(0.0))).alias("base_score"),
        (F.col("gram_sum") + F.coalesce("rare_gram_sum", F.lit(0.0))).alias("score"),
    )


def text_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_texts(read_documents(spark, source_dir))
