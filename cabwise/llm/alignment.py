"""Which tokens of two tokenizers stand for the same bytes, and how common each such pair is.

Both tokenizers cut the same bytes, so walking along the ends of all tokens pairs them up.
The different pairs of the corpus get numbers from a minimal perfect hash; documents are
counted in dense vectors indexed by it, which Spark adds up in a tree. A second reading aligns
the documents again and looks the counts up; a stored key tells whether a number is right.
Tokens are encoded once and kept in a table in between.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.common import read_documents, staged
from cabwise.llm.tokens import PieceEncoder, byte_level_entries, chunks

#: Pairs in one table of counts (some 12 bytes each); with more, the tables are used one after the other.
TABLE_PAIRS = 1 << 22
#: Tokens aligned at once, unless one document has more.
TOKENS = 1 << 19
#: Counts in a slice of a vector, and vectors added up at once on the first level of the tree.
SLICE, BRANCHES = 1 << 16, 16
#: How ids are kept; both vocabularies must fit.
ID = np.uint16


class Tokenizers:
    """Both encoders of a worker with the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece

        self.a, self.b = PieceEncoder(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces)
        vocabulary = self.a.tokenizer.get_vocab(with_added_tokens=False)
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for entry, i in byte_level_entries(vocabulary).items():
            sizes[i] = len(entry)
        self.bytes_b = [self._piece_bytes(i) for i in range(self.b.vocab_size())]
        self.sizes = sizes, np.array([len(x) for x in self.bytes_b])

    def _piece_bytes(self, i: int) -> bytes:
        """What a piece stands for; nothing for control pieces."""
        name = self.b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else b"" if self.b.is_control(i) or self.b.is_unknown(i) else name.replace("▁", " ").encode()

    @classmethod
    def in_worker(cls, *paths: str) -> Tokenizers:
        import sentencepiece

        kept = sentencepiece.__dict__.setdefault("_aligned_tokenizers", {})
        if paths not in kept:
            kept[paths] = cls(*paths)
        return kept[paths]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a blank and the text under both; none if the text is empty or the pieces don't give it back."""
        pieces = self.b.encode(text) if text else []
        if not text or b"".join(map(self.bytes_b.__getitem__, pieces)) != b" " + text.encode():
            return np.zeros(0, ID), np.zeros(0, ID)
        return np.frombuffer(self.a.encode(" " + text), np.uint32).astype(ID), np.array(pieces, ID)


@dataclass
class Alignment:
    """Tokens of some documents under both tokenizers with all links between them.

    ``pairs`` are the linked ids as one number; links, groups and tokens of document k lie
    between places k and k + 1 of the bounds.
    """

    a: np.ndarray
    b: np.ndarray
    pairs: np.ndarray
    of_a: np.ndarray
    links: np.ndarray
    groups: np.ndarray
    ends_group: tuple[np.ndarray, np.ndarray]
    bounds: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, a: list[np.ndarray], b: list[np.ndarray], sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
        bounds = tuple(np.cumsum([0, *map(len, x)]) for x in (a, b))
        ids_a, ids_b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        ends_a, ends_b = np.cumsum(sizes_a[ids_a]), np.cumsum(sizes_b[ids_b])
        marks = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, np.uint8)
        marks[ends_a] = 1
        marks[ends_b] += 2
        ends = np.flatnonzero(marks)
        kinds = marks[ends]
        # between two ends there is one token of each; every overlap is one such stretch
        at_a, at_b = np.cumsum(kinds & 1) - (kinds & 1), np.cumsum(kinds >> 1) - (kinds >> 1)
        doc_ends = np.append(0, ends_a)[bounds[0]]
        links = np.searchsorted(ends, doc_ends, "right")
        groups = np.append(0, np.cumsum(kinds == 3))[links]
        of_a = ids_a[at_a]
        return cls(ids_a, ids_b, of_a * len(sizes_b) + ids_b[at_b], of_a, links, groups, (marks[ends_a] == 3, marks[ends_b] == 3), bounds)

    def group_texts(self, names: list[bytes], width: int) -> list[bytes]:
        """Each document's groups as `a1,a2|b1;a3|b2,b3`. ``names`` are those of ``id_names(width)``."""
        last_a, last_b = self.ends_group
        stops_a, stops_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        codes[np.arange(len(self.a)) + np.append(0, stops_b)[group_a]] = self.a + width * last_a
        codes[np.arange(len(self.b)) + stops_a[group_b]] = self.b + 2 * width * last_b
        places = self.bounds[0] + self.bounds[1]
        return [b"".join(map(names.__getitem__, codes[s:e].tolist()))[:-1] for s, e in zip(places, places[1:])]


def id_names(width: int) -> list[bytes]:
    """Every id below ``width`` with a comma, a bar and a semicolon after it."""
    return [b"%d%s" % (i, after) for after in (b",", b"|", b";") for i in range(width)]


class PerfectHash:
    """Numbers different keys without gaps: each level keeps the keys that have a place to themselves."""

    def __init__(self, keys: np.ndarray):
        self.size, self.levels, start = len(keys), [], 0
        left = keys.astype(np.uint64)
        while len(left):
            words = len(left) // 32 + 1  # two places for each key
            place = self._places(left, len(self.levels), words)
            taken = np.bincount(place, minlength=64 * words) == 1
            bits = np.packbits(taken, bitorder="little").view(np.uint64)
            before = start + np.cumsum(np.append(0, np.bitwise_count(bits)[:-1].astype(np.int64)))
            self.levels.append((bits, before))
            start += int(taken.sum())
            left = left[~taken[place]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        h = (keys + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((h >> np.uint64(32)) * np.uint64(64 * words) >> np.uint64(32)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. Strangers get any number or -1, so keep the keys to compare."""
        out, open_ = np.full(len(keys), -1), np.arange(len(keys))
        keys = keys.astype(np.uint64)
        for level, (bits, before) in enumerate(self.levels):
            place = self._places(keys, level, len(bits))
            word, bit = bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[hit]] = before[place[hit] >> 6] + below[hit]
            open_, keys = open_[~hit], keys[~hit]
            if not len(open_):
                break
        return out


@dataclass
class PairCounts:
    """Documents per pair for the pairs of a range of first ids."""

    number: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair; -1 for pairs of other tables."""
        if not len(self.keys):
            return np.full(len(pairs), -1)
        at = self.number(pairs)
        return np.where((at >= 0) & (self.keys[at] == pairs), self.counts[at], -1)


def _aligned(batches: Iterator[pa.RecordBatch], sizes: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    """Rows with tokens ``a`` and ``b`` in slices of a bounded number of tokens, aligned."""
    for batch in batches:
        tokens = np.cumsum(pa.compute.binary_length(batch["a"]).to_numpy() // ID().nbytes)
        start = 0
        while start < batch.num_rows:
            before = tokens[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(tokens, before + TOKENS, "right")))
            part = batch.slice(start, stop - start)
            yield part, Alignment.of(*([np.frombuffer(x, ID) for x in part[c].to_pylist()] for c in ("a", "b")), *sizes)
            start = stop


def _count(tokens: DataFrame, number: PerfectHash, keys: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many documents hold each of ``keys``, by dense vectors that are added up in a tree."""

    def slices(counts: np.ndarray) -> pa.RecordBatch:
        parts = [(i // SLICE, counts[i : i + SLICE]) for i in range(0, len(counts), SLICE)]
        parts = [(i, c.tobytes()) for i, c in parts if c.any()]
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()), pa.array([c for _, c in parts], pa.binary())], ["slice", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(keys), np.int64)
        for _, found in _aligned(batches, sizes):
            document = np.repeat(np.arange(len(found.links) - 1), np.diff(found.links))
            once = np.unique(document << 40 | found.pairs) & ((1 << 40) - 1)
            at = number(once)
            at = at[(at >= 0) & (keys[at] == once)]
            counts += np.bincount(at, minlength=len(keys))
        yield slices(counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for i, c in zip(b["slice"].to_pylist(), b["counts"].to_pylist()):
                sums[i] = sums.get(i, 0) + np.frombuffer(c, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], ["slice", "counts"])

    columns = "slice int, counts binary"
    branch = F.pmod(F.spark_partition_id(), F.lit(BRANCHES))
    branches = tokens.select("a", "b").mapInArrow(count, columns).repartition(branch, "slice").mapInArrow(add, columns)
    total = np.zeros(len(keys), np.int64)
    for r in branches.repartition("slice").mapInArrow(add, columns).collect():  # the size of one table
        total[r["slice"] * SLICE : (r["slice"] + 1) * SLICE] = np.frombuffer(r["counts"], np.int64)
    return total


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Links between the tokens of each text of ``docs`` (doc_id, text) under two tokenizers.

    ``byte_level`` is a byte-level vocabulary of the tokenizers library, applied to a blank and
    the text; ``pieces`` a sentencepiece model that adds the blank itself. Tokens are linked
    if they share bytes; a pair's count is the number of rows that hold it. Returns doc_id, n_a
    and n_b (tokens), n_groups and ``groups`` (the shortest stretches that both cut out, as
    `a1,a2|b1;...`), n_links, n_best (links to the most common partner of their first token,
    ties included) and count_sum (over links). Null and empty texts, and texts that the tokens
    of either don't give back, have no tokens. Other columns are ignored, repeated rows count each.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sizes = Tokenizers(byte_level, pieces).sizes
    width_b = len(sizes[1])
    if max(map(len, sizes)) > np.iinfo(ID).max + 1:
        raise ValueError("a vocabulary has too many entries for the kept ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers.in_worker(byte_level, pieces)
        for b in batches:
            start = 0
            for texts in chunks([t or "" for t in b["text"].to_pylist()]):
                ids = [both.encode(t) for t in texts]
                found = Alignment.of([a for a, _ in ids], [b for _, b in ids], *sizes)
                pairs = [np.unique(found.pairs)] + [None] * (len(texts) - 1)  # those of all rows stand in the first one
                columns = [pa.array([x[i].tobytes() for x in ids], pa.binary()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([b["doc_id"].slice(start, len(texts)), *columns, pa.array(pairs, pa.list_(pa.int64()))], ["doc_id", "a", "b", "pairs"])
                start += len(texts)

    tokens = staged(docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, a binary, b binary, pairs array<long>"), "aligned-tokens")
    pairs = staged(tokens.select(F.explode("pairs").alias("pair")).distinct().select("pair", F.expr(f"pair div {width_b}").alias("first")), "token-pairs")
    tables, first, held = [], 0, 0
    for r in pairs.groupBy("first").count().orderBy("first").collect():  # one row per entry of the vocabulary
        if held and held + r["count"] > TABLE_PAIRS:
            tables.append((first, r["first"]))
            first, held = r["first"], 0
        held += r["count"]
    tables.append((first, len(sizes[0])))

    def looked_up(rows: DataFrame, bounds: tuple[int, int], last: bool) -> DataFrame:
        keys = pairs.where(F.col("first").between(bounds[0], bounds[1] - 1)).select("pair").toArrow()["pair"].to_numpy()
        number = PerfectHash(keys)
        ordered = np.zeros_like(keys)
        ordered[number(keys)] = keys
        counts, best = _count(tokens, number, ordered, sizes), np.zeros(len(sizes[0]), np.int64)
        np.maximum.at(best, ordered // width_b, counts)
        table = PairCounts(number, ordered, counts, best)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            width = max(map(len, sizes))
            names = id_names(width) if last else []
            for part, found in _aligned(batches, sizes):
                n = table.of(found.pairs)
                hits = np.append(0, np.cumsum((n >= 0) & (n == table.best[found.of_a])))[found.links]
                sums = np.append(0, np.cumsum(np.maximum(n, 0)))[found.links]
                added = [pa.array(part[c].to_numpy() + np.diff(x)) for c, x in (("n_best", hits), ("count_sum", sums))]
                if not last:
                    yield pa.RecordBatch.from_arrays([part["doc_id"], part["a"], part["b"], *added], ["doc_id", "a", "b", "n_best", "count_sum"])
                    continue
                others = [pa.array(np.diff(x).astype(np.int64)) for x in (*found.bounds, found.groups, found.links)]
                texts = pa.array(found.group_texts(names, width), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], *others, *added, texts], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

        if last:
            return rows.mapInArrow(run, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
        return staged(rows.mapInArrow(run, f"doc_id {id_type}, a binary, b binary, n_best long, count_sum long"), "aligned-counts")

    zero = F.lit(0).cast("long")
    rows = tokens.select("doc_id", "a", "b", zero.alias("n_best"), zero.alias("count_sum"))
    for i, bounds in enumerate(tables, 1):
        rows = looked_up(rows, bounds, i == len(tables))
    return rows


def aligned_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token links of every document between a byte-level vocabulary and a piece model."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokens(read_documents(spark, source_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
