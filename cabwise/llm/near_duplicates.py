"""Similarity join of texts on word 5-grams with MinHash signatures in LSH bands.

Texts with the same words are collapsed first. Signatures of the distinct texts are cut
into trees, and texts whose hashes in a tree start with the same prefix meet. Its length is
fixed: the longest with which texts at the threshold meet in some tree with the target
recall. Within a shared prefix a few bits of the whole signature
decide who may be similar; what hangs together then gets its Jaccard similarity counted
exactly, shingle by shingle. No step returns more than a few rows for each text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from cabwise.llm.common import read_documents, staged, words_of
from cabwise.llm.components import components

#: Words in a shingle and the least Jaccard similarity of a link.
SHINGLE, THRESHOLD = 5, 0.8
#: Trees, hashes in each, and the share of links at the threshold that must meet in a tree.
TREES, DEPTH, RECALL = 16, 6, 0.998
#: Share of equal signature nibbles below which texts under one prefix are not compared further.
LEAST_ALIKE = 0.62
#: Texts compared with each other at once, in a prefix or in an exact count.
BLOCK = 2048
#: Up to this many texts (some 60 bytes each) are broadcast to find their documents; more are joined by shuffle.
BROADCAST_ROWS = 300_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def prefix_depth(trees: int = TREES, depth: int = DEPTH, threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix with which texts at ``threshold`` still share one in some tree often enough."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


class _WordHashes(dict):
    """64-bit hash of each word, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def shingles(words: list[bytes], hashes: dict[bytes, int], size: int = SHINGLE) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` words; a shorter text is one run, one without words has none."""
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    k = min(size, len(h))
    out = np.full(len(h) - k + 1 if k else 0, k, np.uint64)
    for i in range(k):
        out = (out ^ h[i : i + len(out)]) * _ODD
        out ^= out >> np.uint64(31)
    return out


def signature(found: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest hash of the shingles under each of the ``factors``."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for s in range(0, len(low), 4096):
        np.minimum(best, (factors[:, None] * low[s : s + 4096]).min(1), out=best)
    return best


def text_key(words: list[bytes]) -> bytes:
    """Names a text by its words: texts with the same words have the same key."""
    return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


def _links(alike: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first member of everyone's connected group."""
    root = np.arange(len(alike))
    left = np.ones(len(alike), bool)
    for start in range(len(alike)):
        if left[start]:
            group, new = np.zeros(len(alike), bool), np.zeros(len(alike), bool)
            new[start] = True
            while new.any():
                group |= new
                new = alike[new].any(0) & ~group
            root[group] = start
            left &= ~group
    return root


def _runs(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Rows that agree in ``by``, from sorted batches."""
    held = None
    for b in batches:
        t = pa.Table.from_batches([b])
        held = t if held is None else pa.concat_tables([held, t])
        cols = [held[c].combine_chunks().to_numpy(zero_copy_only=False) for c in by]
        new = np.zeros(len(held), bool)
        for c in cols:
            new[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(new)]
        for a, z in zip(cuts, cuts[1:]):
            yield held.slice(a, z - a)
        held = held.slice(cuts[-1])
    if held is not None and len(held):
        yield held


def similar_texts(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its group of near duplicates.

    Returns doc_id, text_key, group_key (the same for all texts of a group), class_id (smallest doc_id among all texts linked to it,
    directly or through others) and n_links (other rows at or above the threshold, exact
    copies included). Texts are compared by their words alone; null, empty and wordless
    texts are copies of each other. Repeated rows are returned as often as they occur.
    """
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 1 << 32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1)
    prefix = prefix_depth()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for b in batches:
            keys, signatures = [], []
            for text in b["text"].cast(pa.binary()).to_pylist():
                words = words_of(text)
                keys.append(text_key(words))
                signatures.append(signature(shingles(words, hashes), factors).tobytes())
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())], ["doc_id", "text_key", "signature"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = staged(docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {id_type}, text_key binary, signature binary"), "signatures")
    texts = staged(signed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.max("signature").alias("signature")), "distinct-texts")

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sig = np.frombuffer(b"".join(b["signature"].to_pylist()), np.uint32).reshape(-1, TREES * DEPTH)
            nibbles = ((sig >> 13) & 15).astype(np.uint8)
            packed = nibbles[:, ::2] << 4 | nibbles[:, 1::2]
            packed = pa.array([r.tobytes() for r in packed], pa.binary())
            for tree in range(TREES):
                place = np.full(b.num_rows, tree, np.uint64)
                for h in sig[:, tree * DEPTH : tree * DEPTH + prefix].T:
                    place = (place ^ h) * _ODD
                    place ^= place >> np.uint64(29)
                yield pa.RecordBatch.from_arrays([pa.array(place.view(np.int64)), b["text_key"], packed], ["place", "text_key", "alike"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["place"]):
            if len(run) < 2:
                continue
            keys = run["text_key"].combine_chunks()
            packed = np.frombuffer(b"".join(run["alike"].to_pylist()), np.uint8).reshape(len(run), -1)
            nibbles = np.concatenate([packed >> 4, packed & 15], 1)
            least = LEAST_ALIKE * nibbles.shape[1]
            root = _links(np.array([(nibbles == n).sum(1) >= least for n in nibbles]))
            other = np.flatnonzero(root != np.arange(len(root)))
            if len(other):
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(root[other])), keys.take(pa.array(other))], ["a", "b"])

    planted = texts.select("text_key", "signature").mapInArrow(plant, "place long, text_key binary, alike binary")
    # texts under a crowded prefix are linked to the prefix itself, so no task gets them all; the exact count below tells them apart
    crowded = staged(planted.groupBy("place").count().where(F.col("count") > BLOCK).select("place"), "crowded-prefixes")
    in_crowd = planted.join(crowded, "place").select(F.encode(F.col("place").cast("string"), "UTF-8").alias("a"), F.col("text_key").alias("b"))
    met = planted.join(crowded, "place", "left_anti").repartition("place").sortWithinPartitions("place").mapInArrow(meet, "a binary, b binary")
    groups = components(staged(met.distinct().union(in_crowd), "candidate-links")).withColumnRenamed("node", "text_key")

    # a large group is dealt into blocks, and each pair of blocks is counted on its own
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    wanted = staged(groups.join(sizes, "component").join(texts.select("text_key", "first_id", "copies"), "text_key"), "candidate-texts")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    found = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id"))).drop("doc_id", "first_id")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for b in batches:
            at, sets, pairs = [], [], []
            for i, (text, key, blocks) in enumerate(zip(b["text"].cast(pa.binary()).to_pylist(), b["text_key"].to_pylist(), b["blocks"].to_pylist())):
                words = words_of(text)
                if text_key(words) != key:  # another text under the same doc_id
                    continue
                own = int.from_bytes(key[:4], "little") % blocks
                data = np.unique(shingles(words, hashes)).tobytes()
                for other in range(blocks):
                    at.append(i)
                    sets.append(data)
                    pairs.append((min(own, other) * blocks + max(own, other), own if own != other else -1))
            pair, own = (pa.array(c, pa.int64()) for c in (zip(*pairs) if pairs else ((), ())))
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b["component"].take(at), pair, own, b["text_key"].take(at), b["copies"].take(at), pa.array(sets, pa.binary())],
                ["component", "pair", "block", "text_key", "copies", "shingles"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["component", "pair"]):
            keys = run["text_key"].to_pylist()
            first = {k: i for i, k in reversed(list(enumerate(keys)))}  # repeated rows of one doc_id bring a text twice
            run = run.take(pa.array(sorted(first.values())))
            block, copies = run["block"].to_numpy(), run["copies"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in run["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            _, shared = np.unique(np.concatenate(sets), return_inverse=True)
            order = np.argsort(shared, kind="stable")
            ends = np.cumsum(np.bincount(shared))
            by_shingle = np.split(owner[order], ends[:-1])
            linked = np.zeros((len(sets), len(sets)), bool)
            for i, stop in enumerate(np.cumsum(sizes)):
                common = np.bincount(np.concatenate([by_shingle[s] for s in shared[stop - sizes[i] : stop]]), minlength=len(sets))
                linked[i] = common >= THRESHOLD * (sizes[i] + sizes - common) - 1e-9
            np.fill_diagonal(linked, False)
            if block[0] >= 0:  # links within one block are counted where it meets itself, marked by -1
                linked &= block[:, None] != block
            keys = run["text_key"].combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [keys, keys.take(pa.array(_links(linked))), pa.array(linked @ copies.astype(np.int64))], ["a", "b", "links"]
            )

    grouped = found.mapInArrow(shingle, "component binary, pair long, block long, text_key binary, copies long, shingles binary")
    counted = staged(grouped.repartition("component", "pair").sortWithinPartitions("component", "pair").mapInArrow(count, "a binary, b binary, links long"), "links")
    classes = components(counted.select("a", "b")).select(F.col("node").alias("text_key"), "component")
    links = counted.groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("links"))

    known = texts.select("text_key", "first_id", "copies").join(links, "text_key", "left").join(classes, "text_key", "left").where("copies > 1 or links > 0")
    known = known.withColumn("component", F.coalesce("component", "text_key"))
    class_ids = known.groupBy("component").agg(F.min("first_id").alias("class_id"))
    known = known.join(class_ids, "component").select("text_key", F.col("component").alias("group_key"), "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "text_key").join(staged(known, "classes"), "text_key", "left").select(
        "doc_id", "text_key", F.coalesce("group_key", "text_key").alias("group_key"), F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with one row of each group of near duplicates.

    The row with the smallest doc_id stays; of repeated rows, one does. Rows without near
    duplicates stay untouched.
    """
    linked = similar_texts(docs).where("n_links > 0").groupBy("group_key", "doc_id", "text_key").agg(F.count("*").alias("rows"))
    first = linked.groupBy("group_key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"))
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    marks = staged(
        linked.join(first, "group_key").select(F.col("doc_id").alias("_marked_id"), F.col("text_key").alias("_marked_key"), stays.alias("_stays"), "rows")
        .where("not _stays or rows > 1").drop("rows"), "near-duplicate-marks",
    )
    if marks.count() <= BROADCAST_ROWS:
        marks = F.broadcast(marks)
    at = docs.columns.index("text")

    def add_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = [text_key(words_of(t)) for t in b.column(at).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(keys, pa.binary())], [*b.schema.names, "_text_key"])

    keyed = docs.mapInArrow(add_key, StructType([*docs.schema.fields, StructField("_text_key", BinaryType())]))
    marked = keyed.join(marks, keyed["doc_id"].eqNullSafe(F.col("_marked_id")) & (F.col("_text_key") == F.col("_marked_key")), "left")
    once = marked.where("_stays").dropDuplicates(["_marked_id", "_marked_key"])
    return marked.where("_stays is null").unionByName(once).select(*docs.columns)


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return similar_texts(read_documents(spark, source_dir)).drop("text_key", "group_key")
