"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; all other pieces are packed best-fit in
parallel parts. Bins that are nearly full are done; the others go on as single items to a
next round over fewer parts, until one part holds all that is left or merging stops
paying. Only lengths travel, never the tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.common import read_documents, staged
from cabwise.llm.tokens import PieceEncoder

#: Tokens in a sequence.
SEQUENCE = 2048
#: A bin with at most this many free tokens takes part in no further round.
NEARLY_FULL = 8
#: Items that one task packs at once; the number of tasks follows from it.
ITEMS_PER_TASK = 100_000


def piece_bounds(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens: all are full but perhaps the first."""
    first = n % capacity or min(n, capacity)
    return [(0, first), *((s, capacity) for s in range(first, n, capacity))]


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: largest items first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some bin has room r
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        if left := room - size:
            by_room[left].append(b)
            rooms |= 1 << left
    return bins


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text): doc_id, piece, start, length and ids_crc32.

    A null text is empty; each document ends with ``end_id``, so none is without tokens.
    Strings that name special tokens get their ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = PieceEncoder.in_worker(tokenizer, special_tokens=True), int(end_id).to_bytes(4, "little")
        for b in batches:
            rows, at = [], []
            for i, text in enumerate(b["text"].to_pylist()):
                ids = encoder.encode(text) + end
                for k, (s, n) in enumerate(piece_bounds(len(ids) // 4, capacity)):
                    at.append(i)
                    rows.append((k, s, n, zlib.crc32(ids[4 * s : 4 * (s + n)])))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].take(pa.array(at, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack(items: DataFrame, capacity: int = SEQUENCE, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """``items`` (any columns with length, 1 to ``capacity``) with their sequence_id and offset.

    Every item stands in one sequence, without gaps from offset 0. ``items`` must give the
    same rows each time it is read, as a written table does.
    """
    columns = items.columns
    full = items.where(F.col("length") == capacity).select(*columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left = items.where(F.col("length") < capacity).select(F.col("length").alias("size"), F.array(F.struct(*columns)).alias("members"))
    done: list[DataFrame] = []
    n, level = left.count(), 0
    tasks = -(-n // items_per_task)
    while n:

        def run(batches: Iterator[pa.RecordBatch], level: int = level) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
            if table is None:
                return
            sizes = table["size"].to_pylist()
            members = table["members"].combine_chunks()
            members = members.chunk(0) if isinstance(members, pa.ChunkedArray) else members
            bins = best_fit(sizes, capacity)
            order = members.take(pa.array([i for b in bins for i in b], pa.int64()))
            ends = np.cumsum([0, *(sum(len(members[i]) for i in b) for b in bins)])
            base = (level << 56) + (TaskContext.get().partitionId() << 32)
            whole = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), order.flatten())
            yield pa.RecordBatch.from_arrays(
                [pa.array(base + np.arange(len(bins))), pa.array([sum(sizes[i] for i in b) for b in bins], pa.int64()), whole],
                ["sequence_id", "size", "members"],
            )

        kind = left.schema["members"].dataType.simpleString()
        bins = staged(left.repartition(tasks).mapInArrow(run, f"sequence_id long, size long, members {kind}"), "packed-bins")
        open_bins = bins.where(F.col("size") < capacity - NEARLY_FULL)
        still = open_bins.count()
        if tasks == 1 or still > 0.9 * n:  # one task has seen all that is left, or rounds no longer merge
            done.append(bins)
            break
        done.append(bins.where(F.col("size") >= capacity - NEARLY_FULL))
        left, n, level = open_bins.select("size", "members"), still, level + 1
        tasks = max(1, min(tasks // 2, -(-n // items_per_task)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = b["members"].value_lengths().to_numpy()
            members = b["members"].flatten()
            ends = np.cumsum(members.field("length").to_numpy())
            first = np.concatenate([[0], ends])[np.cumsum(counts) - counts]
            places = [pa.array(np.repeat(b["sequence_id"].to_numpy(), counts)), pa.array(ends - members.field("length").to_numpy() - np.repeat(first, counts))]
            yield pa.RecordBatch.from_arrays([*members.flatten(), *places], [*columns, "sequence_id", "offset"])

    for bins in done:
        full = full.unionByName(bins.select("sequence_id", "members").mapInArrow(place, full.schema))
    return full


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Tokenize, cut and pack ``docs`` (doc_id, text); one row per piece with its place."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(staged(pieces(docs, path, end_id), "token-pieces"))


def packed_sequences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, source_dir))
