"""Token files of a corpus: ids ranked by frequency, in byte-aligned variable length.

The corpus is tokenized once; the most frequent id becomes rank 0 and so on, so most
tokens take one byte. Each id's length (one to four bytes) stands in two bits of separate
control bytes, which decoding turns into lengths by table lookup. A folder of token files
holds ``blocks`` (documents in ascending id order) and ``ranks`` (the id of each rank),
both written and read by Spark, so any storage that Spark reaches will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.llm.common import read_documents, staged
from cabwise.llm.tokens import PieceEncoder
from cabwise.workspace import fresh_dir

#: Tokens in a block, unless a single document has more.
BLOCK_TOKENS = 1 << 20
#: Lengths in bytes of the four values that a control byte describes.
LENGTHS = (((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1).astype(np.uint8)


def pack_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, "<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    four = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    four[: len(values)] = extra
    control = (four.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def unpack_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``pack_values`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Tokenize ``docs`` (doc_id, text) and write their token files to the new ``folder``.

    Each document ends with ``end_id``; a null text is empty. Null ids come first, rows
    with equal ids in the order of their tokens. Strings that name special tokens get their
    ids. Other columns are ignored.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = PieceEncoder.in_worker(tokenizer, special_tokens=True), int(end_id).to_bytes(4, "little")
        for b in batches:
            ids = [np.frombuffer(encoder.encode(t) + end, "<u4") for t in b["text"].to_pylist()]
            small = [x.astype("<u2").tobytes() if x.max() < 1 << 16 else x.tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array([len(x) for x in ids], pa.int64()), pa.array(small, pa.binary())], ["doc_id", "n_tokens", "ids"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    tokens = staged(docs.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {id_type}, n_tokens long, ids binary"), "token-ids")

    def ids_of(n: int, ids: bytes) -> np.ndarray:
        return np.frombuffer(ids, "<u4" if len(ids) == 4 * n else "<u2")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for b in batches:
            got = [ids_of(n, x) for n, x in zip(b["n_tokens"].to_pylist(), b["ids"].to_pylist())]
            if got:
                new = np.bincount(np.concatenate(got), minlength=len(seen))
                new[: len(seen)] += seen
                seen = new
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"id": used, "n": seen[used]})

    # at most one row per entry of the vocabulary
    counts = tokens.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    by_rank = np.array([r.id for r in sorted(counts, key=lambda r: (-r.n, r.id))], np.int64)
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    spark = docs.sparkSession
    spark.createDataFrame(list(enumerate(by_rank.tolist())), "rank long, id long").coalesce(1).write.parquet(f"{folder}/ranks")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        doc_ids, parts, held = [], [], 0

        def block() -> pa.RecordBatch:
            control, data = pack_values(rank_of[np.concatenate(parts)])
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([doc_ids], pa.list_(id_arrow)),
                 pa.array([[len(p) for p in parts]], pa.list_(pa.int64())), pa.array([control], pa.binary()), pa.array([data], pa.binary())],
                ["part", "first_token", "doc_ids", "lengths", "control", "data"],
            )

        for b in batches:
            id_arrow = b["doc_id"].type
            for d, n, ids in zip(b["doc_id"].to_pylist(), b["n_tokens"].to_pylist(), b["ids"].to_pylist()):
                if held and held + n > BLOCK_TOKENS:
                    yield block()
                    first, doc_ids, parts, held = first + held, [], [], 0
                doc_ids.append(d)
                parts.append(ids_of(n, ids))
                held += n
        if parts:
            yield block()

    columns = f"part int, first_token long, doc_ids array<{id_type}>, lengths array<long>, control binary, data binary"
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(blocks, columns).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start (tokens of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit integers)."""
    ids = np.zeros(0, np.uint32)
    if rows := spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect():  # one row per entry of the vocabulary
        ids = np.array([r.id for r in rows], "<u4")
    blocks = spark.read.parquet(f"{folder}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                row = {c: b[c][i] for c in b.schema.names}
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                tokens = ids[unpack_values(row["control"].as_py(), row["data"].as_py(), int(ends[-1]))]
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), row["part"].as_py(), np.int32)), row["doc_ids"].values, pa.array(starts + row["first_token"].as_py()),
                     pa.array(lengths), pa.array([tokens[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary())],
                    ["part", "doc_id", "at", "n_tokens", "ids"],
                )

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    docs = blocks.mapInArrow(decode, f"part int, doc_id {id_type}, at long, n_tokens long, ids binary")
    # one row per written part: the tokens of all parts before it
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return docs.join(F.broadcast(parts.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids"
    )


def token_files_job(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read the files back and describe each document's ids."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(read_documents(spark, source_dir), folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
