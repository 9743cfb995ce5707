"""Versioned Parquet tables with atomic commits, for merges and incremental jobs.

A table is a folder of immutable data folders plus a commit log.  Each commit is a
one-row JSON file written by a Spark job; it lists, for every partition key, the data
folder that currently holds that partition, and the id of the batch it folded in.
Readers take the highest committed version, so a job stopped before its commit leaves
the previous version in force, and a rerun of a batch can be recognised and skipped.
A merge rewrites only the partitions its batch touches (copy-on-write per partition)
and points every other partition at its existing folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("parts", T.MapType(T.StringType(), T.StringType())),
    ]
)
PART_COLUMN = "snapshot_part"
NULL_PART = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Commit:
    version: int
    batch_id: int | None
    parts: dict[str, str]


class SnapshotTable:
    """A versioned table at ``root`` with rows of ``schema``, partitioned by ``partition``.

    ``partition`` is an expression over the rows (for example the trip month); with none,
    the table has a single partition.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition: Column | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition = partition if partition is not None else F.lit("all")
        self._head: Commit | None = None

    def part_key(self) -> Column:
        """The partition key of each row, as the folder name Spark writes for it."""
        return F.concat(
            F.lit(f"{PART_COLUMN}="), F.coalesce(self.partition.cast("string"), F.lit(NULL_PART))
        )

    def latest(self) -> Commit | None:
        """The last committed version, or None for a table never written.

        The log is read once per table object and then followed through this object's
        own commits (one writer per table, as for a streaming sink).
        """
        if self._head is not None:
            return self._head
        try:
            # Commit folders are named by zero-padded version: the listing alone finds
            # the newest, and only that one record is read.
            files = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits/*/*.json").inputFiles()
        except AnalysisException:
            return None
        if not files:
            return None
        newest = unquote(max(files, key=lambda path: path.rsplit("/", 2)[-2]))
        row = self.spark.read.schema(COMMIT_SCHEMA).json(newest).first()
        if row is None:
            return None
        self._head = Commit(row["version"], row["batch_id"], dict(row["parts"] or {}))
        return self._head

    def commit_at(self, version: int) -> Commit | None:
        """The commit of ``version``, or None if it was never committed."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits/{version:012d}-*/*.json")
            row = log.first()
        except AnalysisException:
            return None
        return Commit(row["version"], row["batch_id"], dict(row["parts"] or {})) if row else None

    def read(self, keys: list[str] | None = None, commit: Commit | None = None) -> DataFrame:
        """Rows of the current version, or only of the partitions ``keys``."""
        commit = commit if commit is not None else self.latest()
        parts = commit.parts if commit else {}
        paths = [p for k, p in sorted(parts.items()) if keys is None or k in keys]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def commit(
        self, changed: DataFrame, replaced: set[str], batch_id: int | None, base: Commit | None, aside: str | None = None
    ) -> Commit:
        """Write ``changed`` as the new content of partitions ``replaced`` and commit.

        Partitions in ``replaced`` with no rows in ``changed`` disappear; all other
        partitions of ``base`` are kept as they are. With ``aside``, all rows go to a
        partition of that name instead of those they belong to.
        """
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        part = F.coalesce(self.partition.cast("string"), F.lit(NULL_PART)) if aside is None else F.lit(aside)
        rows = changed.select(*[f.name for f in self.schema.fields], part.alias(PART_COLUMN))
        if aside is None:
            rows = rows.hint("rebalance", F.col(PART_COLUMN))
        rows.write.partitionBy(PART_COLUMN).mode("errorifexists").parquet(folder)
        # The partition folders that received rows, from the file listing alone: no data is read.
        written = {unquote(path.rsplit("/", 1)[0]) for path in self.spark.read.schema(self.schema).parquet(folder).inputFiles()}
        parts = {k: p for k, p in (base.parts.items() if base else []) if k not in replaced}
        parts.update({path.rsplit("/", 1)[1]: path for path in written})
        version = (base.version + 1) if base else 0
        record = self.spark.createDataFrame([(version, batch_id, parts)], COMMIT_SCHEMA)
        # A folder of its own for each attempt: what a stopped commit left behind holds no record and stands in no one's way.
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{version:012d}-{uuid.uuid4().hex}")
        self._head = Commit(version, batch_id, parts)
        return self._head
