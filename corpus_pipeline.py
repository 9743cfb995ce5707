"""Preparation of a training corpus: from raw documents to packed sequences.

Each stage takes the documents that the stage before kept, and its result is written
before the next one starts, so a lost executor or a stopped run never repeats more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabwise.llm import decontamination, near_duplicates, packing, quality, toxicity
from cabwise.llm.common import read_documents, staged


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.drop_poor(docs, quality.fit(docs, read_documents(spark, source_dir, "labels")))


def not_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_documents(spark, source_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with passages of benchmark items cut out; those made up of them are dropped."""
    return decontamination.remove_passages(docs, read_documents(spark, source_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All remaining documents packed into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; the packed sequences."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
