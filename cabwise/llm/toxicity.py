"""Toxicity of texts by a factorization machine over hashed terms.

Terms are the words of a text and their first four, five and six bytes, so inflected
insults share evidence; pairs of terms, such as an insult next to the mention of a group,
carry weight of their own through the factors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm import factorization
from cabwise.llm.common import id_remainder, read_documents

#: Texts at or above this probability are toxic.
TOXIC_SCORE = 0.5


def word_terms(word: bytes) -> list[bytes]:
    """The word itself and its beginnings of four to six bytes."""
    return [word, *(b"%d:%s" % (n, word[:n]) for n in (4, 5, 6) if len(word) >= n)]


def text_terms(text: bytes, words: list[bytes]) -> list[bytes]:
    """Toxicity uses words only."""
    return []


def fit(docs: DataFrame, labels: DataFrame, settings: factorization.FitSettings = factorization.FitSettings()) -> factorization.FactorizationMachine:
    """A toxicity model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Rows whose crc32(doc_id) leaves remainder 0 modulo 5 are held out and never learned from.
    """
    known = labels.where(id_remainder(F.col("doc_id"), 5) != 0).select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("label"))
    return factorization.fit(docs.select(F.col("doc_id").alias("id"), "text"), known, word_terms, text_terms, settings)


def score(docs: DataFrame, model: factorization.FactorizationMachine) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (1: toxic).

    Null and empty texts get the score of a text without terms; extra columns are ignored.
    """
    rows = docs.select(F.col("doc_id").alias("id"), (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "text")
    return factorization.scored(rows, model).select(
        F.col("id").alias("doc_id"), "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, model: factorization.FactorizationMachine) -> DataFrame:
    """The rows of ``docs`` that the model does not find toxic, with all their columns."""
    return factorization.kept_rows(docs, model, "text", lambda p: p < TOXIC_SCORE)


def toxicity_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = read_documents(spark, source_dir)
    return score(docs, fit(docs, read_documents(spark, source_dir, "labels")))
