"""What the text operators share: word splitting, row hashing and staging of results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.workspace import fresh_dir

#: Lower-cases A-Z, keeps a-z, digits and every byte of non-ASCII characters, blanks the rest.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words (letters, digits, non-ASCII characters) of a UTF-8 text; none for null."""
    return text.translate(WORD_BYTES).split() if text else []


def read_documents(spark: SparkSession, source_dir: str, name: str = "documents") -> DataFrame:
    """A table of texts from the folder of Parquet tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def id_remainder(id_col: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``; a null id counts as the empty text (remainder 0)."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % divisor


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps then start from files that every executor can read again, so a lost
    executor never repeats the work behind them and row ids drawn before stay the same.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
