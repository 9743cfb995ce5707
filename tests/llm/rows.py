"""Texts made up for the tests: plain prose from a few word lists, with odd rows between."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "river stone lamp quiet market window paper copper field morning boat letter garden winter signal bread music tower silver road".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randint(0, 60)) * r.randint(0, 1) for _ in range(n))


#: (doc_id, text): null and empty texts, a null id, repeated rows, a very long text, unusual white space.
ODD = [
    (1, None), (2, ""), (3, "   \n "), (None, "no id here"), (4, "twice the same row"), (4, "twice the same row"), (4, "same id, other text"),
    (5, prose(5, 30_000)), (6, "tab\tand hard  blanks \n\n end"), (7, "café 漢字 \U0001f600 ΣΑΣ"), (8, "!!! ... ???"), (9, "one"), (10, "ends <|endoftext|> here"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents with further columns whose names the operators use themselves."""
    clashing = [(i, t, "x", b"y", 3, 0.5) for i, t in rows]
    return spark.createDataFrame(clashing, "doc_id long, text string, score string, text_key binary, id int, n_tokens double")
