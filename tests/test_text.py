"""Case- and accent-insensitive folding done JVM-side equals Unicode decomposition."""

from __future__ import annotations

from cabwise.functions.text import fold, python_fold


def test_fold_matches_decomposition(spark):
    # Made-up spellings for the test: case, accents, blanks and a decomposed accent.
    words = ["New", "n\u00e9w", "NEW", " repeated", "REPEATED", "S\u00e3o Jerino", "Ravensk\u00f6l", "ne\u0301w", "\u01d7ber", None]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(fold("w")).collect()]
    assert got == [python_fold(w) for w in words]
    assert got[0] == got[1] == got[2] == got[7] == "new"
    assert got[3] == " repeated"
