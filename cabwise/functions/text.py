"""Text folding: compare codes and names ignoring case and accents, JVM-side.

``fold`` lower-cases, replaces each precomposed letter by its canonical base letter and
drops combining marks, which equals lower-casing followed by canonical decomposition
with the marks removed.  The letter table is derived from Python's Unicode database by
a rule (every code point whose canonical decomposition is one base character followed
only by combining marks), so Spark's ``translate`` does the work without a Python UDF.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


@functools.cache
def _decomposition_table() -> tuple[str, str]:
    sources, bases = [], []
    for code in range(0x00C0, 0x10000):
        ch = chr(code)
        if 0xD800 <= code <= 0xDFFF:
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch or len(decomposed) < 2:
            continue
        base, marks = decomposed[0], decomposed[1:]
        if unicodedata.combining(base) or not all(unicodedata.combining(m) for m in marks):
            continue
        sources.append(ch)
        bases.append(base)
    return "".join(sources), "".join(bases)


def fold(text: Column | str) -> Column:
    """Lower-case ``text`` and strip accents (canonical decomposition, marks dropped)."""
    col = F.col(text) if isinstance(text, str) else text
    sources, bases = _decomposition_table()
    lowered = F.lower(col)
    return F.regexp_replace(F.translate(lowered, sources, bases), r"\p{M}+", "")



def normalised_code(code: Column | str) -> Column:
    """City codes as curated: blanks trimmed, upper-cased."""
    col = F.col(code) if isinstance(code, str) else code
    return F.upper(F.trim(col))


def normalised_type(value: Column | str) -> Column:
    """Passenger types as curated: blanks trimmed, lower-cased."""
    col = F.col(value) if isinstance(value, str) else value
    return F.lower(F.trim(col))


def python_fold(text: str | None) -> str | None:
    """The same folding in plain Python, for small driver-side checks and tests."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))
