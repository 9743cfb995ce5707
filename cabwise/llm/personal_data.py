"""Personal data in texts: e-mail and network addresses, card and phone numbers, and words that give them away.

Patterns find the protected entities themselves. A word nearby can reveal one even after it
is gone, as a name does that always stands beside the same address. How strongly follows from
the corpus: the information that a word gives about an entity (their pointwise mutual
information) as a share of all there is to know about it. Words above the threshold are found too.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.common import read_documents, staged
from cabwise.llm.hash_filter import hash_filter, passes_one

#: Kinds of personal data, in the order of a text's spans; the last are words that reveal others.
KINDS = ("email", "ip", "card", "phone", "term")
#: Words on either side of an entity that may reveal it, looked for within so many characters.
NEARBY, REACH = 10, 200
#: Share of an entity's information that a word must give away to be found.
DISCLOSED = 0.9
#: Different surroundings in which both must have met; copies of one text are one.
LEAST_CONTEXTS = 3

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
# a match can only start where digits do, so long runs of them are read once
NETWORK = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
_NOT_DIGITS = re.compile(r"[^0-9]+")

SPANS = "array<struct<kind:string,start:int,end:int>>"
_NEAR = "array<struct<entity:long,term:string,start:int,end:int,context:long,first:int>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: the characters before each @ that may belong to it, and a domain."""
    done = 0
    at = text.find("@")
    while at >= 0:
        if (domain := DOMAIN.match(text, at)) and (name := LOCAL_PART.match(text[done:at][::-1])):
            yield at - name.end(), domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def patterned_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all addresses and numbers, by kind and place."""
    found = [("email", s, e) for s, e in emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in NETWORK.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if len(digits) < 20 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return found


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def nearby_words(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """The words around each entity, and the entity itself as the empty word.

    ``first`` is 1 once for each entity and word of a text; ``context`` names the surroundings.
    """
    taken = sorted((s, e) for _, s, e in spans)
    starts, furthest, end = [s for s, _ in taken], [], 0
    for _, e in taken:
        end = max(end, e)
        furthest.append(end)
    rows, seen = [], set()

    def free(m: re.Match) -> bool:
        before = bisect_right(starts, m.end() - 1) - 1
        return before < 0 or furthest[before] <= m.start()

    for kind, start, end in spans:
        value = text[start:end].lower() if kind in ("email", "ip") else _NOT_DIGITS.sub("", text[start:end])
        entity = _hash(f"{kind} {value}")
        low, high = max(start - REACH, 0), min(end + REACH, len(text))
        before = [m for m in WORD.finditer(text, low, start) if m.start() > low or not text[low - 1 : low].isalpha()]
        after = [m for m in WORD.finditer(text, end, high) if m.end() < high or not text[high : high + 1].isalpha()]
        around = [m for m in before[-NEARBY:] + after[:NEARBY] if free(m)]
        words = [m[0].lower() for m in around]
        context = _hash(" ".join(words))
        for word, s, e in [("", start, end), *((w, *m.span()) for w, m in zip(words, around))]:
            rows.append({"entity": entity, "term": word, "start": s, "end": e, "context": context, "first": int((entity, word) not in seen)})
            seen.add((entity, word))
    return rows


class _Wanted(dict):
    """Whether a word may be among the wanted ones, remembered for each word."""

    def __init__(self, wanted: np.ndarray):
        super().__init__()
        self.wanted = wanted.tobytes()

    def __missing__(self, word: str) -> bool:
        self[word] = found = passes_one(self.wanted, crc32(word.encode()) << 32)
        return found


def _texts_with(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How many texts hold each of the ``terms`` (and perhaps some others); the empty term counts all texts."""

    def add_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.array([crc32(t.encode()) << 32 for t in b["term"].to_pylist()], np.uint64).view(np.int64))], ["hash"])

    wanted = hash_filter(terms.mapInArrow(add_hash, "hash long"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        known, some = _Wanted(wanted), bool(wanted.any())

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])

        for b in batches:
            for text in b["text"].to_pylist():
                counts[""] += 1
                if text and some:
                    counts.update(filter(known.__getitem__, {w.lower() for w in set(WORD.findall(text))}))
            if len(known) > 300_000:
                known.clear()
            if len(counts) > 300_000:
                yield rows()
                counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def revealing_terms(docs: DataFrame, near: DataFrame) -> DataFrame:
    """Words (entity, term) that give away at least DISCLOSED of what there is to know about an entity.

    ``near`` has rows as from ``nearby_words``, and ``docs`` the texts in which words are
    counted. With N texts, of which e hold the entity, t the word and b both, the entity's
    information is log2(N / e), and the word gives log2(b N / (e t)) of it.
    """
    contexts = near.groupBy("entity", "term", "context").agg(F.sum("first").alias("n"))
    together = staged(contexts.groupBy("entity", "term").agg(F.sum("n").alias("both"), F.count("*").alias("contexts")), "words-near-entities")
    pairs = together.where((F.col("term") != "") & (F.col("contexts") >= LEAST_CONTEXTS)).select("entity", "term", "both")
    counts = staged(_texts_with(docs, pairs.select("term").distinct()), "texts-with-words")
    size = counts.where("term = ''").agg(F.coalesce(F.max("n"), F.lit(1))).first()[0]
    entities = together.where("term = ''").select("entity", F.col("both").alias("texts"))
    known = pairs.join(entities, "entity").join(counts, "term")
    information = F.log2(F.lit(float(size)) / F.col("texts"))
    given = F.log2(F.col("both") * float(size) / (F.col("texts") * F.col("n")))
    return known.where((information > 0) & (given >= DISCLOSED * information - 1e-9)).select("entity", "term")


def find_personal_data(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with the ``spans`` (kind, start, end) of its personal data.

    Places count code points, the end excluded; spans stand by kind in the order of KINDS,
    then by start. Null and empty texts have none. Repeated rows count each; other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    kept = ["row", "doc_id", *(["text"] if keep_text else [])]
    span_kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    near_kind = pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("context", pa.int64()), ("first", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spans, near = [], []
            for text in b["text"].to_pylist():
                found = patterned_spans(text) if text else []
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
                near.append(nearby_words(text, found) if found else [])
            yield pa.RecordBatch.from_arrays([*(b[c] for c in kept), pa.array(spans, span_kind), pa.array(near, near_kind)], [*kept, "spans", "near"])

    columns = f"row long, doc_id {id_type}, {'text string, ' if keep_text else ''}spans {SPANS}, near {_NEAR}"
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = staged(numbered.mapInArrow(scan, columns), "personal-data")
    near = found.select("row", F.explode("near").alias("x")).select("row", "x.*")
    revealing = staged(revealing_terms(docs, near), "revealing-words")
    place = F.struct(F.lit(KINDS[-1]).alias("kind"), "start", "end")
    terms = near.join(revealing, ["entity", "term"], "left_semi").groupBy("row").agg(F.sort_array(F.collect_set(place)).alias("terms"))
    all_spans = F.concat("spans", F.coalesce("terms", F.array().cast(SPANS))).alias("spans")
    return found.drop("near").join(terms, "row", "left").select(*kept[1:], all_spans)


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with personal data replaced in the texts; null texts stay null.

    Addresses and numbers become the name of their kind. Of the words that reveal them,
    capitalised ones are generalised to `<name>`, the others removed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = []
            for text, spans in zip(b["text"].to_pylist(), b["spans"].to_pylist()):
                parts, done = [], 0
                for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
                    if s["end"] <= done:
                        continue
                    start = max(s["start"], done)
                    word = "" if s["kind"] == "term" and text[start].islower() else "<name>" if s["kind"] == "term" else f"<{s['kind']}>"
                    parts += [text[done:start], word if start == s["start"] else ""]
                    done = s["end"]
                texts.append("".join([*parts, text[done:]]) if spans else text)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return find_personal_data(docs, keep_text=True).mapInArrow(run, f"doc_id {id_type}, text string")


def personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = find_personal_data(read_documents(spark, source_dir))

    def listed(spans: str):
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("filter(spans, s -> s.kind <> 'term')"), 256).alias("base_sha256"), listed("spans").alias("spans"))
