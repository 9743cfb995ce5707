"""Removal of benchmark passages from texts.

The words of benchmark items form suffix automata. Reading a text's words through one
gives, at each word, the longest passage of any item that ends there; passages of ten
words (or a whole shorter item) are hits. Hit words can be reported or cut out. Each
automaton holds a bounded part of the items and reads only texts that may have hits in it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cabwise.llm.common import WORD_BYTES, read_documents, staged, words_of
from cabwise.llm.hash_filter import hash_filter, passes

#: Consecutive words of an item that count as a hit.
WINDOW = 10
#: Characters of items in one automaton, about; more items make more automata, each in tasks of its own.
AUTOMATON_CHARS = 1_000_000
#: Texts that one task reads through an automaton, about.
SLICE = 2_000
#: Bytes of text handled at once.
CHUNK = 4_000_000
#: Texts with a larger share of hit words are removed whole.
COVERAGE = 0.5

#: Arrow type of passages: number of the first word and of the one after the last.
SPANS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())]))

_WORD = re.compile(rb"[^ ]+")


class ItemAutomaton:
    """Generalised suffix automaton over the words of items; state 0 is the root."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, [self.words.setdefault(w, len(self.words)) for w in words]) for name, words in items if words]
        for _, words in coded:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self.shortest = min((min(len(w), window) for _, w in coded), default=0)
        self.items_at: dict[int, set[str]] = {}
        self.short_at: dict[int, list[tuple[int, str]]] = {}
        for name, words in coded:
            for state, matched, _ in self._walk(words):
                if matched >= window:
                    self.items_at.setdefault(self._of_length(state, window), set()).add(name)
            if len(words) < window:
                self.short_at.setdefault(self._of_length(state, len(words)), []).append((len(words), name))
        # for each state, the nearest one up its links (itself included) that ends a short item
        self.short_up = [0] * len(self.link)
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.short_up[s] = s if s in self.short_at else self.short_up[self.link[s]]

    def _new(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, q: int, w: int) -> int:
        """A copy of state q for the shorter passages that reach it from p by word w."""
        copy = self._new(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, w: int) -> int:
        if (q := self.next[last].get(w)) is not None:  # an earlier item has this passage
            return q if self.length[q] == self.length[last] + 1 else self._split(last, q, w)
        new, p = self._new(self.length[last] + 1, {}, 0), last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][w]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, q, w)
        return new

    def _of_length(self, state: int, n: int) -> int:
        """The state of the last ``n`` words matched."""
        while self.length[self.link[state]] >= n:
            state = self.link[state]
        return state

    def _walk(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(state, words matched, position) at each word."""
        state = matched = 0
        for i, w in enumerate(words):
            while state and w not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if w in self.next[state]:
                state, matched = self.next[state][w], matched + 1
            yield state, matched, i

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit passages as merged (first, after last) word numbers, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        codes = list(map(self.words.get, words))
        at = 0
        for known, run in groupby(codes, lambda c: c is not None):
            run = list(run)
            if known and len(run) >= self.shortest:  # a word of no item ends every match
                for state, matched, i in self._walk(run):
                    if matched >= self.window:
                        items |= self.items_at[self._of_length(state, self.window)]
                        spans.append((at + i + 1 - self.window, at + i + 1))
                    s = self.short_up[state]
                    while s:
                        for n, name in self.short_at[s]:
                            if n <= matched:
                                items.add(name)
                                spans.append((at + i + 1 - n, at + i + 1))
                        s = self.short_up[self.link[s]]
            at += len(run)
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in ascending order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _run_hashes(words: list[bytes], longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of all runs of one word, of two, and so on up to ``longest``."""
    h = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)
    runs = np.zeros(len(h), np.uint64)
    for k in range(min(longest, len(h))):
        runs = (runs[: len(h) - k] ^ h[k:]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
        yield k + 1, runs


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """Hash and size of every window of the items, with the part that an item belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part, text in zip(b["part"].to_pylist(), b["text"].cast(pa.binary()).to_pylist()):
                *_, (size, hashes) = [(0, np.zeros(0, np.uint64)), *_run_hashes(words_of(text), window)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(hashes), pa.int64()), pa.array([size] * len(hashes), pa.int32()), pa.array(hashes.view(np.int64))], ["part", "size", "hash"]
                )

    return items.mapInArrow(run, "part long, size int, hash long").distinct()


def _suspects(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """All rows of ``docs`` as (row, doc, n_words, hashes): a number, the columns, and hashes of runs that may be windows."""
    sizes = {r["size"] for r in windows.select("size").distinct().collect()}  # no more than a window has words
    known, longest = hash_filter(windows), max(sizes, default=0)

    def look(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words in each text, and (text, hash) of what may be windows."""
        words = list(map(words_of, texts))
        counts = np.array(list(map(len, words)), np.int64)
        ends, found = np.cumsum(counts), [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for size, hashes in _run_hashes(list(chain.from_iterable(words)), longest):
            if size in sizes:
                at = np.flatnonzero(passes(known, hashes))
                text = np.searchsorted(ends, at, "right")
                inside = at + size <= ends[text]
                found.append((text[inside], hashes[at[inside]]))
        return counts, *(np.concatenate(x) for x in zip(*found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pc.struct_field(b["doc"], "text").cast(pa.binary()).to_pylist()
            counts, owners, hashes, start, size = [np.zeros(0, np.int64)], [], [], 0, 0
            for i, text in enumerate(texts):
                size += len(text or b"")
                if size > CHUNK or i == len(texts) - 1:
                    n, owner, h = look(texts[start : i + 1])
                    counts.append(n)
                    owners.append(owner + start)
                    hashes.append(h)
                    start, size = i + 1, 0
            owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
            order = np.argsort(owner, kind="stable")
            bounds = pa.array(np.searchsorted(owner[order], np.arange(len(texts) + 1)), pa.int32())
            values = pa.array((np.concatenate(hashes) if hashes else np.zeros(0, np.uint64))[order].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [b["row"], b["doc"], pa.array(np.concatenate(counts)), pa.ListArray.from_arrays(bounds, values)], ["row", "doc", "n_words", "hashes"]
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
    more = [StructField("n_words", LongType()), StructField("hashes", ArrayType(LongType()))]
    return rows.mapInArrow(run, StructType([*rows.schema.fields, *more]))


def _passages(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """All rows of ``docs`` as (doc, n_words, spans, items), the last two null without a hit.

    Items are dealt into parts of a bounded size. Hashes of their windows tell which texts
    need which parts; the automaton of a part is built in the tasks that hold those texts.
    """
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    parts = 1 + (named.agg(F.sum(F.length("text"))).first()[0] or 0) // AUTOMATON_CHARS
    named = staged(named.withColumn("part", F.pmod(F.xxhash64("name", "text"), F.lit(parts).cast("long"))), "benchmark-items")
    windows = staged(_item_windows(named, window), "benchmark-windows")
    marked = staged(_suspects(docs, windows), "marked-texts")

    suspects = marked.where(F.size("hashes") > 0)
    needed = suspects.select("row", F.explode("hashes").alias("hash")).distinct().join(windows.select("hash", "part").distinct(), "hash").select("row", "part").distinct()
    needed = staged(needed, "needed-items")
    slices = needed.groupBy("part").agg(F.ceil(F.count("*") / SLICE).cast("long").alias("slices"))
    texts = suspects.select("row", "doc.text").join(needed, "row").join(slices, "part").select(
        "part", F.pmod(F.xxhash64("row"), "slices").alias("slice"), "row", F.lit(None).cast("string").alias("name"), "text"
    )
    copies = named.join(slices, "part").select("part", F.explode(F.expr("sequence(0L, slices - 1)")).alias("slice"), F.lit(None).cast("long").alias("row"), "name", "text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, built, held = None, None, []
        for b in batches:
            rows, spans, names = [], [], []
            for part, row, name, text in zip(*(b[c].to_pylist() for c in ("part", "row", "name")), b["text"].cast(pa.binary()).to_pylist()):
                if row is None:  # the items of a part stand before its texts
                    if part != built:
                        held.append((name, words_of(text)))
                    continue
                if part != built:
                    automaton, built, held = ItemAutomaton(held, window), part, []
                got, found = automaton.hits(words_of(text))
                if got:
                    rows.append(row)
                    spans.append([{"a": x, "b": y} for x, y in got])
                    names.append(sorted(found))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(spans, SPANS), pa.array(names, pa.list_(pa.string()))], ["row", "spans", "items"])

    def join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spans = [[{"a": x, "b": y} for x, y in merged([(s["a"], s["b"]) for s in row])] for row in b["spans"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["row"], pa.array(spans, SPANS), b["items"]], ["row", "spans", "items"])

    columns = "row long, spans array<struct<a:int,b:int>>, items array<string>"
    dealt = texts.unionByName(copies).repartition("part", "slice").sortWithinPartitions("part", "slice", F.col("row").asc_nulls_first())
    hits = dealt.mapInArrow(search, columns).groupBy("row").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    hits = staged(hits.mapInArrow(join_spans, columns), "passages")
    clean = marked.where(F.size("hashes") == 0).select("doc", "n_words", *(F.lit(None).cast(hits.schema[c].dataType).alias(c) for c in ("spans", "items")))
    return clean.unionByName(suspects.join(hits, "row", "left").select("doc", "n_words", "spans", "items"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with the passages it shares with ``items`` (item_id, text).

    Returns doc_id, text, n_words, spans (array of first and after-last word number) and
    items (ids as strings, sorted). Null texts have no words, null item ids count as the
    empty string, repeated items count once. Other columns are ignored.
    """
    none = F.expr("cast(array() as array<struct<a:int,b:int>>)"), F.expr("cast(array() as array<string>)")
    return _passages(docs.select("doc_id", "text"), items, window).select(
        "doc.doc_id", "doc.text", "n_words", F.coalesce("spans", none[0]).alias("spans"), F.coalesce("items", none[1]).alias("items")
    )


def without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words in ``spans`` and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text.translate(WORD_BYTES))]
    cuts = [(places[a][0], places[b - 1][1]) for a, b in spans]
    edges = [0, *chain.from_iterable(cuts), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` with the passages of ``items`` cut out of their texts, all other columns kept.

    Rows of which more than ``coverage`` of the words are hits are removed. A column
    n_chars, if there is one, follows the shorter text. Rows without hits stay untouched.
    """
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns, keep = {n: b.column(k) for k, n in enumerate(names)}, []
            texts = columns["text"].cast(pa.binary()).to_pylist()
            for i, (count, spans) in enumerate(zip(b.column(len(names)).to_pylist(), b.column(len(names) + 1).to_pylist())):
                spans = [(s["a"], s["b"]) for s in spans]
                keep.append(sum(y - x for x, y in spans) <= coverage * count)
                texts[i] = without_words(texts[i], spans)
            columns["text"] = pa.array(texts, pa.binary()).cast(columns["text"].type)
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([len(t.decode()) for t in texts], pa.int64()).cast(columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names).filter(pa.array(keep, pa.bool_()))

    found = _passages(docs, items, window)
    return found.where("spans is null").select("doc.*").union(found.where("spans is not null").select("doc.*", "n_words", "spans").mapInArrow(cut, docs.schema))


def contamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = find_passages(read_documents(spark, source_dir), read_documents(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["b"] - s["a"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
