"""Word sequences that occur together far more often than chance, per language.

Every position of a text is the start of a suffix of up to five words. Equal suffixes are
summed inside each task, routed over the cluster by their leading words, and sorted word by
word with a three-way quicksort: the rows equal to the pivot share a phrase, so their sum is
its count, and a partition whose sum is too small is left without sorting it further. Three
readings before that find the words, pairs and triples of words that are frequent at all;
suffixes end where they stop being so.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.llm.common import read_documents, staged
from cabwise.llm.hash_filter import hash_filter, passes, passes_one

#: Words in the longest phrase, the least count of a phrase, and phrases reported per language.
LONGEST, LEAST, TOP = 5, 100, 2000
#: Name of the language of rows without one.
NO_LANGUAGE = "und"
#: Bytes of text handled at once, and rows a task sorts at once.
CHUNK, SORTED_ROWS = 4_000_000, 200_000
#: Words of a language that a task remembers as rare, so as not to look them up again.
STRANGERS = 100_000

_BREAK = b"\xff"  # stands between pieces; UTF-8 never uses it
_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 255 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _words(texts: list[bytes]) -> list[bytes]:
    """Lower-cased words of the texts with a break between pieces and between texts."""
    return _BREAK.join(texts).translate(_BYTES).replace(_BREAK, b" \xff ").split()


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The words of a batch, language by language and a bounded number of bytes at a time."""
    held: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    for start in range(0, batch.num_rows, 256):  # a batch may be large: copy few of its texts at a time
        rows = batch.slice(start, 256)
        for lang, text in zip(rows["lang"].to_pylist(), rows["text"].cast(pa.binary()).to_pylist()):
            if text:
                held.setdefault(lang, []).append(text)
                sizes[lang] += len(text)
                if sizes[lang] > CHUNK:
                    yield lang, _words(held.pop(lang))
                    del sizes[lang]
    for lang in list(held):
        yield lang, _words(held.pop(lang))


def word_hash(lang: str, word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8, key=lang.encode()[:64]).digest(), "little")


class FrequentWords(dict):
    """Numbers from 1 for the words of a language that may be frequent; 0 for all others and for breaks."""

    def __init__(self, lang: str, frequent: np.ndarray):
        super().__init__({_BREAK: 0})
        self.lang, self.frequent = lang, memoryview(frequent).cast("B")  # one bitmap for all languages
        self.words, self.hashes = [b""], [0]

    def __missing__(self, word: bytes) -> int:
        h = word_hash(self.lang, word)
        number = 0
        if passes_one(self.frequent, h):
            number = len(self.words)
            self.words.append(word)
            self.hashes.append(h)
        self[word] = number
        return number

    def forget_others(self) -> None:
        """Make room once many words are held: only those that may be frequent stay."""
        if len(self) - len(self.words) > STRANGERS:
            kept = [(w, i) for w, i in self.items() if i]
            self.clear()
            self.update([(_BREAK, 0), *kept])


def _joined(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """A hash for each word, or pair of words, with the word that follows it."""
    mixed = (hashes * _ODD) ^ following
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
    return mixed ^ (mixed >> np.uint64(29))


def _runs(at: np.ndarray, hashes: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where frequent pairs of words start, where two of them overlap in a triple, and the hashes of those triples.

    ``at`` has the numbers of the words, ``hashes`` their hashes.
    """
    two = _joined(hashes[:-1], hashes[1:])
    goes_on = passes(pairs, two) & (at[:-1] > 0) & (at[1:] > 0)
    starts = np.flatnonzero(goes_on[:-1] & goes_on[1:])
    return goes_on, starts, _joined(two[starts], hashes[starts + 2])


def _summed(rows: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different rows of a matrix, in order, and the sum of ``n`` over each."""
    order = np.lexsort(rows.T[::-1])
    rows, n = rows[order], n[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(1))) if len(rows) else np.zeros(0, np.int64)
    return rows[first], np.add.reduceat(n, first) if len(first) else n


def add_counts(keys: np.ndarray, sums: np.ndarray, new: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ``keys`` with their ``sums`` after adding ``n`` for the sorted, different keys ``new``.

    Only what is new moves the others, so a task never holds more than two copies of them.
    """
    at = np.searchsorted(keys, new)
    known = at < len(keys)
    known[known] = keys[at[known]] == new[known]
    sums[at[known]] += n[known]
    return np.insert(keys, at[~known], new[~known]), np.insert(sums, at[~known], n[~known])


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language: (lang, word, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter[bytes]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, words in counts.items():
                words.pop(_BREAK, None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()).cast(pa.string()), pa.array(list(words.values()), pa.int64())], ["lang", "word", "n"]
                )
            counts.clear()

        for b in batches:
            for lang, words in _by_language(b):
                counts.setdefault(lang, Counter()).update(words)
            if sum(map(len, counts.values())) > 400_000:
                yield from rows()
        yield from rows()

    return docs.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _frequent_pairs(docs: DataFrame, words: np.ndarray, least: int) -> DataFrame:
    """Hashes of the pairs of neighbouring words that occur often enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, FrequentWords] = {}
        pairs, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], ["hash", "n"])

        for b in batches:
            for lang, tokens in _by_language(b):
                numbers = known.setdefault(lang, FrequentWords(lang, words))
                at = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
                hashes = np.array(numbers.hashes, np.uint64)[at]
                found = _joined(hashes[:-1], hashes[1:])[(at[:-1] > 0) & (at[1:] > 0)]
                new, n = np.unique(found, return_counts=True)
                pairs, counts = add_counts(pairs, counts, new, n)
                numbers.forget_others()
                if len(pairs) > 3_000_000:
                    yield rows()
                    pairs, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        yield rows()

    return docs.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash")


def _frequent_triples(docs: DataFrame, words: np.ndarray, pairs: np.ndarray, least: int) -> DataFrame:
    """Hashes of the triples of neighbouring words that occur often enough.

    Few triples consist of frequent pairs, so tasks hold none of them: Spark sums them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, FrequentWords] = {}
        for b in batches:
            for lang, tokens in _by_language(b):
                numbers = known.setdefault(lang, FrequentWords(lang, words))
                at = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
                _, _, found = _runs(at, np.array(numbers.hashes, np.uint64)[at], pairs)
                numbers.forget_others()
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    return docs.mapInArrow(run, "hash long").groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("hash")


def _suffixes(docs: DataFrame, words: np.ndarray, pairs: np.ndarray, triples: np.ndarray, longest: int) -> DataFrame:
    """Suffixes (lang, phrase, n) of two words, and of three or more, summed within each task.

    Every task sends most frequent phrases, and larger tables have more of both. So there is
    one task per core, however many parts the texts are read in: it sums over all of its parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, FrequentWords] = {}
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def rows(lang: str) -> Iterator[pa.RecordBatch]:
            suffixes, n = held.pop(lang)
            names = known[lang].words
            two = _summed(suffixes[:, :2], n)
            for part, sums in (two, (suffixes[suffixes[:, 2] > 0], n[suffixes[:, 2] > 0])):
                for s in range(0, len(part), 50_000):
                    phrases = [b" ".join([names[i] for i in r if i]) for r in part[s : s + 50_000].tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(sums[s : s + 50_000])], ["lang", "phrase", "n"]
                    )

        for b in batches:
            for lang, tokens in _by_language(b):
                numbers = known.setdefault(lang, FrequentWords(lang, words))
                at = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
                goes_on, threes, hashes = _runs(at, np.array(numbers.hashes, np.uint64)[at], pairs)
                starts = np.flatnonzero(goes_on)
                new, alive = np.zeros((len(starts), longest), np.int32), np.ones(len(starts), bool)
                new[:, 0], new[:, 1] = at[starts], at[starts + 1]
                whole = np.zeros(len(at) + longest, bool)
                whole[threes] = passes(triples, hashes)
                at = np.append(at, np.zeros(longest, np.int64))
                for k in range(2, longest):
                    alive &= whole[starts + k - 2]
                    new[:, k] = np.where(alive, at[starts + k], 0)
                old, n = held.get(lang, (new[:0], np.zeros(0, np.int64)))
                held[lang] = _summed(np.concatenate([old, new]), np.append(n, np.ones(len(new), np.int64)))
                numbers.forget_others()
                if len(held[lang][0]) > 1_000_000:
                    yield from rows(lang)
        for lang in list(held):
            yield from rows(lang)

    cores = docs.sparkSession.sparkContext.defaultParallelism
    return docs.coalesce(cores).mapInArrow(run, "lang string, phrase string, n long")


def frequent_prefixes(rows: np.ndarray, n: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Prefixes of the rows of a matrix over which ``n`` adds up to ``least``: (row, length, sum).

    A three-way quicksort over row numbers, one column after the other. A zero ends a row.
    """
    found, open_ = [], [(np.arange(len(rows)), 0)]
    while open_:
        part, depth = open_.pop()
        if not len(part) or n[part].sum() < least:
            continue
        keys = rows[part, depth]
        pivot = keys[len(keys) // 2]
        open_ += [(part[keys < pivot], depth), (part[keys > pivot], depth)]
        equal = part[keys == pivot]
        total = int(n[equal].sum())
        if pivot and total >= least:
            found.append((int(equal[0]), depth + 1, total))
            if depth + 1 < rows.shape[1]:
                open_.append((equal, depth + 1))
    return found


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Exact counts of everything that occurs at least ``least`` times, and words per language.

    Returns (lang, phrase, size, f) with the frequent phrases of 1 to ``longest`` words, and
    (lang, n). ``docs`` has text and lang; a null text is empty, a null lang a language of
    its own. Phrases don't cross punctuation or line ends; other columns are ignored.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    words = staged(count_words(docs), "word-counts")
    frequent = words.where(F.col("n") >= least)

    def add_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            hashes = [word_hash(lang, w) for lang, w in zip(b["lang"].to_pylist(), b["word"].cast(pa.binary()).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(hashes, np.uint64).view(np.int64))], ["hash"])

    frequent_words = hash_filter(frequent.select("lang", "word").mapInArrow(add_hash, "hash long"))
    frequent_pairs = hash_filter(_frequent_pairs(docs, frequent_words, least))
    frequent_triples = hash_filter(_frequent_triples(docs, frequent_words, frequent_pairs, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def counted(table: pa.Table) -> pa.RecordBatch:
            names: dict[str, int] = {"": 0}
            phrases = table["phrase"].to_pylist()
            rows = np.zeros((len(phrases), longest + 1), np.int32)
            for i, (lang, phrase) in enumerate(zip(table["lang"].to_pylist(), phrases)):
                for k, w in enumerate([" " + lang, *phrase.split(" ")]):
                    rows[i, k] = names.setdefault(w, len(names))
            n, pairs = table["n"].to_numpy(), rows[:, 3] == 0
            found = []
            for part, shortest in ((np.flatnonzero(pairs), 3), (np.flatnonzero(~pairs), 4)):
                found += [(part[i], k, total) for i, k, total in frequent_prefixes(rows[part], n[part], least) if k >= shortest]
            langs = table["lang"].take(pa.array([int(i) for i, _, _ in found], pa.int64())).combine_chunks()
            texts = [" ".join(phrases[i].split(" ")[: k - 1]) for i, k, _ in found]
            columns = [langs, pa.array(texts, pa.string()), pa.array([k - 1 for _, k, _ in found], pa.int32()), pa.array([x for _, _, x in found], pa.int64())]
            return pa.RecordBatch.from_arrays([c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns], ["lang", "phrase", "size", "f"])

        for b in batches:
            held.append(b.select(["lang", "phrase", "n", "lead"]))
            if sum(x.num_rows for x in held) > SORTED_ROWS:
                table = pa.Table.from_batches(held)
                lead = table["lead"].to_numpy()
                cut = int(np.searchsorted(lead, lead[-1]))  # the last leading words may go on in the next batch
                if cut:
                    yield counted(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
        if held:
            yield counted(pa.Table.from_batches(held))

    lead = F.xxhash64("lang", F.substring_index("phrase", " ", 3))
    routed = _suffixes(docs, frequent_words, frequent_pairs, frequent_triples, longest).withColumn("lead", lead).repartition("lead").sortWithinPartitions("lead")
    phrases = routed.mapInArrow(count, "lang string, phrase string, size int, f long")
    single = frequent.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), F.col("n").alias("f"))
    return staged(phrases.unionByName(single), "phrase-counts"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than by chance.

    A phrase is cut in two where it holds together least: with counts ``a`` of the phrase,
    ``l`` and ``r`` of its parts and ``n`` of all words, the score is floor(1000 a n / (l r)),
    computed exactly. Phrases that never occur outside a longer frequent one are left out.
    ``docs`` as for ``count_phrases``; no texts give no rows.
    """
    counts, totals = count_phrases(docs, longest, least)
    candidates = counts.where("size > 1").withColumnRenamed("f", "a")
    inner = "flatten(transform(sequence(2, size - 1), m -> transform(sequence(0, size - m), i -> array_join(slice(split(phrase, ' '), i + 1, m), ' '))))"
    covered = candidates.where("size > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), "a").distinct()
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    cuts = (
        candidates.join(covered, ["lang", "phrase", "a"], "left_anti")
        .select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
        .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
        .join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    )
    whole = "decimal(38,0)"
    above, below = (F.lit(1000).cast("decimal(4,0)") * F.col("a") * F.col("n")).cast(whole), (F.col("l").cast("decimal(19,0)") * F.col("r")).cast(whole)
    score = ((above - F.pmod(above, below)) / below).cast("long")
    lowest = cuts.select("lang", "phrase", "a", "n", F.struct(score.alias("score"), "k", "l", "r").alias("cut")).groupBy("lang", "phrase", "a", "n").agg(F.min("cut").alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collocations of all documents."""
    return collocations(read_documents(spark, source_dir))


COLLOCATIONS_SQL = f"""
WITH d AS (
  SELECT coalesce(lang, '{NO_LANGUAGE}') AS lang,
         unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\\x0A-\\x0D]')) AS piece
  FROM documents),
p AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[\\x20\\x09]+'), lambda w: w <> '') AS w FROM d),
s AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM p),
g AS (SELECT lang, k, array_to_string(w[i:i + k - 1], ' ') AS phrase FROM s, range(1, {LONGEST + 1}) t(k) WHERE i + k - 1 <= len(w)),
f AS (SELECT lang, k, phrase, count(*) AS f FROM g GROUP BY ALL HAVING count(*) >= {LEAST}),
n AS (SELECT lang, sum(len(w)) AS n FROM p GROUP BY lang),
c AS (SELECT * FROM f a WHERE k > 1 AND NOT EXISTS (
  SELECT 1 FROM f b WHERE b.lang = a.lang AND b.k > a.k AND b.f >= a.f AND contains(' ' || b.phrase || ' ', ' ' || a.phrase || ' '))),
x AS (
  SELECT c.lang, c.phrase, c.f AS a, l.f AS l, r.f AS r, n.n, (1000 * c.f::HUGEINT * n.n) // (l.f::HUGEINT * r.f) AS score, l.k AS cut
  FROM c JOIN n ON n.lang = c.lang
  JOIN f l ON l.lang = c.lang AND l.k < c.k AND starts_with(c.phrase, l.phrase || ' ')
  JOIN f r ON r.lang = c.lang AND r.k = c.k - l.k AND c.phrase = l.phrase || ' ' || r.phrase),
y AS (SELECT * FROM x QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM y QUALIFY rank <= {TOP}
"""
