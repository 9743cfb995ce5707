"""Licence notices in texts, found by a positional index of rare words.

Every notice is indexed under its rarest words, by how many texts hold each. Where a text
has such a word, the notice is laid over the text at that relative position and the words
that agree are summed by rarity; its key phrase must stand there whole. Fixed phrases that
prove a licence by themselves are found the same way, word for word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.llm.common import read_documents

#: Phrases that prove a licence: (words, label).
PHRASES = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]

#: Notices as they open licences or name them: (words, key phrase within, label).
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge", "mit"),
    ("released under the mit license", "mit license", "mit"),
    ("licensed under the apache license version 2 0", "apache license", "apache-2"),
    ("this work is licensed under the gnu general public license version 3", "gnu general public license version 3", "gpl-3"),
    ("this work is licensed under the gnu lesser general public license", "gnu lesser general public license", "lgpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms", "bsd"),
    ("subject to the terms of the mozilla public license v 2 0", "mozilla public license", "mpl"),
    ("licensed under cc by nc 4 0", "cc by nc", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc by sa", "cc-by-sa"),
    ("licensed under a creative commons attribution 4 0 international license", "creative commons attribution", "cc-by"),
]

#: GNU licences: (name, label, version, what follows the version in the title).
GNU_LICENSES = [
    ("general", "gpl-2", "2", "june 1991"),
    ("general", "gpl-3", "3", "29 june 2007"),
    ("library general", "lgpl-2", "2", "june 1991"),
    ("lesser general", "lgpl-2.1", "2 1", "february 1999"),
    ("lesser general", "lgpl-3", "3", "29 june 2007"),
    ("affero general", "agpl-3", "3", "19 november 2007"),
]

#: How file headers name a GNU licence, and its title. Its bare name with a version isn't enough: these licences mention each other.
GNU_FORMS = [
    "gnu {name} public license as published by the free software foundation either version {version}",
    "gnu {name} public license as published by the free software foundation version {version}",
    "under the terms of version {version} of the gnu {name} public license",
    "terms of the gnu {name} public license version {version}",
    "terms of the gnu {name} public license v{version}",
    "under the gnu {name} public license version {version}",
    "under the gnu {name} public license v{version}",
    "gnu {name} public license version {version} {title}",
]

#: What stands before the short name of a GNU licence that applies.
SHORT_FORMS = ["licensed under", "licensed under the", "released under", "released under the", "license"]

#: Licences often given together on one line, in either order: (name, label) of both. The first one is found by a notice of its own.
DUAL_LICENSES = [
    (("apache 2 0", "apache-2"), ("mit", "mit")),
    (("apache 2 0", "apache-2"), ("bsd 3 clause", "bsd")),
    (("gpl 2 0", "gpl-2"), ("mit", "mit")),
    (("gpl 2 0 only", "gpl-2"), ("mit", "mit")),
    (("gpl 2 0 or later", "gpl-2"), ("mit", "mit")),
    (("gpl 2 0", "gpl-2"), ("bsd 3 clause", "bsd")),
    (("gpl 2 0", "gpl-2"), ("bsd 2 clause", "bsd")),
]

#: Notices that must stand whole, from file headers and the opening of licence texts: (words, label).
WHOLE_NOTICES = [
    *((form.format(name=name, version=version, title=title), label) for name, label, version, title in GNU_LICENSES for form in GNU_FORMS),
    ("use of this source code is governed by a bsd style license", "bsd"),
    ("subject to the mozilla public license version 1 1", "mpl"),
    ("mozilla public license version 2 0", "mpl"),
    ("eclipse public license v 1 0", "epl-1"),
    ("eclipse public license v1 0", "epl-1"),
    ("eclipse public license v 2 0", "epl-2"),
    ("eclipse public license 2 0", "epl-2"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("boost software license version 1 0", "boost-1"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("cc0 1 0 universal", "cc0"),
    *((f"spdx license identifier {name}", label) for name, label in [
        ("gpl 2 0", "gpl-2"), ("gpl 3 0", "gpl-3"), ("lgpl 2 0", "lgpl-2"), ("lgpl 2 1", "lgpl-2.1"), ("lgpl 3 0", "lgpl-3"), ("agpl 3 0", "agpl-3"),
        ("apache 2 0", "apache-2"), ("mit", "mit"), ("bsd", "bsd"), ("mpl", "mpl"), ("isc", "isc"), ("epl 1 0", "epl-1"), ("epl 2 0", "epl-2"), ("bsl 1 0", "boost-1"),
        ("unlicense", "unlicense"), ("cc0 1 0", "cc0"),
    ]),
    *((f"{bare} {version}", label) for version, label in [("gplv2", "gpl-2"), ("gplv3", "gpl-3"), ("lgplv2 1", "lgpl-2.1"), ("lgplv3", "lgpl-3"), ("agplv3", "agpl-3")] for bare in SHORT_FORMS),
    *((f"gnu lesser general public license v{version}", label) for version, label in [("2 1", "lgpl-2.1"), ("3", "lgpl-3")]),
    *((f"license {name}", label) for name, label in [("bsd 3 clause", "bsd"), ("bsd 2 clause", "bsd"), ("apache 2 0", "apache-2")]),
    *((f"{first} {word} {second}", label) for a, b in DUAL_LICENSES for (first, _), (second, label) in ((a, b), (b, a)) for word in ("or", "and")),
]

#: Rare words under which each notice is indexed.
RARE_WORDS = 3
#: Share of a notice's word weight that must agree.
LEAST_SHARE = 0.6

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_column(text: Column) -> Column:
    """Words of a text (ASCII letters lower-cased, digits, non-ASCII characters); none for null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def _text_array(words: list[str]) -> str:
    return "array(" + ",".join(f"'{w}'" for w in words) + ")"


def _postings(entries: list[tuple[list[str], str, str, list[str]]], weight: dict[str, float]) -> tuple[str, list[str]]:
    """SQL map from an indexed word to the notices that hold it: (words, key phrase, label, indexed words)."""
    index: dict[str, list[str]] = {}
    for words, key, label, indexed in entries:
        total = sum(weight[w] for w in words)
        shares = ",".join(f"{weight[w] / total:.9f}D" for w in words)
        key_words = key.split()
        key_at = next(i for i in range(len(words)) if words[i : i + len(key_words)] == key_words)
        for at, w in enumerate(words):
            if w in indexed:
                index.setdefault(w, []).append(
                    f"named_struct('label','{label}','at',{at},'words',{_text_array(words)},'shares',array({shares}),'key_at',{key_at},'key_to',{key_at + len(key_words) - 1})"
                )
    pairs = ",".join(f"'{w}',array({','.join(v)})" for w, v in sorted(index.items()))
    return f"map({pairs})", sorted(index)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences of each row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of the proving phrases), first_word and
    last_word (smallest and largest start of those, null without any), base_labels and
    labels (distinct, sorted, comma-joined; labels adds those of notices) and score: the
    best agreement with a notice, 1 where a phrase stands. Null and empty texts have no
    words. Word rarity is counted over all rows; other columns are ignored.
    """
    notices = [(words.split(), key, label) for words, key, label in NOTICES + [(words, words, label) for words, label in WHOLE_NOTICES]]
    phrases = [(words.split(), words, label) for words, label in PHRASES]
    known = sorted({w for words, *_ in notices + phrases for w in words})
    texts = docs.select("doc_id", words_column(F.col("text")).alias("words"))
    # one row per licence word at most
    holding = {r.w: r["n"] for r in texts.select(F.explode(F.array_intersect("words", F.lit(known))).alias("w")).groupBy("w").agg(F.count("*").alias("n")).collect()}
    most = 2 + max(holding.values(), default=0)
    weight = {w: math.log(most / (1 + holding.get(w, 0))) + 0.01 for w in known}

    def rarest(words: list[str], n: int) -> list[str]:
        return sorted(set(words), key=lambda w: (-weight[w], w))[:n]

    notice_map, notice_words = _postings([(w, k, label, rarest(w, RARE_WORDS)) for w, k, label in notices], weight)
    phrase_map, phrase_words = _postings([(w, k, label, rarest(w, 1)) for w, k, label in phrases], weight)

    # texts without any indexed word need no look at single positions
    indexed = sorted({*notice_words, *phrase_words})
    inside = ",".join(f"'{w}'" for w in indexed)
    places = F.expr(f"filter(transform(words, (w, i) -> if(w in ({inside}), i, null)), p -> p is not null)")
    found = texts.withColumn("places", F.when(F.arrays_overlap("words", F.lit(indexed)), places).otherwise(F.expr("cast(array() as array<int>)")))

    stands = "forall(sequence(t.key_at, t.key_to), q -> coalesce(get(words, p - t.at + q) = t.words[q], false))"
    agree = "aggregate(sequence(0, size(t.words) - 1), 0D, (a, q) -> a + if(get(words, p - t.at + q) = t.words[q], t.shares[q], 0D))"

    def laid(postings: str, fields: str) -> Column:
        at_place = f"element_at({postings}, words[p])"
        return F.expr(f"flatten(filter(transform(places, p -> transform(filter({at_place}, t -> {stands}), t -> named_struct({fields}))), x -> x is not null))")

    found = found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        laid(phrase_map, "'label', t.label, 'start', p - t.at").alias("base"),
        laid(notice_map, f"'label', t.label, 'share', {agree}").alias("notices"),
    )
    more = F.filter("notices", lambda x: x["share"] >= LEAST_SHARE)
    joined = [F.array_join(F.array_sort(F.array_distinct(c)), ",") for c in (F.col("base.label"), F.concat(F.col("base.label"), F.transform(more, lambda x: x["label"])))]
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"), F.array_max("base.start").cast("long").alias("last_word"),
        joined[0].alias("base_labels"), joined[1].alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max("notices.share"), F.lit(0.0)))).alias("score"),
    )


def license_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(read_documents(spark, source_dir))
