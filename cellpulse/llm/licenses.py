"""Licence notices in texts, found through a positional index of their rarest words.

Each notice has a key phrase that must stand in the text word for word. Of its
words, the one that the fewest documents use is the phrase's entry in the index.
Where a text has such a word, the index tells at which relative positions the
rest of the notice has to stand; the key phrase is verified there and the other
words of the notice are compared place by place. A text is never searched for
notices whose rarest word it lacks. All functions build Spark expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that count wherever they stand: their words and the label.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Wordings of licence notices: label, notice, key phrase.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("mit", "released under the mit license", "the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "hereby granted free of charge"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "for any purpose with or without fee"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal", "cc0 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
]
# Part of a notice, weighted by how rare its words are, that must stand in place.
LEAST_AGREEMENT = 0.6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters between words: ASCII other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

INDEX_TYPE = ("map<string, array<struct<label:string, phrase:boolean, at:int, key_from:int, key:array<string>, "
              "words:array<struct<word:string, at:int, weight:double>>>>>")


def words_of(text: Column) -> Column:
    """The words of a text in lower case; null counts as empty."""
    split = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN)
    return F.filter(split, lambda w: w != "")


def vocabulary() -> list[str]:
    texts = [*PHRASES, *(notice for _, notice, _ in NOTICES)]
    return sorted({w for t in texts for w in t.split()})


def word_rarity(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Inverse document frequency of every word of the notices, counted over all documents."""
    known = F.array(*[F.lit(w) for w in vocabulary()])
    # The empty word stands for the document itself.
    seen = F.explode(F.concat(F.array(F.lit("")), F.array_intersect(words_of(F.col(text)), known)))
    counts = {r.word: r["count"] for r in docs.select(seen.alias("word")).groupBy("word").count().collect()}
    total = counts.get("", 0)
    return {w: math.log((total + 1) / (counts.get(w, 0) + 0.5)) for w in vocabulary()}


def notice_index(rarity: dict[str, float]) -> dict[str, list[dict]]:
    """Postings of each key phrase under its rarest word: where the word, the phrase and the rest stand."""
    index: dict[str, list[dict]] = {}
    phrases = [(label, words, words, True) for words, label in PHRASES.items()]
    for label, notice, key, phrase in [*phrases, *[(*n, False) for n in NOTICES]]:
        words, key = notice.split(), key.split()
        start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        rarest = max(range(len(key)), key=lambda i: rarity[key[i]])
        total = sum(rarity[w] for w in words)
        index.setdefault(key[rarest], []).append({
            "label": label, "phrase": phrase, "at": start + rarest, "key_from": start, "key": key,
            "words": [{"word": w, "at": i, "weight": rarity[w] / total} for i, w in enumerate(words)]})
    return index


def find_notices(docs: DataFrame, rarity: dict[str, float], text: str = "text") -> DataFrame:
    """Replace the text by ``n_words`` and ``notices``, every place with a licence notice.

    A place is a struct of ``label``, ``phrase`` (true for the phrases of ``PHRASES``, which
    are all found, overlapping notices or not), ``start`` (the place of the key phrase's first
    word, from 0) and ``agreement`` (0 to 1: how much of the notice stands there). Null and empty
    texts have no words and no notices. Columns that had the names of the new ones are
    replaced; other columns and repeated rows stay. Nothing is shuffled.
    """
    index = notice_index(rarity)
    postings = F.from_json(F.lit(json.dumps(index)), INDEX_TYPE)
    entries = F.array(*[F.lit(w) for w in index])
    names = [c for c in docs.columns if c not in (text, "n_words", "notices")]
    rows = docs.select(*[F.col(f"`{c}`") for c in names], words_of(F.col(f"`{text}`")).alias("notices"))
    words = F.col("notices")

    def compare(place):
        def at(posting):
            first = place - posting["at"]
            start = first + posting["key_from"]
            here = F.aggregate(posting["words"], F.lit(0.0), lambda total, w: total + F.when(
                F.get(words, first + w["at"]) == w["word"], w["weight"]).otherwise(0.0))
            whole = (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(posting["key"]))
                                    == posting["key"])
            return F.when(whole, F.struct(posting["label"].alias("label"), posting["phrase"].alias("phrase"),
                                          start.cast("long").alias("start"),
                                          F.least(here, F.lit(1.0)).alias("agreement")))
        found = F.transform(F.element_at(postings, F.get(words, place)), at)
        return F.filter(found, lambda f: f["phrase"] | (f["agreement"] >= LEAST_AGREEMENT))

    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*index), i)), lambda i: i.isNotNull())
    notices = F.when(F.arrays_overlap(words, entries), F.flatten(F.transform(places, compare)))
    none = F.array().cast("array<struct<label:string, phrase:boolean, start:bigint, agreement:double>>")
    return rows.select(*[F.col(f"`{c}`") for c in names], F.size(words).cast("long").alias("n_words"),
                       F.coalesce(notices, none).alias("notices"))


def labels_of(notices: Column) -> Column:
    """Distinct labels in order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")


def document_licenses(spark, folder: str) -> DataFrame:
    """Licence labels of every document, and where its licence phrases stand."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_notices(docs, word_rarity(docs)).withColumn("phrases", F.filter("notices", lambda n: n["phrase"]))
    starts = F.transform("phrases", lambda n: n["start"])
    best = F.array_max(F.transform("notices", lambda n: n["agreement"]))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels_of(F.col("phrases")).alias("base_labels"), labels_of(F.col("notices")).alias("labels"),
        F.coalesce(best, F.lit(0.0)).alias("score"))
