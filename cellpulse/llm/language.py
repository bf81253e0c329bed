"""Language of a text from n-gram filters that answer for all languages at once.

Each language has a Bloom filter of its frequent n-grams. The filters are
bit-sliced: one table holds, for every hash position, a mask with one bit for
each language, so two reads tell all languages that contain an n-gram. Beyond 64
languages a mask has several words. The
language with the largest share of the text's n-grams, less the share that its
filter would claim by chance, is the answer.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.batches import schema_with, text_slices, with_columns

UNKNOWN = "und"
TABLE_BITS = 20
HASHES = (0x9E3779B1, 0x85EBCA77)
# The filters are fitted on about this many labelled texts a language.
FIT_DOCUMENTS = 3000
# An n-gram belongs to a language if it makes up this share of its n-grams,
# and not much less than in the language where it is most frequent.
LEAST_SHARE = 2e-5
LEAST_OF_MOST = 0.3
# A text with at least this many n-grams is in none of the languages if each of
# them claims less than this share. Texts in one of them have far more than a tenth.
ENOUGH_NGRAMS = 20
LEAST_CLAIM = 0.02

# ASCII bytes other than letters read as a space; all other bytes are letters.
_FOLD = np.array([b if chr(b).isalpha() or b > 127 else 32 for b in range(256)], np.uint8)


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of four bytes as numbers, and for each the text it is from.

    Texts are compared in lower case; only n-grams whose middle is letters count.
    """
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    sizes = pc.binary_length(lower).to_numpy().astype(np.int64)
    joined = f"  {'    '.join(lower.to_pylist())}  ".encode()
    data = _FOLD[np.frombuffer(joined, np.uint8)]
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes + 4)
    wide = data.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    inside = (data[1:-2] != 32) & (data[2:-1] != 32)
    return grams[inside], owner[1:-2][inside]


def has_letters(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)


def _positions(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * np.uint32(h)) >> np.uint32(32 - TABLE_BITS) for h in HASHES]


@dataclass
class LanguageFilters:
    """Bit-sliced filters; ``chance`` is each filter's share of false answers.

    ``table`` has one row for each word of the masks.
    """

    languages: list[str]
    table: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(grams)
        kind = np.uint8 if len(languages) <= 8 else np.uint64
        table = np.zeros((-(-len(languages) // 64), 1 << TABLE_BITS), kind)
        filled = []
        for i, language in enumerate(languages):
            word, bit = table[i // 64], kind(1 << i % 64)
            for at in _positions(grams[language]):
                word[at] |= bit
            filled.append(np.count_nonzero(word & bit) / len(word))
        return cls(languages, table, np.array(filled) ** len(HASHES))

    def claims(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The share of each text's n-grams that each language claims, and how many there are."""
        grams, owner = ngrams(texts)
        places = _positions(grams)
        number = np.bincount(owner, minlength=len(texts))
        total = np.maximum(number, 1)
        shares = np.empty((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            if i % 64 == 0:
                masks = np.bitwise_and(*(self.table[i // 64][at] for at in places))
            hits = np.bincount(owner, masks >> masks.dtype.type(i % 64) & masks.dtype.type(1), len(texts))
            shares[:, i] = (hits / total - self.chance[i]) / (1 - self.chance[i])
        return np.maximum(shares, 0), number

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its part of all languages' claims (0 to 1)."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        shares, _ = self.claims(texts)
        best = shares.argmax(axis=1)
        score = shares[np.arange(len(texts)), best] / np.maximum(shares.sum(axis=1), 1e-12)
        letters = has_letters(texts)
        names = [self.languages[b] if known else UNKNOWN for b, known in zip(best.tolist(), letters)]
        return names, np.where(letters, score, 0.0)

    def recognise(self, texts: pa.Array) -> np.ndarray:
        """Whether each text has letters and may be in one of the languages, if there are any."""
        if not self.languages:
            return has_letters(texts)
        shares, number = self.claims(texts)
        return has_letters(texts) & ((number < ENOUGH_NGRAMS) | (shares.max(axis=1) >= LEAST_CLAIM))


def fit_language_filters(labelled: DataFrame, text: str = "text", language: str = "lang",
                         documents: int = FIT_DOCUMENTS) -> LanguageFilters:
    """Fit filters on labelled texts, about ``documents`` of each language.

    Which texts take part depends on their hash, so a rerun picks the same.
    The n-grams kept are at most one over ``LEAST_SHARE`` a language. Rows
    without text or language are left out; if none remain, every text's
    language is unknown.
    """
    labelled = labelled.select(text, language).dropna()
    sizes = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    if not sizes:
        return LanguageFilters.build({})
    part = F.pmod(F.xxhash64(text), F.lit(1_000_000)) / 1_000_000
    wanted = [(F.col(language) == name) & (part < documents / n) if n > documents else F.col(language) == name
              for name, n in sizes.items()]
    picked = labelled.where(reduce(or_, wanted))

    def count(batches):
        for rows in text_slices(batches, text):
            grams, owner = ngrams(rows.column(text))
            names = pc.dictionary_encode(rows.column(language))
            kinds = names.indices.to_numpy()[owner].astype(np.uint64)
            found, n = np.unique(kinds << np.uint64(32) | grams, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array((found >> np.uint64(32)).astype(np.int64))),
                 pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)],
                ["language", "gram", "n"])

    counts = (picked.mapInArrow(count, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "language").withColumn("share", F.col("n") / F.col("total"))
    frequent = shares.where(F.col("share") >= LEAST_SHARE).select("language", "gram", "share").toPandas()
    most = frequent.groupby("gram")["share"].transform("max")
    frequent = frequent[frequent["share"] >= LEAST_OF_MOST * most]
    grams = {name: rows["gram"].to_numpy().astype(np.uint32) for name, rows in frequent.groupby("language")}
    return LanguageFilters.build(grams | {n: np.zeros(0, np.uint32) for n in sizes if n not in grams})


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Replace the text by ``lang_pred`` and ``score``.

    Null texts and texts without a letter get ``und`` and score 0. Columns
    that had the names of the new ones are replaced; other columns and
    repeated rows stay as they are.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches):
        for rows in text_slices(batches, text):
            names, score = shared.value.predict(rows.column(text))
            yield with_columns(rows, drop=(text,), lang_pred=pa.array(names, pa.string()),
                               score=pa.array(score))

    return docs.mapInArrow(run, schema_with(docs, "lang_pred string, score double", drop=(text,)))


def recognise_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Replace the text by ``recognised``: whether it may be in one of the filters' languages.

    Texts without a letter are not. Short texts with letters are, and so are all
    texts with letters if the filters know no language.
    """
    docs = docs.drop("recognised")
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches):
        for rows in text_slices(batches, text):
            yield with_columns(rows, drop=(text,), recognised=pa.array(shared.value.recognise(rows.column(text))))

    return docs.mapInArrow(run, schema_with(docs, "recognised boolean", drop=(text,)))


def document_languages(spark, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    filters = fit_language_filters(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), filters)
