"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints within a few differing bits are found by the pigeonhole
principle: with the 64 bits in two blocks more than bits may differ, two such
fingerprints agree in at least two whole blocks. Only fingerprints that share
two blocks are compared.
"""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.batches import text_slices, with_columns
from cellpulse.llm.components import connected_components
from cellpulse.session import materialize

BITS = 64
HASH_SEED = 42
# A value that more than this part of all rows share is joined by broadcast;
# there can't be more than 1 / HOT_PART such values.
HOT_PART = 0.001


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of the text's word shingles; 0 when it has no words.

    Words are runs of anything but ASCII white space, with A-Z in lower
    case. A text shorter than a shingle is one shingle. Repeated shingles
    count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(words) - span + 1].tolist(), ends[span - 1:].tolist())],
                      dtype="<u8")
    set_bits = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                   .sum(axis=0, dtype=np.int64) for part in np.array_split(hashes, len(hashes) // 8192 + 1))
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     shingle_words: int = 4) -> DataFrame:
    """(key, bits): each document's fingerprint as a signed 64-bit number."""
    def run(batches):
        for part in text_slices(batches, text):
            marks = np.array([fingerprint(t, shingle_words)
                              for t in part.column(text).to_pylist()], dtype=np.uint64)
            yield with_columns(part, drop=(text,), bits=pa.array(marks.view(np.int64)))

    return docs.select(F.col(key).cast("long").alias(key), text).mapInArrow(
        run, f"`{key}` long, bits long")


def shared_parts(max_bits: int) -> list[int]:
    """Masks of the bits in which close fingerprints can agree.

    The 64 bits are cut into ``max_bits + 2`` blocks. ``max_bits`` differing
    bits leave at least two blocks untouched, so each two blocks are a part.
    """
    ends = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(ends)]
    return [a | b for a, b in combinations(blocks, 2)]


def link_fingerprints(marks: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of distinct ``bits`` within ``max_bits`` differing bits.

    ``marks`` holds each fingerprint once. Every pair within the distance is
    found once, in the first part in which the two agree. A fingerprint is
    looked up by the same number of parts however many there are.
    """
    masks = [F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in shared_parts(max_bits)]
    keys = F.inline(F.array(*[F.struct(F.lit(part).alias("part"), F.col("bits").bitwiseAND(mask).alias("key"))
                              for part, mask in enumerate(masks)]))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    first = F.coalesce(*[F.when(differ.bitwiseAND(mask) == 0, part) for part, mask in enumerate(masks)])
    return marks.select(F.col("bits").alias("a"), keys).join(
        marks.select(F.col("bits").alias("b"), keys), ["part", "key"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(differ) <= max_bits) & (F.col("part") == first)).select("a", "b")


def join_uneven(rows: DataFrame, lookup: DataFrame, on: str, used: str) -> DataFrame:
    """Join each row with its one row in ``lookup``, which says in ``used`` how many rows will ask for it.

    The few values that many rows share are broadcast, so those rows stay where
    they are; only the others are shuffled.
    """
    least = HOT_PART * (lookup.agg(F.sum(used)).first()[0] or 0)
    hot = F.broadcast(lookup.where(F.col(used) > least).drop(used))
    rest = lookup.where(F.col(used) <= least).drop(used)
    return rows.join(hot, on).unionByName(rows.join(hot, on, "left_anti").join(rest, on))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(key, bits, component_id): groups of documents linked by close fingerprints.

    ``component_id`` is the smallest key reachable over links of at most
    ``max_bits`` differing bits. Equal fingerprints are compared once however
    many documents share them. A null or blank text has fingerprint 0 and is
    linked like any other; rows with a null key get the group's smallest key
    (null if it has none); repeated rows stay. Keys are whole numbers or text
    that reads as such. An empty table gives an empty result.
    """
    prints = materialize(with_fingerprint(docs, key, text, shingle_words), "fingerprints")
    marks = materialize(prints.groupBy("bits").agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("copies")),
                        "distinct")
    links = link_fingerprints(marks.select("bits"), max_bits)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "bits")
    named = marks.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    named = materialize(named, "groups")
    # Groups are named by their fingerprints first; the documents join once, by fingerprint.
    first = materialize(named.groupBy("component").agg(
        F.min("first").alias("component_id"), F.count(F.lit(1)).alias("members")), "group-names")
    labelled = join_uneven(named.select("bits", "copies", "component"), first, "component", "members")
    labelled = materialize(labelled.select("bits", "copies", "component_id"), "labelled")
    return join_uneven(prints, labelled, "bits", "copies").select(key, "bits", "component_id")


def duplicate_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table: every document's
    fingerprint in hex and the smallest document id of its group."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")


def keep_first(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents without near-copies: of each group the one with the smallest key stays.

    Rows that repeat that key all stay, as do rows without a key.
    """
    copies = near_duplicates(docs, key, **options).where(f"`{key}` > component_id").select(key)
    return docs.join(copies.distinct(), key, "left_anti")
