"""Document fingerprints: the k smallest hashes of a text's word shingles.

Two such sketches give an unbiased estimate of how alike two texts are, how
much of one is contained in the other, and how many distinct shingles a text
has. Sketches of parts merge into the sketch of the whole. All functions build
column expressions, so the work stays inside Spark's engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.operators.common import top_n

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
BLANKS = r"[\x20\x09-\x0D]+"


def with_sketch(docs: DataFrame, text: str = "text", name: str = "sketch",
                size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the sketch of ``text`` as an array of hashes in ascending order.

    Texts shorter than a shingle count as one shingle; null, empty and blank
    texts have an empty sketch. Whole texts are read, whatever their length.
    """
    held = f"{name}_words"
    split = docs.withColumn(held, F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != ""))
    word = F.col(held)
    shingles = F.transform(F.sequence(F.lit(0), F.size(word) - words),
                           lambda i: F.xxhash64(*[F.get(word, i + n) for n in range(words)]))
    hashes = (F.when(F.size(word) >= words, shingles)
              .when(F.size(word) > 0, F.array(F.xxhash64(word)))
              .otherwise(F.array().cast("array<bigint>")))
    return split.withColumn(name, smallest(hashes, size)).drop(held)


def smallest(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(one: Column, other: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles taken together."""
    return smallest(F.concat(one, other), size)


def resemblance(one: Column, other: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated part of all shingles that both texts have; 1 for two empty texts."""
    both = merged(one, other, size)
    shared = F.size(F.array_intersect(F.array_intersect(both, one), other))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the sketch size."""
    largest = F.element_at(sketch, -1).cast("double")
    part = (largest + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / part)


def containment(one: Column, other: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated part of the first text's shingles that the second has too; 1 if it has none."""
    shared = resemblance(one, other, size) * distinct_shingles(merged(one, other, size), size)
    own = distinct_shingles(one, size)
    return F.when(own == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / own))


def merge_sketches(sketches: DataFrame, by: list[str], name: str = "sketch",
                   size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for each group of parts, however many parts a group has.

    Only the smallest hashes of each task's rows are shuffled. Groups whose
    parts are all empty are left out.
    """
    hashes = sketches.select(*by, F.explode(name).alias("hash")).distinct()
    return (top_n(hashes, by, ["hash"], size).groupBy(*by)
            .agg(F.sort_array(F.collect_list("hash")).alias(name)))


def as_text(sketch: Column) -> Column:
    """A sketch as a string: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
