"""Interest rows and tags: the interest table, per-user counts and tag lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.text import parse_int
from cellpulse.operators.common import smallest_by, unpack_smallest, with_position

# The catch-all interest tag ("other"), removed from tag lists.
CATCH_ALL_TAG = "其他"

INTEREST_COLUMNS = ["province_id", "user_id", "item_code", "item_name", "total_flow",
                    "total_count", "total_time", "up_flow", "down_flow", "client_type",
                    "busi_type"]


def user_interest(net: DataFrame) -> DataFrame:
    """Usage rows that have a user, in the interest table's column order."""
    return net.where(F.col("user_id").isNotNull()).select(*INTEREST_COLUMNS)


def order_user_interest(interest: DataFrame) -> DataFrame:
    """The interest table in its order (user, heaviest traffic first) with ``pos``.

    The order is a distributed range sort; positions come from per-partition
    counts, never from a window over the whole table.
    """
    ordered = interest.orderBy(F.asc("user_id"), F.desc_nulls_last("total_flow"))
    return with_position(ordered).select("pos", *INTEREST_COLUMNS)


def interest_counts(interest: DataFrame) -> DataFrame:
    """Per user: the number of interest rows carrying a visit count."""
    return interest.groupBy("user_id").agg(F.count("total_count").alias("n"))


def tagged_user_count(net: DataFrame) -> DataFrame:
    """Exact number of distinct users with an interest row."""
    return net.agg(F.count_distinct("user_id").alias("users"))


def approx_tagged_user_count(net: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated number of distinct users from one mergeable HLL sketch."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k))
    return net.agg(F.coalesce(est, F.lit(0)).cast("bigint").alias("users_est"))


def tag_reach(interest: DataFrame) -> DataFrame:
    """Per tag, exactly as stored: distinct users and rows."""
    return (interest.groupBy(F.col("item_name").alias("tag"))
            .agg(F.count_distinct("user_id").alias("users"),
                 F.count(F.lit(1)).alias("rows")))


DEDUPE_VALUES = ["item_code", "item_name", "total_count", "total_flow", "total_time",
                 "client_type", "busi_type"]


def dedupe_user_items(rows: DataFrame) -> DataFrame:
    """One interest row per (user, integer item code).

    The kept row is the smallest by its fields in order (text by code
    point, numbers by value, NULLs last); the choice is a partial-friendly
    ``min``, so the result does not depend on arrival order and running it
    on its own output changes nothing.
    """
    best = smallest_by([(c, False) for c in DEDUPE_VALUES], DEDUPE_VALUES)
    grouped = rows.groupBy("user_id", "item_code_int").agg(best)
    return unpack_smallest(grouped, DEDUPE_VALUES).select("user_id", *DEDUPE_VALUES)


def _kept_tag(exclude) -> F.Column:
    return F.when(~F.col("item_name").isin(*exclude), F.col("item_name"))


def merge_interest_tags(rows: DataFrame, exclude=(CATCH_ALL_TAG,)) -> DataFrame:
    """Per user, the distinct tags sorted by code point and joined with ','.

    Excluded tags are masked, not filtered, so a user whose only tag is the
    catch-all still gets a row with empty text. The per-user set is bounded
    by the number of distinct tags and merges on the map side.
    """
    return (rows.groupBy("user_id")
            .agg(F.array_join(F.array_sort(F.collect_set(_kept_tag(exclude))), ",")
                 .alias("tags")))


def merge_interest_tags_substring(rows: DataFrame, exclude=(CATCH_ALL_TAG,)) -> DataFrame:
    """The original tag merge: skip a tag already contained in the text so far.

    Tags are taken longest first, then by code point, so the result no
    longer depends on arrival order. Repeats are always skipped (a tag is a
    substring of itself), so the distinct set is folded.
    """
    tags = F.collect_set(_kept_tag(exclude))
    keyed = F.transform(tags, lambda t: F.struct((-F.length(t)).alias("k"), t.alias("t")))
    ordered = F.transform(F.array_sort(keyed), lambda s: s["t"])
    folded = F.aggregate(
        ordered, F.lit(None).cast("string"),
        lambda acc, t: F.when(acc.isNull(), t)
        .when(F.instr(acc, t) > 0, acc)
        .otherwise(F.concat(acc, F.lit(","), t)))
    return rows.groupBy("user_id").agg(F.coalesce(folded, F.lit("")).alias("tags"))


def one_row_per_item(usage: DataFrame) -> DataFrame:
    """(user_id, item, item_code, item_name): the smallest code and name that a user has for an item.

    Items are compared as numbers; rows without a user or such a number are left out.
    """
    rows = usage.select("user_id", parse_int("item_code").alias("item"), "item_code", "item_name")
    rows = rows.where("user_id is not null and item is not null")
    return (rows.groupBy("user_id", "item").agg(F.min(F.struct("item_code", "item_name")).alias("_m"))
            .select("user_id", "item", "_m.item_code", "_m.item_name"))


def interest_library(rows: DataFrame, exclude=(CATCH_ALL_TAG,)) -> DataFrame:
    """Per user: the number of items and the distinct tags, sorted and joined with ','."""
    tags = F.array_join(F.array_sort(F.collect_set(_kept_tag(exclude))), ",")
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("items"), tags.alias("tags"))
