"""Subscriber profiles and the per-subscriber overview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.operators.common import smallest_by, unpack_smallest


def clean_vip_level(c="vip_level") -> F.Column:
    """VIP level trimmed of blanks and upper-cased (' v3' is 'V3')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def user_base_clean(profiles: DataFrame) -> DataFrame:
    """One profile per subscriber.

    Of a user's rows the one with the largest ``ol_days`` wins (NULL lowest),
    then the smallest ``pack`` and ``vip_level`` (NULLs last). ``ol_days`` of
    -1 (unknown) becomes NULL; ``rows`` counts the user's input rows. The
    pick is a map-side-combinable ``min``, so a user with very many rows
    never lands in one task whole.
    """
    values = ["pack", "vip_level", "ol_days"]
    best = smallest_by([("ol_days", True), ("pack", False), ("vip_level", False)], values)
    grouped = profiles.groupBy("user_id").agg(best, F.count(F.lit(1)).alias("rows"))
    picked = unpack_smallest(grouped, values)
    return picked.select(
        "user_id", "pack", clean_vip_level().alias("vip_level"),
        F.when(F.col("ol_days") != -1, F.col("ol_days")).alias("ol_days"), "rows")


def subscriber_overview(profiles: DataFrame, calls: DataFrame, texts: DataFrame,
                        net: DataFrame, spend_entries: DataFrame,
                        moves: DataFrame) -> DataFrame:
    """One row per profiled subscriber with activity counts from every source.

    Each source is first reduced to one row per user (partial aggregation
    takes the weight of heavy users off the shuffle); the reduced sides are
    all hash-partitioned on ``user_id``, so the left joins add no exchange
    for them. Activity of users without a profile is left out.
    """
    base = user_base_clean(profiles).select("user_id", "vip_level")
    out_calls = calls.groupBy(F.col("from_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("out_calls"))
    text_counts = texts.groupBy("user_id").agg(F.count(F.lit(1)).alias("texts"))
    flow = net.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("total_flow").alias("flow"))
    spend = spend_entries.groupBy("user_id").agg(F.sum(F.col("amount").cast("double")).alias("spend"))
    move_counts = moves.groupBy("user_id").agg(F.count(F.lit(1)).alias("moves"))
    joined = base
    for side in (out_calls, text_counts, flow, spend, move_counts):
        joined = joined.join(side, "user_id", "left")
    return joined.select(
        "user_id", "vip_level",
        F.coalesce("out_calls", F.lit(0)).cast("bigint").alias("out_calls"),
        F.coalesce("texts", F.lit(0)).cast("bigint").alias("texts"),
        F.coalesce("flow", F.lit(0)).cast("bigint").alias("flow"),
        F.coalesce("spend", F.lit(0.0)).cast("double").alias("spend"),
        F.coalesce("moves", F.lit(0)).cast("bigint").alias("moves"))
