"""Usage (traffic) records: totals per key, reports, roll-ups and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.text import parse_int
from cellpulse.operators.common import top_n

MEASURES = ["up_flow", "down_flow", "total_flow", "total_time", "total_count"]
USAGE_KEY = ["item_code", "user_id", "province_id", "busi_type", "client_type", "item_name"]
BUCKETS = 20


def usage_totals(parsed: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The five traffic sums per (integer item, user, province, business, client, name).

    ``parsed`` holds accepted usage lines from :func:`parse_net_lines`
    (integer ``item_code_int`` and typed measures). ``total_flow`` is
    summed as given, never recomputed. ``bucket`` is the item modulo the
    bucket count, the layout of the bucketed output.
    """
    rows = parsed.select(F.col("item_code_int").alias("item_code"),
                         *[c for c in USAGE_KEY if c != "item_code"], *MEASURES)
    totals = rows.groupBy(*USAGE_KEY).agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
    return totals.withColumn("bucket", F.pmod(F.col("item_code"), F.lit(buckets)).cast("int"))


def usage_report(totals: DataFrame) -> DataFrame:
    """The usage job's labelled text line per key, with its bucket."""
    key = F.concat_ws(",", *[F.col(c).cast("string") for c in USAGE_KEY])
    record = F.format_string(
        "LineRecord{upstream_flow=%d, downstream_flow=%d, total_stream=%d, total_time=%d, count=%d}",
        *[F.col(m) for m in MEASURES])
    return totals.select("bucket", F.concat(key, F.lit("\t"), record).alias("line"))


def item_number(code_col: str = "item_code"):
    """Integer value of an item code, so '02040804' and '2040804' are one item."""
    return parse_int(F.col(code_col))


def usage_by_province_busi(net: DataFrame) -> DataFrame:
    """Rows, users and traffic per (province, business), per province, and overall."""
    agg = (net.rollup("province_id", "busi_type")
           .agg(F.grouping_id().alias("_g"),
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("user_id").alias("users"),
                F.coalesce(F.sum("total_flow"), F.lit(0)).cast("bigint").alias("total_flow"),
                F.coalesce(F.sum("total_time"), F.lit(0)).cast("bigint").alias("total_time")))
    level = (F.when(F.col("_g") == 0, F.lit("province_busi"))
             .when(F.col("_g") == 1, F.lit("province"))
             .otherwise(F.lit("all")))
    return agg.select(level.alias("level"), "province_id", "busi_type", "rows", "users",
                      "total_flow", "total_time")


def top_items_per_province(net: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` items with most traffic per province (ties by item code)."""
    per_item = (net.where(F.col("province_id").isNotNull())
                .groupBy("province_id", item_number().alias("item_code"))
                .agg(F.coalesce(F.sum("total_flow"), F.lit(0)).cast("bigint").alias("traffic"),
                     F.count_distinct("user_id").alias("users")))
    ranked = top_n(per_item, ["province_id"], [F.desc("traffic"), F.asc("item_code")], n)
    return ranked.select("province_id", "rank", "item_code", "traffic", "users")


def item_reach(net: DataFrame) -> DataFrame:
    """Per integer item: rows, distinct users and total traffic."""
    return (net.groupBy(item_number().alias("item_code"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("user_id").alias("users"),
                 F.coalesce(F.sum("total_flow"), F.lit(0)).cast("bigint").alias("total_flow")))


def approx_item_reach(net: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per integer item from mergeable HLL sketches."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k))
    return (net.groupBy(item_number().alias("item_code"))
            .agg(F.coalesce(sketch, F.lit(0)).cast("bigint").alias("users_est")))


def traffic_quantiles(net: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of record traffic per client type.

    ``percentile_approx`` keeps a bounded summary per group that merges on
    the map side; each reported value is one that occurs in the group.
    """
    q = F.percentile_approx("total_flow", [0.5, 0.9, 0.99], accuracy)
    agg = (net.where(F.col("total_flow").isNotNull())
           .groupBy("client_type")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select("client_type", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_users(net: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` subscribers with most traffic, with their distinct item count."""
    per_user = (net.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.coalesce(F.sum("total_flow"), F.lit(0)).cast("bigint").alias("traffic"),
                     F.count_distinct(item_number()).alias("items")))
    # A top-n sort keeps n rows per task; the numbering then runs over n rows.
    top = per_user.orderBy(F.desc("traffic"), F.asc("user_id")).limit(n)
    w = Window.orderBy(F.desc("traffic"), F.asc("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "user_id", "traffic", "items")


def vip_usage_summary(net: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users, rows and traffic per VIP level.

    Usage is first reduced to one row per user (partial aggregation absorbs
    a heavy user), then joined to one level per user; users without a
    profile or with only NULL levels count as 'UNKNOWN'.
    """
    per_user = (net.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.sum("total_flow").alias("flow")))
    levels = (profiles.select("user_id", F.upper(F.trim(F.col("vip_level"))).alias("lvl"))
              .groupBy("user_id").agg(F.max("lvl").alias("lvl")))
    joined = per_user.join(levels, "user_id", "left")
    return (joined.groupBy(F.coalesce("lvl", F.lit("UNKNOWN")).alias("vip_level"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.sum("rows").cast("bigint").alias("rows"),
                 F.coalesce(F.sum("flow"), F.lit(0)).cast("bigint").alias("total_flow")))


DAY_FOLDER = r"(?:^|/)day=([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def usage_by_day(usage: DataFrame) -> DataFrame:
    """Per day folder of the loaded files: lines, users, users without an earlier line, and traffic.

    Lines outside a day folder count as a last day of their own, null. Lines are
    summed per day and user first, so neither a long day nor a heavy user is one task.
    """
    day = F.regexp_extract("file_name", DAY_FOLDER, 1).try_cast("date")
    seen = usage.groupBy(day.alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_flow").alias("flow"))
    first = F.row_number().over(Window.partitionBy("user_id").orderBy(F.asc_nulls_last("day"))) == 1
    return seen.withColumn("first", first).groupBy("day").agg(
        F.sum("rows").alias("rows"), F.count("user_id").alias("users"),
        F.count_if(F.col("first") & F.col("user_id").isNotNull()).alias("new_users"),
        F.coalesce(F.sum("flow"), F.lit(0)).cast("bigint").alias("total_flow"))
