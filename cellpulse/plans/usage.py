"""Usage jobs over the ``net_detail`` table and raw usage lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import usage as ops
from cellpulse.session import scratch_path
from cellpulse.sources.lines import parse_net_lines
from cellpulse.sources.tables import read_feed, read_table


def parsed_net_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw usage lines parsed by the usage job's rules, with their status."""
    return parse_net_lines(read_feed(spark, folder, "netdata"))


def usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The usage job: five traffic sums per key from accepted raw lines."""
    parsed = parsed_net_lines(spark, folder)
    return ops.usage_totals(parsed.where(F.col("status") == "ok"))


def net_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw usage line: field count and whether the usage job accepts it."""
    return parsed_net_lines(spark, folder).select("file_name", "line_no", "fields", "status")


def usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """The usage job's labelled text line per key, with its bucket."""
    return ops.usage_report(usage_totals(spark, folder))


def usage_job_text_output(spark: SparkSession, folder: str) -> DataFrame:
    """Run the usage job into a new folder and read its text files back, line by line."""
    from cellpulse.plans.jobs import run_usage_job

    root = scratch_path(spark, "usage-job")
    run_usage_job(spark, read_feed(spark, folder, "netdata"), f"{root}/totals", f"{root}/rejected")
    lines = spark.read.option("lineSep", "\n").text(f"{root}/totals")
    return lines.select(F.col("bucket").cast("int").alias("bucket"), F.col("value").alias("line"))


def _net(spark, folder):
    return read_table(spark, folder, "net_detail")


def usage_by_province_busi(spark: SparkSession, folder: str) -> DataFrame:
    return ops.usage_by_province_busi(_net(spark, folder))


def top_items_per_province(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_items_per_province(_net(spark, folder), 10)


def item_reach(spark: SparkSession, folder: str) -> DataFrame:
    return ops.item_reach(_net(spark, folder))


def approx_item_reach(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_item_reach(_net(spark, folder))


def traffic_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ops.traffic_quantiles(_net(spark, folder))


def heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    return ops.heavy_users(_net(spark, folder), 100)


def vip_usage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.vip_usage_summary(_net(spark, folder), read_table(spark, folder, "user_base"))


# ------------------------------------------------------------------ SQL oracles

# Usage lines split the way the usage job does: trimmed of characters up to
# U+0020, trailing empty fields dropped, then strict integer fields.
_NET_PARSED = r"""
  SELECT file_name, line_no, tl,
         CASE WHEN tl = '' THEN 1 WHEN st = '' THEN 0 ELSE len(string_split(st, ',')) END AS fields,
         string_split(st, ',') AS f
  FROM (SELECT file_name, line_no, tl, regexp_replace(tl, ',+$', '') AS st
        FROM (SELECT file_name, line_no,
                     regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tl
              FROM feed_lines WHERE feed = 'netdata') a) b"""


def _int(expr: str, typ: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {typ}) END)"


_NET_TYPED = f"""
  SELECT file_name, line_no, fields,
         f[1] AS item_code, {_int('f[1]', 'INTEGER')} AS item_code_int, f[2] AS item_name,
         f[3] AS client_type, {_int('f[4]', 'BIGINT')} AS up_flow, {_int('f[5]', 'BIGINT')} AS down_flow,
         {_int('f[6]', 'BIGINT')} AS total_flow, {_int('f[7]', 'BIGINT')} AS total_time,
         {_int('f[8]', 'BIGINT')} AS total_count, {_int('f[9]', 'INTEGER')} AS province_id,
         {_int('f[10]', 'BIGINT')} AS user_id, f[11] AS busi_type
  FROM ({_NET_PARSED}) p"""

NET_LINE_VALIDATION_SQL = f"""
SELECT file_name, line_no, CAST(fields AS INTEGER) AS fields,
       CASE WHEN fields <> 11 THEN 'field_count'
            WHEN item_code_int IS NULL OR province_id IS NULL OR up_flow IS NULL
              OR down_flow IS NULL OR total_flow IS NULL OR total_time IS NULL
              OR total_count IS NULL OR user_id IS NULL THEN 'bad_number'
            ELSE 'ok' END AS status
FROM ({_NET_TYPED}) t
"""

USAGE_TOTALS_SQL = f"""
WITH ok AS (
  SELECT * FROM ({_NET_TYPED}) t
  WHERE fields = 11 AND item_code_int IS NOT NULL AND province_id IS NOT NULL
    AND up_flow IS NOT NULL AND down_flow IS NOT NULL AND total_flow IS NOT NULL
    AND total_time IS NOT NULL AND total_count IS NOT NULL AND user_id IS NOT NULL)
SELECT item_code_int AS item_code, user_id, province_id, busi_type, client_type, item_name,
       CAST(SUM(up_flow) AS BIGINT) AS up_flow, CAST(SUM(down_flow) AS BIGINT) AS down_flow,
       CAST(SUM(total_flow) AS BIGINT) AS total_flow, CAST(SUM(total_time) AS BIGINT) AS total_time,
       CAST(SUM(total_count) AS BIGINT) AS total_count,
       CAST(((item_code_int % 20) + 20) % 20 AS INTEGER) AS bucket
FROM ok GROUP BY item_code_int, user_id, province_id, busi_type, client_type, item_name
"""

USAGE_REPORT_SQL = f"""
SELECT bucket,
       concat_ws(',', item_code, user_id, province_id, busi_type, client_type, item_name)
       || chr(9) || 'LineRecord{{upstream_flow=' || up_flow || ', downstream_flow=' || down_flow
       || ', total_stream=' || total_flow || ', total_time=' || total_time
       || ', count=' || total_count || '}}' AS line
FROM ({USAGE_TOTALS_SQL}) u
"""

USAGE_BY_PROVINCE_BUSI_SQL = """
SELECT CASE GROUPING(province_id, busi_type) WHEN 0 THEN 'province_busi'
            WHEN 1 THEN 'province' ELSE 'all' END AS level,
       province_id, busi_type, COUNT(*) AS rows, COUNT(DISTINCT user_id) AS users,
       CAST(COALESCE(SUM(total_flow), 0) AS BIGINT) AS total_flow,
       CAST(COALESCE(SUM(total_time), 0) AS BIGINT) AS total_time
FROM net_detail GROUP BY ROLLUP (province_id, busi_type)
"""

_ITEM = _int("item_code", "INTEGER")

TOP_ITEMS_PER_PROVINCE_SQL = f"""
WITH p AS (
  SELECT province_id, {_ITEM} AS item_code,
         CAST(COALESCE(SUM(total_flow), 0) AS BIGINT) AS traffic, COUNT(DISTINCT user_id) AS users
  FROM net_detail WHERE province_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY province_id
        ORDER BY traffic DESC, item_code ASC NULLS LAST) AS rnk FROM p)
SELECT province_id, CAST(rnk AS INTEGER) AS rank, item_code, traffic, users FROM r WHERE rnk <= 10
"""

ITEM_REACH_SQL = f"""
SELECT {_ITEM} AS item_code, COUNT(*) AS rows, COUNT(DISTINCT user_id) AS users,
       CAST(COALESCE(SUM(total_flow), 0) AS BIGINT) AS total_flow
FROM net_detail GROUP BY 1
"""

HEAVY_USERS_SQL = f"""
WITH u AS (
  SELECT user_id, CAST(COALESCE(SUM(total_flow), 0) AS BIGINT) AS traffic,
         COUNT(DISTINCT {_ITEM}) AS items
  FROM net_detail WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY traffic DESC, user_id ASC) AS rnk FROM u)
SELECT CAST(rnk AS INTEGER) AS rank, user_id, traffic, items FROM r WHERE rnk <= 100
"""

VIP_USAGE_SUMMARY_SQL = """
WITH lvl AS (SELECT user_id, MAX(upper(trim(vip_level))) AS lvl FROM user_base GROUP BY user_id),
u AS (SELECT n.user_id, n.total_flow, COALESCE(l.lvl, 'UNKNOWN') AS vip_level
      FROM net_detail n LEFT JOIN lvl l ON n.user_id = l.user_id WHERE n.user_id IS NOT NULL)
SELECT vip_level, COUNT(DISTINCT user_id) AS users, COUNT(*) AS rows,
       CAST(COALESCE(SUM(total_flow), 0) AS BIGINT) AS total_flow
FROM u GROUP BY vip_level
"""
