"""Subscriber jobs: profiles, text messages, spending and the overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellpulse.operators import churn, messages, mobility, profiles, spending
from cellpulse.sources.tables import read_table


def user_base_clean(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.user_base_clean(read_table(spark, folder, "user_base"))


def text_message_summary(spark: SparkSession, folder: str) -> DataFrame:
    return messages.text_message_summary(read_table(spark, folder, "text_detail"))


def text_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return messages.text_daily_volume(read_table(spark, folder, "text_detail"))


def decode_consume(spark: SparkSession, folder: str) -> DataFrame:
    return spending.decode_consume(read_table(spark, folder, "consume_detail"))


def spend_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return spending.spend_by_category(decode_consume(spark, folder))


def subscriber_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, calls, texts, data, spending and movement per profiled subscriber."""
    return profiles.subscriber_overview(
        read_table(spark, folder, "user_base"),
        read_table(spark, folder, "call_record"),
        read_table(spark, folder, "text_detail"),
        read_table(spark, folder, "net_detail"),
        decode_consume(spark, folder),
        mobility.trace_moves(read_table(spark, folder, "traces")))


def text_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and distinct subscribers per cell and hour."""
    return messages.text_hourly(read_table(spark, folder, "text_detail"))


# 2026-03-24 00:00 UTC in epoch milliseconds.
FORECAST_FROM = 1_774_310_400_000


def churn_forecast(spark: SparkSession, folder: str, moment: int = FORECAST_FROM) -> DataFrame:
    """How likely each subscriber neither calls nor texts in the seven days from ``moment``."""
    tables = [read_table(spark, folder, t) for t in ("call_record", "text_detail", "consume_detail", "user_base")]
    return churn.churn_forecast(*tables, moment)


# ------------------------------------------------------------------ SQL oracles

USER_BASE_CLEAN_SQL = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ol_days DESC NULLS LAST,
           pack COLLATE "C" ASC NULLS LAST, vip_level COLLATE "C" ASC NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY user_id) AS cnt
  FROM user_base)
SELECT user_id, pack, upper(trim(vip_level)) AS vip_level,
       CASE WHEN ol_days = -1 THEN NULL ELSE ol_days END AS ol_days, cnt AS rows
FROM r WHERE rn = 1
"""

_DAY = "CAST(to_timestamp({c} / 1000.0) AT TIME ZONE 'UTC' AS DATE)"

TEXT_MESSAGE_SUMMARY_SQL = f"""
SELECT user_id, COUNT(*) FILTER (WHERE is_out) AS sent,
       COUNT(*) FILTER (WHERE NOT is_out) AS received,
       COUNT(*) FILTER (WHERE is_out IS NULL) AS unknown,
       COUNT(DISTINCT {_DAY.format(c='text_time')}) AS days,
       CAST(COALESCE(SUM(length(content)), 0) AS BIGINT) AS chars
FROM text_detail GROUP BY user_id
"""

TEXT_DAILY_VOLUME_SQL = f"""
SELECT {_DAY.format(c='text_time')} AS day,
       CASE WHEN is_out THEN 'out' WHEN NOT is_out THEN 'in' ELSE 'unknown' END AS direction,
       COUNT(*) AS messages, COUNT(DISTINCT user_id) AS users
FROM text_detail GROUP BY 1, 2
"""

# Spending text: trimmed, split on ',', entries trimmed and split at the first
# ':'; a category repeated within a row keeps its first entry.
DECODE_CONSUME_SQL = r"""
WITH rows AS (
  SELECT row_number() OVER () AS rid, user_id, consume_time,
         regexp_replace(consume, '^[ \t]+|[ \t]+$', '', 'g') AS txt
  FROM consume_detail),
pieces AS (
  SELECT rid, user_id, consume_time,
         UNNEST(string_split(txt, ',')) AS piece, generate_subscripts(string_split(txt, ','), 1) AS pos
  FROM rows WHERE txt IS NOT NULL AND txt <> ''),
e AS (
  SELECT rid, user_id, consume_time, pos,
         regexp_replace(piece, '^[ \t]+|[ \t]+$', '', 'g') AS p FROM pieces),
k AS (
  SELECT rid, user_id, consume_time, pos,
         CASE WHEN strpos(p, ':') > 0
              THEN regexp_replace(substr(p, 1, strpos(p, ':') - 1), '^[ \t]+|[ \t]+$', '', 'g')
              ELSE p END AS category,
         CASE WHEN strpos(p, ':') > 0 THEN substr(p, strpos(p, ':') + 1) END AS amt
  FROM e WHERE p <> ''),
f AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY rid, category ORDER BY pos) AS rn FROM k)
SELECT user_id, consume_time, category,
       CASE WHEN regexp_full_match(amt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(amt AS FLOAT) END AS amount
FROM f WHERE rn = 1
"""

SPEND_BY_CATEGORY_SQL = f"""
SELECT user_id, category, COALESCE(SUM(CAST(amount AS DOUBLE)), 0.0) AS amount,
       COUNT(*) AS entries, COUNT(DISTINCT {_DAY.format(c='consume_time')}) AS days
FROM ({DECODE_CONSUME_SQL}) d GROUP BY user_id, category
"""

TEXT_HOURLY_SQL = """
SELECT date_trunc('hour', make_timestamp(text_time * 1000)) AS hour, location,
       COUNT(*) AS messages, COUNT(DISTINCT user_id) AS users
FROM text_detail WHERE location IS NOT NULL GROUP BY 1, 2
"""


def _overview_sql() -> str:
    from cellpulse.plans.mobility import TRACE_MOVES_SQL

    return f"""
WITH b AS ({USER_BASE_CLEAN_SQL}),
oc AS (SELECT from_id AS user_id, COUNT(*) AS out_calls FROM call_record GROUP BY 1),
tx AS (SELECT user_id, COUNT(*) AS texts FROM text_detail GROUP BY 1),
fl AS (SELECT user_id, SUM(total_flow) AS flow FROM net_detail WHERE user_id IS NOT NULL GROUP BY 1),
sp AS (SELECT user_id, SUM(CAST(amount AS DOUBLE)) AS spend FROM ({DECODE_CONSUME_SQL}) d GROUP BY 1),
mv AS (SELECT user_id, COUNT(*) AS moves FROM ({TRACE_MOVES_SQL}) m GROUP BY 1)
SELECT b.user_id, b.vip_level, CAST(COALESCE(out_calls, 0) AS BIGINT) AS out_calls,
       CAST(COALESCE(texts, 0) AS BIGINT) AS texts, CAST(COALESCE(flow, 0) AS BIGINT) AS flow,
       CAST(COALESCE(spend, 0.0) AS DOUBLE) AS spend, CAST(COALESCE(moves, 0) AS BIGINT) AS moves
FROM b LEFT JOIN oc USING (user_id) LEFT JOIN tx USING (user_id) LEFT JOIN fl USING (user_id)
       LEFT JOIN sp USING (user_id) LEFT JOIN mv USING (user_id)
"""


SUBSCRIBER_OVERVIEW_SQL = _overview_sql()
