"""Call jobs over the ``call_record`` table and raw call-record lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import calls as ops
from cellpulse.operators import network
from cellpulse.sources.lines import parse_call_lines
from cellpulse.sources.tables import read_feed, read_table


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "call_record")


def call_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber, peer, call time, cell and direction: seconds and calls."""
    return ops.call_detail(_calls(spark, folder))


def call_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Every call as its two per-subscriber legs."""
    return ops.call_legs(_calls(spark, folder))


def accepted_call_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed raw call-record lines with their reject reason."""
    return parse_call_lines(read_feed(spark, folder, "callrec"))


def call_detail_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """The call-detail job on raw call-record lines; rejected lines drop out."""
    parsed = accepted_call_lines(spark, folder)
    good = parsed.where(F.col("reject_reason").isNull()).select(*ops.CALL_COLUMNS)
    return ops.call_detail(good)


def user_call_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.user_call_summary(_calls(spark, folder))


def top_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_contacts(_calls(spark, folder), 5)


def mutual_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.mutual_contacts(_calls(spark, folder))


def frequent_call_cells(spark: SparkSession, folder: str) -> DataFrame:
    return ops.frequent_call_cells(_calls(spark, folder), 2)


def cell_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cell_daily_load(_calls(spark, folder))


def peer_reach(spark: SparkSession, folder: str) -> DataFrame:
    return ops.peer_reach(_calls(spark, folder))


def approx_peer_reach(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_peer_reach(_calls(spark, folder))


def clean_call_records(spark: SparkSession, folder: str) -> DataFrame:
    clean, _ = ops.clean_call_records(_calls(spark, folder))
    return clean


def caller_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How central each number is in the call network."""
    return network.caller_influence(_calls(spark, folder))


# ------------------------------------------------------------------ SQL oracles

_COMPLETE_CALLS = """
  SELECT * FROM call_record
  WHERE from_id IS NOT NULL AND to_id IS NOT NULL AND call_time IS NOT NULL
    AND duration IS NOT NULL AND send_location IS NOT NULL AND receive_location IS NOT NULL"""

_LEGS_OF = """
  SELECT from_id AS user_id, to_id AS peer_id, call_time, send_location AS location,
         true AS is_out, duration FROM {src}
  UNION ALL
  SELECT to_id, from_id, call_time, receive_location, false, duration FROM {src}"""

CALL_DETAIL_SQL = f"""
WITH c AS ({_COMPLETE_CALLS}),
legs AS ({_LEGS_OF.format(src='c')})
SELECT user_id, peer_id, call_time, location, is_out,
       CAST(SUM(duration) AS BIGINT) AS total_duration, COUNT(*) AS call_count
FROM legs GROUP BY user_id, peer_id, call_time, location, is_out
"""

CALL_LEGS_SQL = """
SELECT from_id AS user_id, to_id AS peer_id, call_time, true AS is_out, duration,
       send_location AS location FROM call_record
UNION ALL
SELECT to_id, from_id, call_time, false, duration, receive_location FROM call_record
"""

USER_CALL_SUMMARY_SQL = """
WITH r AS (SELECT * FROM call_record WHERE to_id IS NOT NULL),
legs AS (
  SELECT from_id AS user_id, to_id AS peer_id, 1 AS o, 0 AS i, duration AS od, NULL AS idur FROM r
  UNION ALL
  SELECT to_id, from_id, 0, 1, NULL, duration FROM r)
SELECT user_id, CAST(SUM(o) AS BIGINT) AS out_calls, CAST(SUM(i) AS BIGINT) AS in_calls,
       CAST(COALESCE(SUM(od), 0) AS BIGINT) AS out_seconds,
       CAST(COALESCE(SUM(idur), 0) AS BIGINT) AS in_seconds,
       COUNT(DISTINCT peer_id) AS peers
FROM legs GROUP BY user_id
"""

TOP_CONTACTS_SQL = """
WITH p AS (
  SELECT from_id AS user_id, to_id AS peer_id, COUNT(*) AS calls,
         CAST(COALESCE(SUM(duration), 0) AS BIGINT) AS seconds
  FROM call_record WHERE to_id IS NOT NULL GROUP BY from_id, to_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
        ORDER BY calls DESC, seconds DESC, peer_id ASC) AS rnk FROM p)
SELECT user_id, CAST(rnk AS INTEGER) AS rank, peer_id, calls, seconds FROM r WHERE rnk <= 5
"""

MUTUAL_CONTACTS_SQL = """
WITH r AS (SELECT * FROM call_record WHERE to_id IS NOT NULL AND from_id <> to_id),
p AS (
  SELECT least(from_id, to_id) AS user_a, greatest(from_id, to_id) AS user_b,
         COUNT(*) FILTER (WHERE from_id < to_id) AS calls_ab,
         COUNT(*) FILTER (WHERE from_id > to_id) AS calls_ba
  FROM r GROUP BY 1, 2)
SELECT * FROM p WHERE calls_ab > 0 AND calls_ba > 0
"""

FREQUENT_CALL_CELLS_SQL = """
WITH p AS (
  SELECT from_id AS user_id, send_location AS location, COUNT(*) AS calls
  FROM call_record WHERE send_location IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY calls DESC, location ASC) AS rnk
      FROM p)
SELECT user_id, CAST(rnk AS INTEGER) AS rank, location, calls FROM r WHERE rnk <= 2
"""

CELL_DAILY_LOAD_SQL = f"""
WITH c AS (SELECT * FROM call_record WHERE call_time IS NOT NULL),
legs AS ({_LEGS_OF.format(src='c')})
SELECT location, CAST(to_timestamp(call_time / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day,
       COUNT(*) AS legs, CAST(COALESCE(SUM(duration), 0) AS BIGINT) AS seconds,
       COUNT(DISTINCT user_id) AS users
FROM legs WHERE location IS NOT NULL GROUP BY 1, 2
"""

PEER_REACH_SQL = """
SELECT to_id AS peer_id, COUNT(DISTINCT from_id) AS callers, COUNT(*) AS calls
FROM call_record WHERE to_id IS NOT NULL GROUP BY to_id
"""

CLEAN_CALL_RECORDS_SQL = f"""
SELECT DISTINCT from_id, to_id, call_time, duration, send_location, receive_location
FROM ({_COMPLETE_CALLS}) c
"""

CALL_DETAIL_FROM_TEXT_SQL = f"""
WITH l AS (
  SELECT regexp_split_to_array(regexp_replace(line, '^[ \\t\\n\\r\\f]+|[ \\t\\n\\r\\f]+$', '', 'g'), '[ \\t\\n\\r\\f]+') AS t
  FROM feed_lines WHERE feed = 'callrec'),
p AS (
  SELECT CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS from_id,
         CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS to_id,
         CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS BIGINT) END AS call_time,
         CASE WHEN regexp_full_match(t[4], '[+-]?[0-9]+') THEN TRY_CAST(t[4] AS INTEGER) END AS duration,
         CASE WHEN regexp_full_match(t[5], '[+-]?[0-9]+') THEN TRY_CAST(t[5] AS INTEGER) END AS send_location,
         CASE WHEN regexp_full_match(t[6], '[+-]?[0-9]+') THEN TRY_CAST(t[6] AS INTEGER) END AS receive_location
  FROM l WHERE len(t) >= 6),
c AS (SELECT * FROM p WHERE from_id IS NOT NULL AND to_id IS NOT NULL AND call_time IS NOT NULL
        AND duration IS NOT NULL AND send_location IS NOT NULL AND receive_location IS NOT NULL),
legs AS ({_LEGS_OF.format(src='c')})
SELECT user_id, peer_id, call_time, location, is_out,
       CAST(SUM(duration) AS BIGINT) AS total_duration, COUNT(*) AS call_count
FROM legs GROUP BY user_id, peer_id, call_time, location, is_out
"""
