"""Mobility jobs over the ``traces`` and ``cell_sites`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellpulse.operators import mobility as ops
from cellpulse.plans.jobs import run_phone_trace_job
from cellpulse.session import scratch_path
from cellpulse.sources.tables import read_table


def _traces(spark, folder):
    return read_table(spark, folder, "traces")


def _sites(spark, folder):
    return read_table(spark, folder, "cell_sites")


def trace_moves(spark: SparkSession, folder: str) -> DataFrame:
    return ops.trace_moves(_traces(spark, folder))


def merge_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    return ops.merge_trajectories(_traces(spark, folder))


def travel_modes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.travel_modes(_traces(spark, folder), _sites(spark, folder), whole_km=True)


def travel_modes_precise(spark: SparkSession, folder: str) -> DataFrame:
    return ops.travel_modes(_traces(spark, folder), _sites(spark, folder), whole_km=False)


def annotated_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    return ops.annotated_trajectories(_traces(spark, folder), _sites(spark, folder))


def site_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return ops.site_lookup(_sites(spark, folder))


def unknown_sites(spark: SparkSession, folder: str) -> DataFrame:
    return ops.unknown_sites(trace_moves(spark, folder), _sites(spark, folder))


def trajectory_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ops.trajectory_stats(travel_modes(spark, folder))


def od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ops.od_matrix(trace_moves(spark, folder))


def cell_dwell(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cell_dwell(travel_modes(spark, folder))


def mode_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ops.mode_share_daily(travel_modes(spark, folder))


def user_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's trips: when, from where to where, how far and by which modes."""
    return ops.user_trips(_traces(spark, folder), _sites(spark, folder))


def phone_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Moves of all subscribers that calls and messages saw, also written as trace lines."""
    return run_phone_trace_job(read_table(spark, folder, "call_record"), read_table(spark, folder, "text_detail"),
                               scratch_path(spark, "phone-traces"))


# ------------------------------------------------------------------ SQL oracles

# Moves: payload split on ',', pieces on tabs; the time must be
# y-M-d H:m:s with fields in range; one move per user and second.
TRACE_MOVES_SQL = r"""
WITH pieces AS (SELECT user_id, UNNEST(string_split(payload, ',')) AS piece FROM traces),
f AS (SELECT user_id, string_split(piece, chr(9)) AS f FROM pieces),
g AS (SELECT user_id, f[1] AS tt, f[2] AS from_site, f[3] AS to_site FROM f WHERE len(f) >= 3),
m AS (SELECT user_id, from_site, to_site,
        regexp_matches(tt, '^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+') AS ok,
        TRY_CAST(regexp_extract(tt, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 1) AS INTEGER) AS y,
        TRY_CAST(regexp_extract(tt, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 2) AS INTEGER) AS mo,
        TRY_CAST(regexp_extract(tt, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 3) AS INTEGER) AS d,
        TRY_CAST(regexp_extract(tt, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 4) AS INTEGER) AS h,
        TRY_CAST(regexp_extract(tt, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 5) AS INTEGER) AS mi,
        TRY_CAST(regexp_extract(tt, '^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 6) AS INTEGER) AS s
      FROM g),
v AS (SELECT user_id, from_site, to_site, make_timestamp(y, mo, d, h, mi, s) AS move_time
      FROM m
      WHERE ok AND y BETWEEN 1 AND 9999 AND mo BETWEEN 1 AND 12 AND h BETWEEN 0 AND 23
        AND mi BETWEEN 0 AND 59 AND s BETWEEN 0 AND 59
        AND d BETWEEN 1 AND day(last_day(make_date(y, mo, 1)))),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, move_time
        ORDER BY from_site COLLATE "C", to_site COLLATE "C") AS rn FROM v)
SELECT user_id, move_time, from_site, to_site FROM r WHERE rn = 1
"""

SITE_LOOKUP_SQL = """
SELECT site_id, arg_max(lng, line_no) AS lng, arg_max(lat, line_no) AS lat
FROM cell_sites GROUP BY site_id
"""


def _modes_sql(whole_km: bool) -> str:
    rounded = "floor(d * 10000 + 0.5) / 10000.0"
    km = f"CAST(floor({rounded}) AS DOUBLE)" if whole_km else rounded
    return f"""
WITH mv AS ({TRACE_MOVES_SQL}),
s AS ({SITE_LOOKUP_SQL}),
j AS (
  SELECT mv.*, a.lng AS lng1, a.lat AS lat1, b.lng AS lng2, b.lat AS lat2
  FROM mv LEFT JOIN s a ON mv.from_site = a.site_id LEFT JOIN s b ON mv.to_site = b.site_id),
dd AS (
  SELECT *, 2 * asin(sqrt(pow(sin((radians(lat1) - radians(lat2)) / 2), 2)
         + cos(radians(lat1)) * cos(radians(lat2))
           * pow(sin((radians(lng1) - radians(lng2)) / 2), 2))) * 6378.137 AS d
  FROM j),
k AS (
  SELECT user_id, move_time, from_site, to_site,
         CASE WHEN lat1 IS NULL OR lat2 IS NULL THEN -1.0 ELSE {km} END AS distance_km
  FROM dd),
n AS (
  SELECT *, LEAD(move_time) OVER w AS nt, LEAD(distance_km) OVER w AS nd
  FROM k WINDOW w AS (PARTITION BY user_id ORDER BY move_time)),
o AS (
  SELECT user_id, move_time, from_site, to_site, distance_km,
         CAST(epoch(nt) - epoch(move_time) AS BIGINT) AS stay_sec FROM n),
p AS (
  SELECT o.*, n.nd * 3600 / o.stay_sec AS speed_kmh
  FROM o JOIN n USING (user_id, move_time))
SELECT user_id, move_time, from_site, to_site, distance_km, stay_sec, speed_kmh,
       CASE WHEN speed_kmh <= 1 THEN 'stay' WHEN speed_kmh <= 12 THEN 'walk'
            WHEN speed_kmh <= 25 THEN 'bike|run|traffic' WHEN speed_kmh <= 40 THEN 'car'
            WHEN speed_kmh <= 100 THEN 'subway|highway' WHEN speed_kmh <= 250 THEN 'Fast Rail'
            WHEN speed_kmh > 250 THEN 'airplane' END AS travel_mode
FROM p
"""


TRAVEL_MODES_SQL = _modes_sql(True)
TRAVEL_MODES_PRECISE_SQL = _modes_sql(False)

MERGE_TRAJECTORIES_SQL = f"""
WITH mv AS ({TRACE_MOVES_SQL}),
u AS (SELECT DISTINCT user_id FROM traces),
g AS (SELECT user_id,
             list(struct_pack(move_time := move_time, from_site := from_site, to_site := to_site)
                  ORDER BY move_time) AS moves,
             string_agg(strftime(move_time, '%Y-%m-%d %H:%M:%S') || chr(9) || from_site || chr(9)
                        || to_site, ',' ORDER BY move_time) AS text
      FROM mv GROUP BY user_id)
SELECT u.user_id, COALESCE(g.moves, []) AS moves, COALESCE(g.text, '') AS text
FROM u LEFT JOIN g ON u.user_id = g.user_id
"""

ANNOTATED_TRAJECTORIES_SQL = f"""
WITH m AS ({TRAVEL_MODES_SQL}),
u AS (SELECT DISTINCT user_id FROM traces),
g AS (SELECT user_id,
             string_agg(strftime(move_time, '%Y-%m-%d %H:%M:%S') || chr(9) || from_site || chr(9)
                        || to_site || chr(9) || CAST(distance_km AS VARCHAR)
                        || CASE WHEN stay_sec IS NULL THEN ''
                                ELSE chr(9) || CAST(stay_sec AS VARCHAR) || chr(9) || travel_mode
                                     || chr(9) END,
                        ',' ORDER BY move_time) AS trajectory
      FROM m GROUP BY user_id)
SELECT u.user_id, COALESCE(g.trajectory, '') AS trajectory FROM u LEFT JOIN g ON u.user_id = g.user_id
"""

UNKNOWN_SITES_SQL = f"""
WITH mv AS ({TRACE_MOVES_SQL}),
ends AS (SELECT user_id, move_time, from_site AS site_id FROM mv
         UNION SELECT user_id, move_time, to_site FROM mv)
SELECT site_id, COUNT(*) AS moves, COUNT(DISTINCT user_id) AS users
FROM ends WHERE site_id NOT IN (SELECT site_id FROM cell_sites) GROUP BY site_id
"""

TRAJECTORY_STATS_SQL = f"""
WITH m AS ({TRAVEL_MODES_SQL}),
c AS (SELECT user_id, COUNT(DISTINCT s) AS cells
      FROM (SELECT user_id, from_site AS s FROM m UNION ALL SELECT user_id, to_site FROM m) x
      GROUP BY user_id)
SELECT m.user_id, COUNT(*) AS moves, any_value(c.cells) AS cells,
       COALESCE(SUM(distance_km) FILTER (WHERE distance_km >= 0), 0.0) AS known_km,
       CAST(COALESCE(SUM(stay_sec), 0) AS BIGINT) AS tracked_sec,
       COUNT(*) FILTER (WHERE distance_km = -1.0) AS unknown_moves
FROM m JOIN c ON m.user_id = c.user_id GROUP BY m.user_id
"""

OD_MATRIX_SQL = f"""
SELECT date_trunc('hour', move_time) AS hour, from_site, to_site, COUNT(*) AS moves,
       COUNT(DISTINCT user_id) AS users
FROM ({TRACE_MOVES_SQL}) mv WHERE from_site <> to_site GROUP BY 1, 2, 3
"""

CELL_DWELL_SQL = f"""
SELECT to_site AS site_id, COUNT(*) AS visits, COUNT(DISTINCT user_id) AS users,
       CAST(SUM(stay_sec) AS BIGINT) AS dwell_sec
FROM ({TRAVEL_MODES_SQL}) m WHERE stay_sec IS NOT NULL GROUP BY to_site
"""

MODE_SHARE_DAILY_SQL = f"""
SELECT CAST(move_time AS DATE) AS day, travel_mode, COUNT(*) AS moves,
       COUNT(DISTINCT user_id) AS users
FROM ({TRAVEL_MODES_SQL}) m WHERE travel_mode IS NOT NULL GROUP BY 1, 2
"""

USER_TRIPS_SQL = f"""
WITH m AS ({TRAVEL_MODES_SQL}),
l AS (SELECT user_id, move_time AS end_time, from_site, to_site, distance_km,
             LAG(move_time) OVER w AS start_time, LAG(travel_mode) OVER w AS mode
      FROM m WINDOW w AS (PARTITION BY user_id ORDER BY move_time)),
g AS (SELECT *, COUNT(*) FILTER (WHERE mode = 'stay') OVER (PARTITION BY user_id ORDER BY end_time) AS trip
      FROM l WHERE start_time IS NOT NULL)
SELECT user_id, MIN(start_time) AS start_time, MAX(end_time) AS end_time,
       arg_min(from_site, start_time) AS from_site, arg_max(to_site, end_time) AS to_site,
       COUNT(*) AS legs, SUM(distance_km) AS distance_km, list(mode ORDER BY start_time) AS modes
FROM g WHERE mode <> 'stay' GROUP BY user_id, trip
"""

PHONE_TRACES_SQL = """
WITH s AS (
  SELECT from_id AS user_id, call_time AS ms, CAST(send_location AS VARCHAR) AS cell FROM call_record
  UNION ALL SELECT to_id, call_time, CAST(receive_location AS VARCHAR) FROM call_record
  UNION ALL SELECT user_id, text_time, location FROM text_detail),
t AS (SELECT user_id, make_timestamp(CAST(floor(ms / 1000) AS BIGINT) * 1000000) AS move_time,
             MIN(cell COLLATE "C") AS cell
      FROM s WHERE user_id IS NOT NULL AND ms IS NOT NULL AND cell IS NOT NULL GROUP BY 1, 2),
p AS (SELECT user_id, move_time, LAG(cell) OVER (PARTITION BY user_id ORDER BY move_time) AS from_site,
             cell AS to_site FROM t)
SELECT * FROM p WHERE from_site IS NOT NULL
"""
