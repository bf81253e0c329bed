"""The usage warehouse: delivered usage files as a table that SQL queries by name.

Rows of a load go to a folder of their own. Once they are written, one small
file records which deliveries the load held; that file makes the load count.
The named table is a view in the session's catalogue that reads the recorded
deliveries only, the newest of each file. A load that broke off is never seen
and its files are loaded again next time; a file that is delivered again
replaces its earlier lines. No stored row is changed or deleted. With a
persistent catalogue (a Hive metastore) later applications find the table by
name; without one they declare it over the same folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import interests as interest_ops
from cellpulse.operators import usage as usage_ops
from cellpulse.session import materialize, scratch_path
from cellpulse.sinks.text import write_delimited
from cellpulse.sources.lines import warehouse_net_rows
from cellpulse.sources.tables import read_feed, read_table


def loaded_files(spark: SparkSession, root: str) -> DataFrame | None:
    """(file_name, delivery_no, load) of every finished load, or None before the first."""
    try:
        return spark.read.parquet(f"{root}/files")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def declare_usage_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Make a loaded warehouse folder known to the catalogue as ``table``.

    Every query on the table sees the loads that are finished by then.
    """
    spark.sql(f"""
        CREATE OR REPLACE VIEW {table} AS
        SELECT stored.* EXCEPT (load) FROM parquet.`{root}/rows` AS stored
        LEFT SEMI JOIN (
            SELECT file_name, max(struct(delivery_no, load)).load AS load
            FROM parquet.`{root}/files` GROUP BY file_name) AS newest
        ON stored.load = newest.load AND stored.file_name = newest.file_name""")
    return spark.table(table)


def load_usage_files(spark: SparkSession, lines: DataFrame, root: str, table: str = "net_detail") -> DataFrame:
    """Load usage files that are new or newly delivered, and return the typed table.

    ``lines`` has ``file_name``, ``line_no`` and ``line``, and ``delivery_no`` if files can be
    delivered again; of each file the largest number counts. Deliveries that are
    already loaded are left out, so running it again changes nothing.
    """
    root = root.rstrip("/")
    number = F.col("delivery_no") if "delivery_no" in lines.columns else F.lit(0)
    lines = lines.select("file_name", number.cast("bigint").alias("delivery_no"), "line_no", "line")
    newest = lines.groupBy("file_name").agg(F.max("delivery_no").alias("delivery_no"))
    known = loaded_files(spark, root)
    if known is not None:
        known = known.groupBy("file_name").agg(F.max("delivery_no").alias("loaded"))
        newest = newest.join(known, "file_name", "left").where("loaded is null or delivery_no > loaded").drop("loaded")
    newest = materialize(newest, "deliveries")
    if known is None or not newest.isEmpty():
        load = f"load-{uuid.uuid4().hex}"
        rows = warehouse_net_rows(lines.join(newest, ["file_name", "delivery_no"]))
        rows.write.parquet(f"{root}/rows/load={load}")
        # A single file, so that the whole load begins to count at one moment.
        newest.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(f"{root}/files")
    return declare_usage_table(spark, root, table)


def run_interest_library(spark: SparkSession, lines: DataFrame, root: str, out_root: str,
                         table: str = "net_detail") -> DataFrame:
    """From raw usage files to each user's tags: load, one row per user and item, tag lists.

    Writes the interest table and the tags (user, tab, tags) under ``out_root`` and
    returns (user_id, items, tags).
    """
    load_usage_files(spark, lines, root, table)
    rows = interest_ops.one_row_per_item(spark.table(table))
    rows.write.mode("errorifexists").parquet(f"{out_root}/interests")
    library = materialize(interest_ops.interest_library(spark.read.parquet(f"{out_root}/interests")), "library")
    write_delimited(library.select("user_id", "tags").orderBy("user_id"), f"{out_root}/tags", null_text=None)
    return library


def load_net_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw usage lines into a new warehouse table and return its rows."""
    table = load_usage_files(spark, read_feed(spark, folder, "netdata"), scratch_path(spark, "warehouse"))
    return table.drop("delivery_no")


def usage_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load all delivered usage files in one session and report on each day in another."""
    loader = spark.newSession()
    load_usage_files(loader, read_table(loader, folder, "usage_files"), scratch_path(spark, "warehouse"),
                     "delivered_usage")
    return usage_ops.usage_by_day(spark.table("delivered_usage"))


def interest_tag_library(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's number of items and tags, from the raw usage lines."""
    return run_interest_library(spark, read_feed(spark, folder, "netdata"), scratch_path(spark, "warehouse"),
                                scratch_path(spark, "interest-library"))


# ------------------------------------------------------------------ SQL oracles

def _int(expr: str, typ: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {typ}) END)"


_SPLIT_RAW = "string_split(line, ',')"

LOAD_NET_DETAIL_SQL = f"""
SELECT file_name, line_no, f[1] AS item_code, f[2] AS item_name, f[3] AS client_type,
       {_int('f[4]', 'BIGINT')} AS up_flow, {_int('f[5]', 'BIGINT')} AS down_flow,
       {_int('f[6]', 'BIGINT')} AS total_flow, {_int('f[7]', 'BIGINT')} AS total_time,
       {_int('f[8]', 'BIGINT')} AS total_count, {_int('f[9]', 'INTEGER')} AS province_id,
       {_int('f[10]', 'BIGINT')} AS user_id, f[11] AS busi_type
FROM (SELECT file_name, line_no, {_SPLIT_RAW} AS f FROM feed_lines WHERE feed = 'netdata') r
"""

USAGE_WAREHOUSE_SQL = f"""
WITH n AS (SELECT file_name, MAX(delivery_no) AS delivery_no FROM usage_files GROUP BY file_name),
r AS (SELECT TRY_CAST(NULLIF(regexp_extract(file_name, '(^|/)day=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2), '') AS DATE)
             AS day, {_SPLIT_RAW} AS f
      FROM usage_files JOIN n USING (file_name, delivery_no)),
t AS (SELECT day, {_int('f[6]', 'BIGINT')} AS total_flow, {_int('f[10]', 'BIGINT')} AS user_id FROM r),
s AS (SELECT user_id, MIN(COALESCE(day, DATE '9999-12-31')) AS first FROM t WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT day, COUNT(*) AS rows, COUNT(DISTINCT t.user_id) AS users,
       COUNT(DISTINCT t.user_id) FILTER (WHERE first = COALESCE(day, DATE '9999-12-31')) AS new_users,
       CAST(COALESCE(SUM(total_flow), 0) AS BIGINT) AS total_flow
FROM t LEFT JOIN s ON t.user_id = s.user_id GROUP BY day
"""

INTEREST_TAG_LIBRARY_SQL = f"""
WITH t AS (SELECT f[1] AS code, f[2] AS name, {_int('f[1]', 'INTEGER')} AS item, {_int('f[10]', 'BIGINT')} AS user_id
           FROM (SELECT {_SPLIT_RAW} AS f FROM feed_lines WHERE feed = 'netdata') r),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, item ORDER BY code COLLATE "C", name COLLATE "C") AS n
      FROM t WHERE item IS NOT NULL AND user_id IS NOT NULL)
SELECT user_id, COUNT(*) AS items,
       COALESCE(array_to_string(list_sort(list_distinct(list(name) FILTER (WHERE name <> '其他'))), ','), '') AS tags
FROM k WHERE n = 1 GROUP BY user_id
"""
