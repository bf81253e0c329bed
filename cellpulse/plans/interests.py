"""Interest jobs: the interest table, counts, tag lists and item de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import affinity
from cellpulse.operators import interests as ops
from cellpulse.sources.lines import parse_interest_lines
from cellpulse.sources.tables import read_feed, read_table


def _net(spark, folder):
    return read_table(spark, folder, "net_detail")


def user_interest(spark: SparkSession, folder: str) -> DataFrame:
    """The interest table in its order, numbered by ``pos``."""
    return ops.order_user_interest(ops.user_interest(_net(spark, folder)))


def interest_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.interest_counts(ops.user_interest(_net(spark, folder)))


def tagged_user_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tagged_user_count(_net(spark, folder))


def approx_tagged_user_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_tagged_user_count(_net(spark, folder))


def tag_reach(spark: SparkSession, folder: str) -> DataFrame:
    return ops.tag_reach(ops.user_interest(_net(spark, folder)))


def interest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw interest lines parsed into typed fields, with their reject reason."""
    return parse_interest_lines(read_feed(spark, folder, "interest"))


def dedupe_user_items(spark: SparkSession, folder: str) -> DataFrame:
    parsed = interest_lines(spark, folder)
    return ops.dedupe_user_items(parsed.where(F.col("reject_reason").isNull()))


def _tag_rows(spark, folder):
    parsed = interest_lines(spark, folder)
    return parsed.where(F.col("user_id").isNotNull())


def merge_interest_tags(spark: SparkSession, folder: str) -> DataFrame:
    return ops.merge_interest_tags(_tag_rows(spark, folder))


def merge_interest_tags_substring(spark: SparkSession, folder: str) -> DataFrame:
    return ops.merge_interest_tags_substring(_tag_rows(spark, folder))


def item_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of content items and the users they share."""
    return affinity.item_affinity(_net(spark, folder))


def item_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten items each user doesn't have that are closest to the items they do have."""
    return affinity.item_recommendations(_net(spark, folder))


# ------------------------------------------------------------------ SQL oracles

def _int(expr: str, typ: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {typ}) END)"


INTEREST_COUNTS_SQL = """
SELECT user_id, COUNT(total_count) AS n FROM net_detail WHERE user_id IS NOT NULL GROUP BY user_id
"""

TAGGED_USER_COUNT_SQL = "SELECT COUNT(DISTINCT user_id) AS users FROM net_detail"

TAG_REACH_SQL = """
SELECT item_name AS tag, COUNT(DISTINCT user_id) AS users, COUNT(*) AS rows
FROM net_detail WHERE user_id IS NOT NULL GROUP BY item_name
"""

_INTEREST_FIELDS = rf"""
  SELECT string_split(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(9)) AS f
  FROM feed_lines WHERE feed = 'interest'"""

_INTEREST_TYPED = f"""
  SELECT {_int('f[1]', 'BIGINT')} AS user_id, f[2] AS item_code,
         {_int('f[2]', 'INTEGER')} AS item_code_int, f[3] AS item_name,
         {_int('f[4]', 'BIGINT')} AS total_count, {_int('f[5]', 'BIGINT')} AS total_flow,
         {_int('f[6]', 'BIGINT')} AS total_time, f[7] AS client_type, f[8] AS busi_type
  FROM ({_INTEREST_FIELDS}) s"""

DEDUPE_USER_ITEMS_SQL = f"""
WITH t AS (SELECT * FROM ({_INTEREST_TYPED}) x
           WHERE user_id IS NOT NULL AND item_code_int IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, item_code_int ORDER BY
        item_code COLLATE "C" ASC NULLS LAST, item_name COLLATE "C" ASC NULLS LAST,
        total_count ASC NULLS LAST, total_flow ASC NULLS LAST, total_time ASC NULLS LAST,
        client_type COLLATE "C" ASC NULLS LAST, busi_type COLLATE "C" ASC NULLS LAST) AS rn FROM t)
SELECT user_id, item_code, item_name, total_count, total_flow, total_time, client_type, busi_type
FROM r WHERE rn = 1
"""

MERGE_INTEREST_TAGS_SQL = f"""
WITH t AS (SELECT * FROM ({_INTEREST_TYPED}) x WHERE user_id IS NOT NULL)
SELECT user_id,
       COALESCE(array_to_string(list_sort(list_distinct(
           list(item_name) FILTER (WHERE item_name IS NOT NULL AND item_name <> '其他'))), ','), '')
       AS tags
FROM t GROUP BY user_id
"""

MERGE_INTEREST_TAGS_SUBSTRING_SQL = f"""
WITH t AS (SELECT * FROM ({_INTEREST_TYPED}) x WHERE user_id IS NOT NULL),
g AS (
  SELECT user_id,
         list_sort(list_distinct(list(struct_pack(k := -length(item_name), t := item_name))
             FILTER (WHERE item_name IS NOT NULL AND item_name <> '其他'))) AS tags
  FROM t GROUP BY user_id)
SELECT user_id,
       COALESCE(list_reduce(list_transform(tags, lambda s: s.t),
                lambda acc, x: CASE WHEN contains(acc, x) THEN acc ELSE acc || ',' || x END), '')
       AS tags
FROM g
"""

_USER_ITEMS = f"""
SELECT DISTINCT user_id, {_int('item_code', 'INTEGER')} AS item FROM net_detail
WHERE user_id IS NOT NULL AND {_int('item_code', 'INTEGER')} IS NOT NULL"""

ITEM_AFFINITY_SQL = f"""
WITH u AS ({_USER_ITEMS}),
n AS (SELECT item, COUNT(*) AS users FROM u GROUP BY item),
p AS (SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS users_both
      FROM u a JOIN u b ON a.user_id = b.user_id AND a.item < b.item GROUP BY 1, 2)
SELECT item_a, item_b, a.users AS users_a, b.users AS users_b, users_both,
       users_both / (a.users + b.users - users_both) AS overlap
FROM p JOIN n a ON a.item = item_a JOIN n b ON b.item = item_b
"""

ITEM_RECOMMENDATIONS_SQL = f"""
WITH uses AS ({_USER_ITEMS}),
reach AS (SELECT item, COUNT(*) AS users FROM uses GROUP BY item),
near AS (
  SELECT a.item, b.item AS item_code,
         1000000 * COUNT(*) // (ANY_VALUE(x.users) + ANY_VALUE(y.users) - COUNT(*)) AS closeness
  FROM uses a JOIN uses b ON a.user_id = b.user_id AND a.item <> b.item
  JOIN reach x ON x.item = a.item JOIN reach y ON y.item = b.item
  GROUP BY a.item, b.item),
scores AS (
  SELECT user_id, item_code, SUM(closeness) AS score
  FROM uses JOIN near USING (item) GROUP BY user_id, item_code HAVING SUM(closeness) > 0)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_code, CAST(score AS BIGINT) AS score
FROM (SELECT s.*, ROW_NUMBER() OVER (PARTITION BY s.user_id ORDER BY score DESC, item_code) AS rank
      FROM scores s ANTI JOIN uses u ON u.user_id = s.user_id AND u.item = s.item_code)
WHERE rank <= 10
"""
