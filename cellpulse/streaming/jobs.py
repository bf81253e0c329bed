"""Streaming jobs: call detail, usage totals, interest tags, hourly texts, travel modes.

Every job takes a streaming source, an output table path and a checkpoint
path, and returns the started ``StreamingQuery``. The checkpoint holds the
source's progress, so stopping a job and starting it again with the same
paths resumes where it stopped. Late rows are never dropped.

The keyed totals hold no state between batches: each batch stores its own
partial results, which are merged when the table is read and folded together
every ``FOLD_EVERY`` batches. A batch costs what its own rows cost, however
many keys the table has.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellpulse.functions.times import utc_hour
from cellpulse.operators import calls as call_ops
from cellpulse.operators import mobility as mobility_ops
from cellpulse.operators import usage as usage_ops
from cellpulse.operators.interests import CATCH_ALL_TAG
from cellpulse.sources.lines import parse_interest_lines, parse_net_lines
from cellpulse.streaming.upsert import VERSION_COL, partial_writer, read_parts, read_versions, versioned_writer

FOLD_EVERY = 32


def _trigger(trigger: dict | None) -> dict:
    return trigger or {"availableNow": True}


def _start(source: DataFrame, name: str, checkpoint: str, sink, trigger: dict | None) -> StreamingQuery:
    writer = source.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(sink)
    return writer.trigger(**_trigger(trigger)).start()


def _sums(keys: list, values: list):
    """Merge partial sums: one row for each key."""
    def merge(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])
    return merge


# ---------------------------------------------------------------- call detail

merge_call_detail = _sums(call_ops.DETAIL_KEY, ["total_duration", "call_count"])


def start_call_detail(calls: DataFrame, table_path: str, checkpoint: str,
                      trigger: dict | None = None, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Call detail kept current as call records arrive."""
    sink = partial_writer(table_path, call_ops.call_detail, merge_call_detail, fold_every)
    return _start(calls.select(*call_ops.CALL_COLUMNS), "call_detail", checkpoint, sink, trigger)


def read_call_detail(spark: SparkSession, table_path: str) -> DataFrame:
    return merge_call_detail(read_parts(spark, table_path))


# --------------------------------------------------------------- usage totals

merge_usage_totals = _sums(usage_ops.USAGE_KEY, usage_ops.MEASURES)


def start_usage_totals(lines: DataFrame, table_path: str, quarantine_path: str,
                       checkpoint: str, trigger: dict | None = None, fold_every: int = FOLD_EVERY) -> list:
    """The usage job over arriving lines; rejected lines go to a quarantine table.

    Two queries share the source: the keyed totals and an append-only file
    sink of rejected lines, each with its own checkpoint folder.
    """
    parsed = parse_net_lines(lines)
    good = (parsed.where(F.col("status") == "ok")
            .select(F.col("item_code_int").alias("item_code"),
                    *[c for c in usage_ops.USAGE_KEY if c != "item_code"], *usage_ops.MEASURES))
    q1 = _start(good, "usage_totals", f"{checkpoint.rstrip('/')}/totals",
                partial_writer(table_path, merge_usage_totals, merge_usage_totals, fold_every), trigger)
    rejected = (parsed.where(F.col("status") != "ok")
                .select("file_name", "line_no", "line", F.col("status").alias("reject_reason")))
    q2 = (rejected.writeStream.queryName("usage_quarantine").outputMode("append")
          .format("parquet").option("path", quarantine_path)
          .option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine")
          .trigger(**_trigger(trigger)).start())
    return [q1, q2]


def read_usage_totals(spark: SparkSession, table_path: str) -> DataFrame:
    current = merge_usage_totals(read_parts(spark, table_path))
    return current.withColumn("bucket", F.pmod(F.col("item_code"), F.lit(usage_ops.BUCKETS))
                              .cast("int"))


# -------------------------------------------------------------- interest tags

def start_interest_tags(lines: DataFrame, table_path: str, checkpoint: str,
                        trigger: dict | None = None, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Per-user tags: each batch stores its distinct users and tags."""
    tag = F.when(F.col("item_name") != F.lit(CATCH_ALL_TAG), F.col("item_name"))
    tags = parse_interest_lines(lines).where(F.col("user_id").isNotNull()).select("user_id", tag.alias("tag"))
    return _start(tags, "interest_tags", checkpoint,
                  partial_writer(table_path, DataFrame.distinct, DataFrame.distinct, fold_every), trigger)


def read_interest_tags(spark: SparkSession, table_path: str) -> DataFrame:
    return read_parts(spark, table_path).groupBy("user_id").agg(
        F.array_join(F.array_sort(F.collect_set("tag")), ",").alias("tags"))


# ------------------------------------------------------------ hourly messages

merge_text_hourly = _sums(["hour", "location", "user_id"], ["messages"])


def start_text_hourly(texts: DataFrame, table_path: str, checkpoint: str,
                      trigger: dict | None = None, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Messages and distinct users per UTC hour and cell; late rows update their hour."""
    rows = texts.where(F.col("location").isNotNull()).select(
        utc_hour("text_time").alias("hour"), "location", "user_id", F.lit(1).cast("bigint").alias("messages"))
    return _start(rows, "text_hourly", checkpoint,
                  partial_writer(table_path, merge_text_hourly, merge_text_hourly, fold_every), trigger)


def read_text_hourly(spark: SparkSession, table_path: str) -> DataFrame:
    return read_parts(spark, table_path).groupBy("hour", "location").agg(
        F.sum("messages").cast("bigint").alias("messages"), F.count_distinct("user_id").alias("users"))


# --------------------------------------------------------------- travel modes

def start_travel_modes(traces: DataFrame, cell_sites: DataFrame, table_path: str,
                       checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Travel modes kept current as trace lines arrive, late lines included.

    Each batch appends its parsed moves to a moves table under the
    checkpoint folder (the per-user state), then re-annotates only the users
    it touched, from all their moves so far, and stores those users' rows as
    a new version. A late line therefore corrects the earlier moves it
    follows. Both writes add a new attempt under their ``batch_id`` and
    readers keep one committed attempt, so a replayed batch is
    idempotent.
    """
    moves_path = f"{checkpoint.rstrip('/')}/moves"
    # The site list is static: its current coordinates are resolved once per
    # start, written next to the moves, and broadcast to every batch.
    spark = traces.sparkSession
    sites_path = f"{checkpoint.rstrip('/')}/sites/{uuid.uuid4().hex}"
    mobility_ops.site_lookup(cell_sites).write.mode("errorifexists").parquet(sites_path)
    sites = spark.read.parquet(sites_path)
    write_moves = versioned_writer(moves_path)
    write_modes = versioned_writer(table_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        moves = mobility_ops.valid_moves(mobility_ops.explode_moves(batch))
        write_moves(moves, batch_id)
        history = (read_versions(session, moves_path, moves.schema)
                   .where(F.col(VERSION_COL) <= batch_id))
        touched = history.where(F.col(VERSION_COL) == batch_id).select("user_id").distinct()
        mine = history.join(touched, "user_id", "left_semi").drop(VERSION_COL)
        write_modes(mobility_ops.modes_from_moves(mine, cell_sites, sites=sites), batch_id)

    query = (traces.writeStream.queryName("travel_modes")
             .option("checkpointLocation", f"{checkpoint.rstrip('/')}/progress")
             .foreachBatch(process).trigger(**_trigger(trigger)))
    return query.start()


def read_travel_modes(spark: SparkSession, table_path: str) -> DataFrame:
    """Each user's rows from the newest version that annotated them."""
    versions = read_versions(spark, table_path)
    newest = versions.groupBy("user_id").agg(F.max(VERSION_COL).alias(VERSION_COL))
    return versions.join(newest, ["user_id", VERSION_COL]).select(*mobility_ops.MODE_COLUMNS)
