"""Call records: legs, call detail, contact and cell statistics.

A call row ``(from_id, to_id, call_time, duration, send_location,
receive_location)`` is seen from both ends: an outgoing leg for the caller
and an incoming leg for the callee. All aggregates below group on keys
that spread a heavy caller over many groups, or combine partially before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.times import utc_day
from cellpulse.operators.common import top_n

CALL_COLUMNS = ["from_id", "to_id", "call_time", "duration", "send_location", "receive_location"]
DETAIL_KEY = ["user_id", "peer_id", "call_time", "location", "is_out"]


def call_legs(calls: DataFrame) -> DataFrame:
    """Two legs per call row; NULLs are carried into the legs unchanged."""
    legs = F.array(
        F.struct(F.col("from_id").alias("user_id"), F.col("to_id").alias("peer_id"),
                 F.col("call_time"), F.lit(True).alias("is_out"), F.col("duration"),
                 F.col("send_location").alias("location")),
        F.struct(F.col("to_id").alias("user_id"), F.col("from_id").alias("peer_id"),
                 F.col("call_time"), F.lit(False).alias("is_out"), F.col("duration"),
                 F.col("receive_location").alias("location")),
    )
    return calls.select(F.inline(legs))


def complete_calls(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split calls into rows with all six fields and rows missing one."""
    complete = None
    for c in CALL_COLUMNS:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    return calls.where(complete), calls.where(~complete)


def call_detail(calls: DataFrame) -> DataFrame:
    """Total seconds and number of legs per (user, peer, time, cell, direction).

    Rows with a missing field are left out; repeated rows each count.
    """
    clean, _ = complete_calls(calls)
    legs = call_legs(clean.select(*CALL_COLUMNS))
    return (legs.groupBy(*DETAIL_KEY)
            .agg(F.sum("duration").cast("bigint").alias("total_duration"),
                 F.count(F.lit(1)).alias("call_count")))


def user_call_summary(calls: DataFrame) -> DataFrame:
    """Per subscriber: calls and seconds in each direction and distinct peers."""
    rows = calls.where(F.col("to_id").isNotNull())
    legs = rows.select(F.inline(F.array(
        F.struct(F.col("from_id").alias("user_id"), F.col("to_id").alias("peer_id"),
                 F.lit(1).alias("o"), F.lit(0).alias("i"),
                 F.col("duration").alias("od"), F.lit(None).cast("int").alias("idur")),
        F.struct(F.col("to_id").alias("user_id"), F.col("from_id").alias("peer_id"),
                 F.lit(0).alias("o"), F.lit(1).alias("i"),
                 F.lit(None).cast("int").alias("od"), F.col("duration").alias("idur")),
    )))
    return (legs.groupBy("user_id")
            .agg(F.sum("o").cast("bigint").alias("out_calls"),
                 F.sum("i").cast("bigint").alias("in_calls"),
                 F.coalesce(F.sum("od"), F.lit(0)).cast("bigint").alias("out_seconds"),
                 F.coalesce(F.sum("idur"), F.lit(0)).cast("bigint").alias("in_seconds"),
                 F.count_distinct("peer_id").alias("peers")))


def top_contacts(calls: DataFrame, n: int = 5) -> DataFrame:
    """Each caller's ``n`` most called peers: calls, then seconds, then peer id."""
    pairs = (calls.where(F.col("to_id").isNotNull())
             .groupBy(F.col("from_id").alias("user_id"), F.col("to_id").alias("peer_id"))
             .agg(F.count(F.lit(1)).alias("calls"),
                  F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("seconds")))
    ranked = top_n(pairs, ["user_id"],
                   [F.desc("calls"), F.desc("seconds"), F.asc("peer_id")], n)
    return ranked.select("user_id", "rank", "peer_id", "calls", "seconds")


def mutual_contacts(calls: DataFrame) -> DataFrame:
    """Unordered pairs that called each other both ways, with counts each way."""
    rows = calls.where(F.col("to_id").isNotNull() & (F.col("from_id") != F.col("to_id")))
    pairs = (rows.groupBy(F.least("from_id", "to_id").alias("user_a"),
                          F.greatest("from_id", "to_id").alias("user_b"))
             .agg(F.count_if(F.col("from_id") < F.col("to_id")).alias("calls_ab"),
                  F.count_if(F.col("from_id") > F.col("to_id")).alias("calls_ba")))
    return pairs.where((F.col("calls_ab") > 0) & (F.col("calls_ba") > 0))


def frequent_call_cells(calls: DataFrame, n: int = 2) -> DataFrame:
    """Each caller's ``n`` most used sending cells (home and work proxies)."""
    cells = (calls.where(F.col("send_location").isNotNull())
             .groupBy(F.col("from_id").alias("user_id"), F.col("send_location").alias("location"))
             .agg(F.count(F.lit(1)).alias("calls")))
    ranked = top_n(cells, ["user_id"], [F.desc("calls"), F.asc("location")], n)
    return ranked.select("user_id", "rank", "location", "calls")


def cell_daily_load(calls: DataFrame) -> DataFrame:
    """Per cell and UTC day: legs handled, seconds and distinct subscribers."""
    legs = call_legs(calls.where(F.col("call_time").isNotNull()))
    legs = legs.where(F.col("location").isNotNull())
    return (legs.groupBy("location", utc_day("call_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.coalesce(F.sum("duration"), F.lit(0)).cast("bigint").alias("seconds"),
                 F.count_distinct("user_id").alias("users")))


def peer_reach(calls: DataFrame) -> DataFrame:
    """Per called number: distinct callers and calls received."""
    return (calls.where(F.col("to_id").isNotNull())
            .groupBy(F.col("to_id").alias("peer_id"))
            .agg(F.count_distinct("from_id").alias("callers"),
                 F.count(F.lit(1)).alias("calls")))


def approx_peer_reach(calls: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct callers per called number from mergeable HLL sketches.

    Small groups are counted exactly by the sketch's list mode; large ones
    keep a relative error near 1/sqrt(2**lg_config_k). Sketches merge on
    the map side, so a number called by a third of the table costs one
    sketch per task, not its rows.
    """
    return (calls.where(F.col("to_id").isNotNull())
            .groupBy(F.col("to_id").alias("peer_id"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("from_id", lg_config_k))
                 .alias("callers_est")))


def clean_call_records(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct complete call rows, and the rows rejected for a missing field."""
    complete, rejected = complete_calls(calls.select(*CALL_COLUMNS))
    return complete.distinct(), rejected
