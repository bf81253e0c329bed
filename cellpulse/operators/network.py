"""The call network: how central each number is.

Calls between the same two numbers are one edge. A number's edges are dealt
into parts of bounded size and its score is sent to each part, so a service
line that calls or is called by a large share of all numbers is spread over
as many tasks as its edges need.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.session import materialize

# Edges of one caller that a task takes together.
EDGES_PER_PART = 100_000
# Scores up to this many rows are broadcast to the edges; more are shuffled. A broadcast
# passes through the Spark driver in every round, so only small ones are worth it.
MAX_BROADCAST_SCORES = 10_000


def call_edges(calls: DataFrame) -> DataFrame:
    """(caller, callee, calls) for each pair of distinct numbers, repeated rows counted."""
    rows = calls.where(F.col("to_id").isNotNull() & (F.col("from_id") != F.col("to_id")))
    return (rows.groupBy(F.col("from_id").alias("caller"), F.col("to_id").alias("callee"))
            .agg(F.count(F.lit(1)).alias("calls")))


def caller_influence(calls: DataFrame, damping: float = 0.85, tolerance: float = 0.001,
                     edges_per_part: int = EDGES_PER_PART,
                     max_broadcast: int = MAX_BROADCAST_SCORES) -> DataFrame:
    """(user_id, score): influence that numbers gain from influential callers.

    Each number hands ``damping`` of its score to the numbers it calls, by
    their shares of its calls; numbers that call nobody hand theirs to all
    alike. Scores average 1. All scores are computed again from the last ones
    until no score moves by more than ``tolerance`` of what everyone gets
    anyway, ``1 - damping``. Then no score is further than ``tolerance`` of
    itself from the exact solution, whatever the network looks like. Each
    round is written to the shared folder, so a lost executor costs one round.
    """
    pairs = materialize(call_edges(calls), "call-pairs")
    callers = pairs.groupBy("caller").agg(
        F.sum("calls").alias("made"), F.ceil(F.count(F.lit(1)) / edges_per_part).cast("int").alias("parts"))
    edges = materialize(
        pairs.join(callers, "caller").select(
            "caller", F.pmod(F.xxhash64("callee"), F.col("parts")).cast("int").alias("part"), "callee",
            (F.col("calls") / F.col("made")).alias("share")), "call-shares")
    numbers = pairs.select(F.explode(F.array("caller", "callee")).alias("caller")).distinct()
    scores = materialize(
        numbers.join(callers.select("caller", "parts"), "caller", "left")
        .select(F.col("caller").alias("user_id"), F.coalesce("parts", F.lit(0)).alias("parts"),
                F.lit(1.0).alias("score")), "influence")
    silent = F.coalesce(F.sum(F.when(F.col("parts") == 0, F.col("score"))), F.lit(0.0))
    count, sent, held = scores.agg(F.count(F.lit(1)), F.coalesce(F.sum("parts"), F.lit(0)), silent).first()
    spread_out = sent > max_broadcast
    if spread_out:
        # Edges stay where they are from round to round; only scores move.
        places = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        edges = edges.repartition(places, "caller", "part").persist(StorageLevel.DISK_ONLY)
    moved = float("inf") if count else 0.0
    while moved > tolerance * (1 - damping) / (1 + tolerance):
        given = scores.where("parts > 0").select(
            F.col("user_id").alias("caller"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "score")
        handed = edges.join(given.hint("shuffle_hash" if spread_out else "broadcast"), ["caller", "part"]).select(
            F.col("callee").alias("user_id"), F.lit(0).alias("parts"), F.lit(0.0).alias("before"),
            (F.col("share") * F.col("score")).alias("gained"))
        own = scores.select("user_id", "parts", F.col("score").alias("before"), F.lit(0.0).alias("gained"))
        summed = handed.union(own).groupBy("user_id").agg(
            F.max("parts").alias("parts"), F.max("before").alias("before"), F.sum("gained").alias("gained"))
        score = (1 - damping) + damping * (F.col("gained") + held / count)
        scores = materialize(summed.select("user_id", "parts", "before", score.alias("score")), "influence")
        moved, held = scores.agg(F.max(F.abs(F.col("score") - F.col("before"))), silent).first()
    if spread_out:
        edges.unpersist()
    return scores.select("user_id", "score")
