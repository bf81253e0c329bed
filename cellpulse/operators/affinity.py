"""Which content items share their users, and what that recommends to each user.

Every pair of items that one user has counts once for that user. Pairs are
counted where they arise and only the counts are shuffled. The items of a user
with very many are held in small blocks and blocks are paired, so that such a
user becomes many equal pieces of work that any task can take.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.text import parse_int
from cellpulse.operators.common import sized_broadcast, top_n
from cellpulse.session import materialize

# Items of one user that are held together at most.
BLOCK_ITEMS = 256
# Pairs of such blocks that one task counts, on average: a few seconds of work.
TASK_BLOCKS = 1_000
MAX_BROADCAST_ITEMS = 2_000_000
# Rows of either table that a task scoring recommendations holds, on average at most.
SCORED_ROWS = 2_000_000


def user_items(net: DataFrame) -> DataFrame:
    """(user_id, items): each user's distinct items as sorted numbers; rows without user or number are left out."""
    rows = net.select("user_id", parse_int("item_code").alias("item"))
    # Repeated rows go first: gathering them as sets would sort them all.
    return (rows.where("user_id is not null and item is not null").distinct()
            .groupBy("user_id").agg(F.sort_array(F.collect_list("item")).alias("items")))


def shared_users(uses: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(item_a, item_b, users_both) for all pairs a < b that some user has.

    ``uses`` comes from :func:`user_items`. Users with more than ``block_items`` items are
    cut into blocks, whose pairs are dealt out; all others are paired where they are read.
    """
    few = F.size("items") <= block_items
    whole = uses.where(few).select("items", F.col("items").alias("with_items"))
    cut = F.expr(f"transform(sequence(1, size(items), {block_items}), start -> slice(items, start, {block_items}))")
    blocks = uses.where(~few).select("user_id", F.posexplode(cut).alias("block", "items"))
    other = blocks.toDF("user_id", "with_block", "with_items")
    # Dealt out evenly, as one user's blocks may be most of the work, which their bytes don't show.
    held = F.ceil(F.size("items") / block_items)
    work = uses.where(~few).agg(F.sum(held * (held + 1) / 2)).first()[0] or 1
    dealt = (blocks.join(other, "user_id").where("block <= with_block")
             .repartition(-(-int(work) // TASK_BLOCKS), "user_id", "block", "with_block").select("items", "with_items"))
    pairs = whole.union(dealt).select("with_items", F.explode("items").alias("item_a")).select(
        "item_a", F.explode("with_items").alias("item_b"))
    return pairs.where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("users_both"))


def item_affinity(net: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Per pair of items with a common user: users of each and of both, and how far they overlap.

    ``overlap`` is the part of all users of either item that use both.
    """
    return _affinity(materialize(user_items(net), "user-items"), block_items)


def _affinity(uses: DataFrame, block_items: int) -> DataFrame:
    reach = uses.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("users"))
    reach = materialize(reach, "item-users")
    both = shared_users(uses, block_items)
    lookup = sized_broadcast(reach, MAX_BROADCAST_ITEMS)
    for side in ("a", "b"):
        both = both.join(lookup.select(F.col("item").alias(f"item_{side}"), F.col("users").alias(f"users_{side}")),
                         f"item_{side}")
    either = F.col("users_a") + F.col("users_b") - F.col("users_both")
    return both.select("item_a", "item_b", "users_a", "users_b", "users_both",
                       (F.col("users_both") / either).alias("overlap"))


def _best_unused(per_user: int):
    """Scores some users on some items: the best ``per_user`` of these items for each user."""
    def run(uses: pa.Table, near: pa.Table) -> pa.Table:
        near = near.sort_by("item")
        item, closeness = near["item"].to_numpy(), near["closeness"].to_numpy()
        codes, column = np.unique(near["item_code"].to_numpy(), return_inverse=True)
        used = pc.list_flatten(uses["items"]).to_numpy()
        end = np.cumsum(pc.list_value_length(uses["items"]).to_numpy())
        own, scored = np.searchsorted(codes, used), np.isin(used, codes)
        first, last = np.searchsorted(item, used), np.searchsorted(item, used, "right")
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64))]
        for user, a, b in zip(uses["user_id"].to_numpy(), np.append(0, end[:-1]), end):
            score = np.zeros(len(codes), np.int64)
            for low, high in zip(first[a:b], last[a:b]):
                score[column[low:high]] += closeness[low:high]
            score[own[a:b][scored[a:b]]] = 0
            # Everything that ties with the last place stays until the codes decide.
            least = np.partition(score, -per_user)[-per_user] if len(score) > per_user else 1
            best = np.flatnonzero(score >= max(least, 1))
            best = best[np.lexsort((codes[best], -score[best]))][:per_user]
            found.append((np.full(len(best), user), codes[best], score[best]))
        return pa.table([np.concatenate(part) for part in zip(*found)], ["user_id", "item_code", "score"])
    return run


def scoring_parts(used: int, close: int, tasks: int, scored_rows: int = SCORED_ROWS) -> tuple[int, int]:
    """Into how many parts users, and blocks recommended items, are dealt to be scored.

    ``used`` counts the items of all users and ``close`` the rows of close items. Each
    part of the users gets a copy of the close items and each block a copy of the
    users' items, so parts are only added while the first copies are no more than the second.
    """
    blocks = max(1, -(-close // scored_rows))
    parts = min(max(tasks, -(-used // scored_rows)), -(-used * blocks // max(1, close)))
    return max(1, parts), blocks


def item_recommendations(net: DataFrame, per_user: int = 10, scored_rows: int = SCORED_ROWS) -> DataFrame:
    """(user_id, rank, item_code, score): the unused items closest to those a user has.

    The closeness of two items is the part of their users that use both, in
    millionths rounded down. An item's score is its closeness to all items of
    the user together; equal scores rank by item code. Users and recommended
    items are dealt into parts, so that a task scores some users on some items
    and only passes on the best of them.
    """
    uses = materialize(user_items(net), "user-items")
    pairs = (_affinity(uses, BLOCK_ITEMS).withColumn("either", F.expr("users_a + users_b - users_both"))
             .withColumn("closeness", F.expr("users_both * 1000000 div either")).where("closeness > 0"))
    near = materialize(pairs.selectExpr("stack(2, item_a, item_b, closeness, item_b, item_a, closeness)"
                                        " as (item, item_code, closeness)"), "close-items")
    used = uses.agg(F.coalesce(F.sum(F.size("items")), F.lit(0))).first()[0]
    tasks = int(net.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts, blocks = scoring_parts(used, near.count(), tasks, scored_rows)

    def dealt(rows: DataFrame, own: str, key: str, n: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("part", "block"))

    scores = dealt(uses, "part", "user_id", parts, "block", blocks).cogroup(
        dealt(near, "block", "item_code", blocks, "part", parts)).applyInArrow(
        _best_unused(per_user), "user_id long, item_code int, score long")
    return top_n(scores, ["user_id"], [F.desc("score"), "item_code"], per_user).select(
        "user_id", "rank", "item_code", "score")
