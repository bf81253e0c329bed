"""Connected components of a large link graph, found on the cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.session import materialize


def local_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of a small set of links and the smallest node each can reach."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        # Lower the roots themselves too, so whole trees are hooked at once.
        for side in (a, b):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        while True:
            jumped = new[new]
            if np.array_equal(jumped, new):
                break
            new = jumped
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def _contract(batches):
    """Replace the links of a batch by one link from each node to its local root."""
    for batch in batches:
        if batch.num_rows:
            nodes, roots = local_roots(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            away = nodes != roots
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[away]), pa.array(roots[away])], ["node", "low"])


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked node and the smallest node it can reach: (node, component).

    Links are rewired until every component is a star around its smallest
    node: all larger neighbours of a node move to the node's smallest
    neighbour, then all smaller ones do. The number of rounds grows with the
    logarithm of the longest chain, a round is two aggregations and joins,
    and each round is written to the shared folder, so a lost executor costs
    one round at most. Null ends and self links are ignored; repeated links
    do no harm; an empty table gives an empty result.
    """
    pairs = (links.select(F.greatest(left, right).cast("long").alias("node"),
                          F.least(left, right).cast("long").alias("low"))
             .where(f"{left} is not null and {right} is not null").where("node > low"))
    star = materialize(pairs.mapInArrow(_contract, "node long, low long").distinct(), "links")
    while True:
        again = star.select(F.col("low").alias("node")).distinct().join(star, "node", "left_semi")
        several = star.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        if again.select("node").union(several.select("node")).isEmpty():
            return star.select("node", F.col("low").alias("component"))
        both = star.union(star.select("low", "node"))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        outer = (both.where("low > node").join(least, "node")
                 .select(F.col("low").alias("node"), F.col("least").alias("low"))
                 .where("node > low").distinct())
        least = outer.groupBy("node").agg(F.min("low").alias("least"))
        inner = (outer.join(least, "node").where("low > least")
                 .select(F.col("low").alias("node"), F.col("least").alias("low")))
        star = materialize(inner.union(least.select("node", "least")).distinct(), "links")
