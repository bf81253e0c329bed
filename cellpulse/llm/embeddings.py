"""Near-duplicate embeddings by cosine similarity, complete and exact.

Distinct vectors are packed into tiles of 8-bit codes. Two tiles are compared
by one product of their codes. Each vector's quantisation error is known
exactly, so the product bounds every cosine. Only vectors with a possible
partner in the other tile are then fetched whole, and only pairs that may reach
the threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.components import connected_components, local_roots
from cellpulse.session import materialize

TILE_ROWS = 8192
# Pairs of tiles beyond this number share tasks.
MOST_TASKS = 20_000
PAIRS_AT_ONCE = 1 << 16
# Covers rounding in the single-precision product of the codes.
ROUNDING = 1e-4


def unit_length(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, scaled to length 1; very large and very small ones too."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, and the length of what was rounded away."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def possible_pairs(one: tuple, other: tuple, threshold: float):
    """Blocks (start, near): whether one[start + i] and other[j] may reach the threshold, by their codes."""
    (a, a_scale, a_error), (b, b_scale, b_error) = one, other
    # |x.y - qx.qy| <= |x - qx| (1 + |y - qy|) + |y - qy|, added as two more dimensions.
    slack = a_error * (1 + b_error.max())
    left = np.column_stack([a * a_scale[:, None], slack, np.ones(len(a))]).astype(np.float32)
    right = np.column_stack([b * b_scale[:, None], np.ones(len(b)), b_error]).astype(np.float32)
    for start in range(0, len(left), 512):
        yield start, left[start:start + 512] @ right.T >= threshold - ROUNDING


def similar_pairs(one: np.ndarray, other: np.ndarray, threshold: float):
    """Blocks of positions (i, j) with cosine(one[i], other[j]) >= threshold."""
    one, other = unit_length(one), unit_length(other)
    for start, near in possible_pairs(quantise(one), quantise(other), threshold):
        i, j = np.nonzero(near)
        for at in range(0, len(i), PAIRS_AT_ONCE):
            p, q = i[at:at + PAIRS_AT_ONCE] + start, j[at:at + PAIRS_AT_ONCE]
            close = np.einsum("ij,ij->i", one[p], other[q]) >= threshold
            yield p[close], q[close]


def _vector_bytes(kind: str):
    """Each usable vector as bytes; null for null, zero or non-finite ones."""
    def run(batches):
        for batch in batches:
            vectors = [np.array(v, kind) if v and None not in v else None
                       for v in batch.column("vector").to_pylist()]
            kept = [v.tobytes() if v is not None and np.isfinite(v).all() and v.any() else None
                    for v in vectors]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary())],
                                             ["id", "vector"])
    return run


def similarity_groups(vectors: DataFrame, key: str = "vec_id", column: str = "embedding",
                      threshold: float = 0.95, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(key, n_links, component_id): links at ``threshold`` or more, and their components.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest key reachable. Vectors that are null, zero or hold null or
    non-finite components link with nothing, and neither do vectors of
    different lengths. Equal vectors are compared once, whatever their number.
    Keys are expected to be unique; the work grows with the square of the
    number of distinct vectors.
    """
    kind = "f4" if "float" in vectors.schema[column].dataType.simpleString() else "f8"
    rows = materialize(vectors.select(F.col(key).cast("long").alias("id"), F.col(column).alias("vector"))
                       .mapInArrow(_vector_bytes(kind), "id long, vector binary"), "vectors")
    distinct = materialize(rows.where("vector is not null").groupBy("vector")
                           .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct")
    tiles = max(1, -(-distinct.count() // tile_rows))

    def pack(batches):
        for batch in batches:
            data = batch.to_pandas()
            for (tile, _), part in data.groupby(["tile", data["vector"].str.len()]):
                for at in range(0, len(part), tile_rows):
                    some = part.iloc[at:at + tile_rows]
                    whole = np.frombuffer(b"".join(some["vector"]), kind).reshape(len(some), -1)
                    sides = [some["node"].to_numpy(), *quantise(unit_length(whole))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tile], pa.int32()), *[pa.array([part.tobytes()], pa.binary()) for part in sides]],
                        ["tile", "nodes", "codes", "scales", "errors"])

    packed = materialize(
        distinct.select("node", "vector", F.pmod(F.xxhash64("node"), F.lit(tiles)).cast("int").alias("tile"))
        .repartition(tiles, "tile")
        .mapInArrow(pack, "tile int, nodes binary, codes binary, scales binary, errors binary"), "tiles")

    def with_partner(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """The vectors of two tiles that may have a partner in the other one."""
        first, second = (k.as_py() for k in key)
        parts = []
        for row in table.to_pylist():
            nodes, scales, errors = (np.frombuffer(row[c], t) for c, t in
                                     (("nodes", np.int64), ("scales", np.float64), ("errors", np.float64)))
            codes = np.frombuffer(row["codes"], np.int8).reshape(len(nodes), -1)
            parts.append((row["tile"], nodes, (codes, scales, errors), np.zeros(len(nodes), bool)))
        for tile, nodes, codes, found in parts:
            for other, other_nodes, other_codes, other_found in parts:
                if (tile, other) != (first, second) or codes[0].shape[1] != other_codes[0].shape[1]:
                    continue
                for start, near in possible_pairs(codes, other_codes, threshold):
                    if nodes is other_nodes:
                        np.fill_diagonal(near[:, start:], False)
                    found[start:start + len(near)] |= near.any(axis=1)
                    other_found |= near.any(axis=0)
        tile = np.concatenate([np.full(found.sum(), tile, np.int32) for tile, _, _, found in parts])
        node = np.concatenate([nodes[found] for _, nodes, _, found in parts])
        return pa.table([np.full_like(tile, first), np.full_like(tile, second), tile, node], ["a", "b", "tile", "node"])

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Links and local groups of the vectors that two tiles were asked for."""
        a_tile, b_tile = key[0].as_py(), key[1].as_py()
        tile = table["tile"].to_numpy()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        whole = np.frombuffer(b"".join(table["vector"].to_pylist()), kind).reshape(len(node), -1)
        a, b = np.flatnonzero(tile == a_tile), np.flatnonzero(tile == b_tile)
        links = np.zeros(len(node), np.int64)
        nodes, roots = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for p, q in similar_pairs(whole[a], whole[b], threshold) if len(a) and len(b) else ():
            p, q = a[p], b[q]
            if a_tile == b_tile:
                p, q = p[p != q], q[p != q]
            else:
                np.add.at(links, q, copies[p])
            np.add.at(links, p, copies[q])
            nodes, roots = local_roots(np.append(nodes, node[p]), np.append(roots, node[q]))
        held = np.flatnonzero(links)
        return pa.table([np.append(node[held], nodes), np.append(links[held], np.zeros(len(nodes), np.int64)),
                         np.append(node[held], roots)], ["node", "links", "root"])

    # Each tile goes to every pair of tiles that it is part of.
    tasks = min(tiles * (tiles + 1) // 2, MOST_TASKS)
    meets = packed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).select(
        F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), *packed.columns)
    asked = materialize(meets.repartition(tasks, "a", "b").groupBy("a", "b").applyInArrow(
        with_partner, "a int, b int, tile int, node long"), "possible")
    whole = asked.join(distinct, "node").withColumn("bytes", F.length("vector"))
    found = materialize(whole.repartition(tasks, "a", "b").groupBy("a", "b", "bytes").applyInArrow(
        compare, "node long, links long, root long"), "similar")
    direct = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("node != root"), "node", "root")
    named = (distinct.join(direct, "node", "left").join(groups, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "node").alias("component")))
    return rows.join(named, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))


def embedding_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table; the vector with the smallest id is kept."""
    found = similarity_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
