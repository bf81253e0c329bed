"""Segments: item vectors per user, k-means centres, and cluster assignment.

Cells ``(user, item_index, value)`` are shuffled once and widened into one
dense vector per user, so a user's group is bounded by the dictionary size.
Centres are fitted with MLlib's distributed k-means; assignment is a plain
column expression against the k centres (k x d doubles, the only thing that
travels from the Spark driver to the tasks).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellpulse.operators.common import sized_broadcast

# Dictionaries above this many items are joined with a shuffle instead.
MAX_BROADCAST_ITEMS = 5_000_000


def item_index_map(dictionary: DataFrame) -> DataFrame:
    """Each item code with its vector position; a repeated code fails the job."""
    grouped = dictionary.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("_n"), F.min("item_index").alias("item_index"),
        F.min("item_name").alias("item_name"))
    guard = F.when(F.col("_n") == 1, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("item code listed more than once: "), F.col("item_code"))))
    return grouped.where(guard).select("item_code", F.col("item_index").cast("int"), "item_name")


def index_items(interest: DataFrame, dictionary: DataFrame, value: str = "total_count") -> DataFrame:
    """``(user_id, item_index, value)`` cells; codes missing from the dictionary drop out."""
    lookup = sized_broadcast(item_index_map(dictionary).select("item_code", "item_index"),
                             MAX_BROADCAST_ITEMS)
    return interest.join(lookup, "item_code", "inner").select("user_id", "item_index",
                                                               F.col(value).alias("value"))


def missing_items(interest: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Item codes of interest rows that the dictionary lacks, with the rows and users lost."""
    lookup = sized_broadcast(dictionary.select("item_code"), MAX_BROADCAST_ITEMS)
    return (interest.join(lookup, "item_code", "left_anti")
            .groupBy("item_code")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")))


def user_item_entries(interest: DataFrame, dictionary: DataFrame,
                      min_value: float = 10) -> DataFrame:
    """Per user, the index-sorted ``(item_index, v)`` entries of their item vector.

    Per (user, item) the value is the largest non-NULL visit count (repeats
    are not summed); values not above ``min_value`` become 0.0. This is the
    compact form of the vectors: a user's group is bounded by the
    dictionary size and holds only the items the user has.
    """
    cells = index_items(interest.where(F.col("user_id").isNotNull()), dictionary)
    per_item = cells.groupBy("user_id", "item_index").agg(F.max("value").alias("value"))
    kept = F.when(F.col("value") > F.lit(min_value), F.col("value").cast("double")).otherwise(0.0)
    entries = per_item.select("user_id", F.struct("item_index", kept.alias("v")).alias("_e"))
    return entries.groupBy("user_id").agg(F.array_sort(F.collect_list("_e")).alias("entries"))


def user_item_vectors(interest: DataFrame, dictionary: DataFrame, min_value: float = 10,
                      size: int | None = None) -> DataFrame:
    """One dense vector per user over the whole dictionary.

    Items the user lacks are 0.0; users whose values are all zero keep
    their vector.
    """
    if size is None:
        size = dictionary.count()
    per_user = user_item_entries(interest, dictionary, min_value)
    return per_user.select("user_id", dense_from_entries("entries", size).alias("features"))


def dense_from_entries(entries, size: int):
    """A dense array<double> of ``size`` from index-sorted (item_index, v) entries.

    The fold appends the zeros before each entry and then the entry, so
    each user costs one pass over their few entries rather than one lookup
    per dictionary position.
    """
    filled = F.aggregate(
        entries, F.array().cast("array<double>"),
        lambda acc, e: F.concat(acc, F.array_repeat(F.lit(0.0), e["item_index"] - F.size(acc)),
                                F.array(e["v"])))
    return F.concat(filled, F.array_repeat(F.lit(0.0), F.lit(size) - F.size(filled)))


def fit_kmeans(vectors: DataFrame, k: int = 10, max_iter: int = 20, tol: float = 0.01,
               seed: int = 42, features: str = "features") -> KMeansModel:
    """Euclidean k-means with k random users as seeds, on unscaled features.

    Dense arrays become MLlib vectors; the assembler stores each in its
    smaller form (sparse for the typical mostly-zero user), which makes every
    distance computation proportional to the user's non-zero items.
    """
    dense = vectors.select(array_to_vector(F.col(features)).alias("_dense"))
    points = VectorAssembler(inputCols=["_dense"], outputCol="_vec").transform(dense)
    km = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, initMode="random",
                featuresCol="_vec", distanceMeasure="euclidean")
    return km.fit(points)


def model_centers(model: KMeansModel) -> list:
    return [[float(x) for x in c] for c in model.clusterCenters()]


def nearest_center_udf(centers: list):
    """A pandas UDF scoring vectors against fixed centres: (cluster_id, distance).

    Each Arrow batch becomes one matrix; distances to each of the k centres
    are exact Euclidean norms of the differences, and ``argmin`` keeps the
    first (lowest id) of equal minima. Only the k x d centres travel with
    the function.
    """
    c = np.asarray(centers, dtype="float64")

    @F.pandas_udf("struct<cluster_id:int,distance:double>")
    def nearest(features: pd.Series) -> pd.DataFrame:
        n = len(features)
        if n == 0 or len(c) == 0:
            return pd.DataFrame({"cluster_id": pd.Series([], dtype="int32"),
                                 "distance": pd.Series([], dtype="float64")})
        x = np.stack(features.to_numpy())
        dist = np.empty((n, len(c)))
        for j in range(len(c)):
            diff = x - c[j]
            dist[:, j] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
        best = dist.argmin(axis=1)
        return pd.DataFrame({"cluster_id": best.astype("int32"),
                             "distance": dist[np.arange(n), best]})

    return nearest


def assign_clusters(vectors: DataFrame, centers: list, features: str = "features",
                    keep_features: bool = False) -> DataFrame:
    """Nearest centre per row (ties to the lower id) and the Euclidean distance.

    Rows are scored where they are, in Arrow batches, with no join and no
    shuffle.
    """
    scored = nearest_center_udf(centers)(F.col(features))
    cols = ["user_id", scored["cluster_id"].alias("cluster_id"), scored["distance"].alias("distance")]
    if keep_features:
        cols.append(features)
    return vectors.select(*cols)


# Cells of the vectors that are widened at once to settle close calls.
CELLS_AT_ONCE = 1 << 22


def score_entries(entries: pa.Array, centers: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cluster, distance) of vectors given by their (item_index, v) entries.

    |x - c|² is |x|² + |c|² - 2 x·c, where only x's entries count; ``lengths`` holds
    the |c|². Where rounding could decide, between almost equal distances or next to a
    centre, the few vectors concerned are widened and compared exactly.
    """
    counts = pc.fill_null(pc.list_value_length(entries), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = entries.flatten()
    index = pc.struct_field(flat, "item_index").to_numpy(zero_copy_only=False)
    values = pc.struct_field(flat, "v").to_numpy(zero_copy_only=False)
    rows, n = np.repeat(np.arange(len(counts)), counts), len(counts)
    own = np.bincount(rows, values ** 2, n)
    apart = np.stack([own + length - 2 * np.bincount(rows, values * center[index], n)
                      for center, length in zip(centers, lengths)], axis=1)
    best = apart.argmin(axis=1)
    least, size = apart[np.arange(n), best], own + lengths.max()
    near = (apart <= (least + 1e-9 * size)[:, None]).sum(axis=1) > 1
    distance = np.sqrt(np.maximum(least, 0))
    unsure = np.flatnonzero(near | (least <= 1e-6 * size))
    step = max(1, CELLS_AT_ONCE // max(centers.shape[1], 1))
    for at in range(0, len(unsure), step):
        some = unsure[at:at + step]
        place = np.full(n, -1)
        place[some] = np.arange(len(some))
        held = place[rows] >= 0
        wide = np.zeros((len(some), centers.shape[1]))
        wide[place[rows[held]], index[held]] = values[held]
        exact = np.stack([np.sqrt(((wide - center) ** 2).sum(axis=1)) for center in centers], axis=1)
        best[some] = exact.argmin(axis=1)
        distance[some] = exact.min(axis=1)
    return best, distance


def assign_entries(vectors: DataFrame, centers: list, entries: str = "entries") -> DataFrame:
    """:func:`assign_clusters` for vectors in compact form, which stays in the result.

    The memory of a task depends on the items that its users have, not on the dictionary.
    """
    places = np.asarray(centers, dtype="float64")
    lengths = (places ** 2).sum(axis=1)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                best, distance = score_entries(batch.column(1), places, lengths)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(best.astype(np.int32)), pa.array(distance)],
                    [*batch.schema.names, "cluster_id", "distance"])

    rows = vectors.select("user_id", entries)
    return rows.mapInArrow(run, StructType([*rows.schema, *StructType.fromDDL("cluster_id int, distance double")]))


def entry_means(assigned: DataFrame, size: int, entries: str = "entries") -> dict:
    """:func:`member_means` for vectors in compact form: only entries are summed."""
    counts = {r.cluster_id: r["count"] for r in assigned.groupBy("cluster_id").count().collect()}
    sums = {c: np.zeros(size) for c in counts}
    cells = assigned.select("cluster_id", F.inline(entries)).groupBy("cluster_id", "item_index").agg(F.sum("v").alias("v"))
    for r in cells.collect():
        sums[r.cluster_id][r.item_index] = r.v
    return {c: ((sums[c] / n).tolist(), n) for c, n in counts.items()}


def member_means(spark: SparkSession, assigned: DataFrame, features: str = "features") -> dict:
    """Mean vector and member count of each cluster (k rows to the Spark driver)."""
    vec = array_to_vector(F.col(features))
    rows = (assigned.groupBy("cluster_id")
            .agg(Summarizer.mean(vec).alias("_mean"), F.count(F.lit(1)).alias("_n"))
            .select("cluster_id", vector_to_array("_mean").alias("_mean"), "_n")
            .collect())
    return {r["cluster_id"]: (list(r["_mean"]), r["_n"]) for r in rows}


def _max_shift(centers: list, means: dict) -> float:
    worst = 0.0
    for cid, (mean, _) in means.items():
        c = centers[cid]
        worst = max(worst, sum((a - b) ** 2 for a, b in zip(c, mean)) ** 0.5)
    return worst


def fit_user_clusters(spark: SparkSession, vectors: DataFrame, k: int = 10, max_iter: int = 20,
                      tol: float = 0.01, seed: int = 42, features: str = "features",
                      model_path: str | None = None, entries: str | None = None) -> tuple[list, list, int]:
    """Fit centres; return ``(centres, sizes, iterations)`` with empty clusters dropped.

    After MLlib stops early, each centre is checked against the mean of the
    users now nearest to it; if one is further than ``tol`` the centres are
    moved to those means, within the same iteration budget. Centres that
    attract no user are dropped and the rest renumbered in order, which
    keeps every assignment (ties still go to the lower id). The sizes come
    from the same pass that checked the final centres. The saved model is the
    table of these final centres. ``entries`` may name a column with the same
    vectors in compact form, which the checks then read instead.
    """
    model = fit_kmeans(vectors, k, max_iter, tol, seed, features)
    centers = model_centers(model)
    iterations = model.summary.numIter if model.hasSummary else max_iter
    while True:
        if entries:
            means = entry_means(assign_entries(vectors, centers, entries), len(centers[0]), entries)
        else:
            means = member_means(spark, assign_clusters(vectors, centers, features, keep_features=True), features)
        if iterations >= max_iter or _max_shift(centers, means) <= tol:
            break
        centers = [means[i][0] if i in means else c for i, c in enumerate(centers)]
        iterations += 1
    kept = [i for i in range(len(centers)) if i in means]
    centers, sizes = [centers[i] for i in kept], [means[i][1] for i in kept]
    if model_path:
        centers_table(spark, centers, sizes).write.mode("errorifexists").parquet(model_path)
    return centers, sizes, iterations


def centers_table(spark: SparkSession, centers: list, sizes: list) -> DataFrame:
    """``(cluster_id, center, size)`` for the fitted centres (k rows)."""
    rows = [(i, [float(x) for x in c], int(n)) for i, (c, n) in enumerate(zip(centers, sizes))]
    return spark.createDataFrame(rows, "cluster_id int, center array<double>, size bigint")


def load_centers(spark: SparkSession, model_path: str) -> DataFrame:
    """The centre table of a saved model: (cluster_id, center, size)."""
    return spark.read.parquet(model_path)


def center_list(centers: DataFrame) -> list:
    """The k centres of a centre table in the order of their ids."""
    return [list(r.center) for r in centers.orderBy("cluster_id").select("center").collect()]


def without_prefix(records: DataFrame, features: str = "features") -> DataFrame:
    """Drop element 0 (an id) from each record's vector before clustering."""
    rest = F.slice(F.col(features), 2, F.size(F.col(features)))
    return records.withColumn(features, rest)


def segment_profiles(assigned: DataFrame, dictionary: DataFrame, top: int = 3) -> DataFrame:
    """Per cluster: members, the ``top`` items by mean value, mean non-zero count.

    One aggregation per cluster gives the mean vector; its best positions
    are picked inside the row, so the plan is a single line from the
    assignment to the result.
    """
    vec = array_to_vector(F.col("features"))
    nonzero = F.size(F.filter("features", lambda x: x != 0.0))
    stats = (assigned.groupBy("cluster_id")
             .agg(F.count(F.lit(1)).alias("users"),
                  vector_to_array(Summarizer.mean(vec)).alias("_mean"),
                  F.avg(nonzero).alias("mean_nonzero")))
    ranked = F.slice(F.array_sort(F.transform(
        "_mean", lambda m, i: F.struct((-m).alias("k"), i.alias("item_index")))), 1, top)
    best = stats.select("cluster_id", "users", "mean_nonzero",
                        F.posexplode_outer(ranked).alias("_r", "_b"))
    codes = sized_broadcast(dictionary.select("item_index", "item_code"), MAX_BROADCAST_ITEMS)
    named = best.join(codes, F.col("_b.item_index") == codes["item_index"], "left")
    picked = F.when(F.col("item_code").isNotNull(), F.struct("_r", "item_code"))
    return (named.groupBy("cluster_id", "users", "mean_nonzero")
            .agg(F.transform(F.array_sort(F.collect_list(picked)), lambda s: s["item_code"])
                 .alias("top_items"))
            .select("cluster_id", "users", "top_items", "mean_nonzero"))
