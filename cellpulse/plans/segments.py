"""Segmentation jobs: item vectors, k-means centres, assignment and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import interests
from cellpulse.operators import segments as ops
from cellpulse.session import materialize, scratch_path
from cellpulse.sinks.text import write_cluster_members
from cellpulse.sources.tables import read_table

# The clustering settings of the segmentation run.
K = 10
MAX_ITER = 20
TOL = 0.01
MIN_VALUE = 10
DEFAULT_SEED = 42


def _dictionary(spark, folder):
    return read_table(spark, folder, "item_dictionary")


def item_index_map(spark: SparkSession, folder: str) -> DataFrame:
    return ops.item_index_map(_dictionary(spark, folder))


def user_item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One dense item vector per user over the whole dictionary."""
    net = read_table(spark, folder, "net_detail")
    return ops.user_item_vectors(interests.user_interest(net), _dictionary(spark, folder),
                                 min_value=MIN_VALUE)


def materialized_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """User vectors, written once in compact form: (user_id, entries, features).

    k-means passes over the vectors many times; the written table cuts the
    lineage back to the usage table, so a lost executor re-reads it instead
    of recomputing it. ``features`` is widened from the entries as it is read,
    and only where a query uses it.
    """
    dictionary = _dictionary(spark, folder)
    size = dictionary.count()
    net = read_table(spark, folder, "net_detail")
    entries = ops.user_item_entries(interests.user_interest(net), dictionary, MIN_VALUE)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = materialize(entries.repartition(parts), "user-entries")
    return stored.select("user_id", "entries", ops.dense_from_entries("entries", size).alias("features"))


def clustered(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> tuple[str, int]:
    """Run the clustering job into a new folder: ``(folder, iterations)``.

    It holds the fitted model as a table of centres (``centers``) and every user with
    their vector, cluster and distance, in one folder for each cluster (``users``).
    """
    root = scratch_path(spark, "clustering")
    vectors = materialized_vectors(spark, folder)
    centers, _, iterations = ops.fit_user_clusters(spark, vectors, k=K, max_iter=MAX_ITER, tol=TOL, seed=seed,
                                                   model_path=f"{root}/centers", entries="entries")
    assigned = ops.assign_entries(vectors, centers).hint("rebalance", "cluster_id")
    assigned.write.mode("errorifexists").partitionBy("cluster_id").parquet(f"{root}/users")
    return root, iterations


def _clustered_users(spark: SparkSession, root: str) -> DataFrame:
    """The written users, with their vectors in compact form and widened to the length of the centres."""
    return spark.read.parquet(f"{root}/users").select(
        "user_id", F.col("cluster_id").cast("int").alias("cluster_id"), "distance", "entries",
        _wide_vector(spark, root).alias("features"))


def _wide_vector(spark: SparkSession, root: str) -> Column:
    """``entries`` of a written user as a vector of the length of the centres."""
    return ops.dense_from_entries("entries", len(ops.load_centers(spark, f"{root}/centers").first().center))


def fit_user_clusters(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Centres of the run with their sizes, as the saved model holds them."""
    root, _ = clustered(spark, folder, seed)
    return ops.load_centers(spark, f"{root}/centers").select("cluster_id", "center", "size")


def cluster_users(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every user with a vector, their cluster and distance to its centre, read back from the run."""
    root, _ = clustered(spark, folder, seed)
    return _clustered_users(spark, root).select("user_id", "cluster_id", "distance")


def cluster_members_export(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each clustered user with their vector, read back from one folder for each cluster."""
    root, _ = clustered(spark, folder, seed)
    members = _clustered_users(spark, root).select("cluster_id", "user_id", "entries")
    write_cluster_members(members, f"{root}/members", _wide_vector(spark, root))
    return spark.read.parquet(f"{root}/members").select(
        F.col("cluster_id").cast("int").alias("cluster_id"), "user_id", "features")


def score_with_saved_model(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit and save a model, reload its centres and score every user with them."""
    model_path = scratch_path(spark, "kmeans-model")
    vectors = materialized_vectors(spark, folder)
    ops.fit_user_clusters(spark, vectors, k=K, max_iter=MAX_ITER, tol=TOL, seed=seed, model_path=model_path,
                          entries="entries")
    centers = ops.center_list(ops.load_centers(spark, model_path))
    return ops.assign_entries(vectors, centers).select("user_id", "cluster_id", "distance")


def segment_profiles(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Size, three top items and mean non-zero count of each segment."""
    root, _ = clustered(spark, folder, seed)
    return ops.segment_profiles(_clustered_users(spark, root), _dictionary(spark, folder))


def cluster_prefixed_records(spark: SparkSession, records: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cluster records whose element 0 is an id: it takes no part in any distance."""
    body = materialize(ops.without_prefix(records), "prefixed-records")
    centers, _, _ = ops.fit_user_clusters(spark, body, k=K, max_iter=MAX_ITER, tol=TOL, seed=seed)
    return ops.assign_clusters(body, centers).select("user_id", "cluster_id", "distance")


def missing_dictionary_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item codes in the interest data that the dictionary lacks, with the rows and users lost."""
    interest = interests.user_interest(read_table(spark, folder, "net_detail"))
    return ops.missing_items(interest, _dictionary(spark, folder))


def cluster_centers_saved(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Run the clustering job and read back its centres and what its users add up to."""
    root, iterations = clustered(spark, folder, seed)
    totals = (spark.read.parquet(f"{root}/users").groupBy("cluster_id")
              .agg(F.count(F.lit(1)).alias("users"), F.sum("distance").alias("distance_sum")))
    return (ops.load_centers(spark, f"{root}/centers").join(totals, "cluster_id")
            .select("cluster_id", "center", "users", "distance_sum", F.lit(iterations).alias("iterations")))


# ------------------------------------------------------------------ SQL oracles

ITEM_INDEX_MAP_SQL = "SELECT item_code, item_index, item_name FROM item_dictionary"

USER_ITEM_VECTORS_SQL = """
WITH d AS (SELECT item_code, item_index FROM item_dictionary),
n AS (SELECT (SELECT COUNT(*) FROM item_dictionary) AS size),
cells AS (
  SELECT u.user_id, d.item_index, MAX(u.total_count) AS v
  FROM net_detail u JOIN d ON u.item_code = d.item_code
  WHERE u.user_id IS NOT NULL GROUP BY 1, 2),
users AS (SELECT user_id, map_from_entries(list(struct_pack(k := item_index,
            v := CASE WHEN v > 10 THEN CAST(v AS DOUBLE) ELSE 0.0 END))) AS m
          FROM cells GROUP BY user_id)
SELECT user_id,
       list_transform(range(0, (SELECT size FROM n)), lambda i: COALESCE(m[i], 0.0)) AS features
FROM users
"""

MISSING_DICTIONARY_ITEMS_SQL = """
SELECT item_code, COUNT(*) AS rows, COUNT(DISTINCT user_id) AS users FROM net_detail
WHERE user_id IS NOT NULL AND item_code NOT IN (SELECT item_code FROM item_dictionary)
GROUP BY item_code
"""


def segment_users(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The whole segmentation run written under a new folder; users and clusters."""
    from cellpulse.plans.jobs import run_segmentation

    out_root = scratch_path(spark, "segmentation")
    return run_segmentation(spark, read_table(spark, folder, "net_detail"),
                            _dictionary(spark, folder), out_root, k=K, max_iter=MAX_ITER,
                            tol=TOL, seed=seed, min_value=MIN_VALUE)
