"""Segments: vectors, k-means on separated blobs, assignment and saved models."""

# The raw lines, ids, phone numbers, tags and amounts built in this file are made up
# for the test; the malformed ones are malformed on purpose.

import random

import numpy as np
from pyspark.sql import functions as F

from cellpulse.operators import segments as ops
from cellpulse.plans import segments as plans

NET_SCHEMA = "user_id long, item_code string, total_count long"
DICT_SCHEMA = "item_index int, item_code string, item_name string"


def test_vectors_worked_example(spark):
    dictionary = spark.createDataFrame([(0, "0204", "a"), (1, "0101", "b"), (2, "0300", "c")],
                                       DICT_SCHEMA)
    interest = spark.createDataFrame([(1, "0204", 26), (1, "0204", 12), (1, "0101", 10),
                                      (1, "0300", 11), (2, "0101", 3), (3, "204", 50),
                                      (None, "0204", 99)], NET_SCHEMA)
    got = {r.user_id: r.features for r in ops.user_item_vectors(interest, dictionary).collect()}
    assert got == {1: [26.0, 0.0, 11.0], 2: [0.0, 0.0, 0.0]}
    low = {r.user_id: r.features
           for r in ops.user_item_vectors(interest, dictionary, min_value=0).collect()}
    assert low == {1: [26.0, 10.0, 11.0], 2: [0.0, 3.0, 0.0]}
    missing = ops.missing_items(interest, dictionary).collect()
    assert [(r.item_code, r.rows) for r in missing] == [("204", 1)]


def test_repeated_item_code_fails(spark):
    import pytest

    dictionary = spark.createDataFrame([(0, "0204", "a"), (1, "0204", "b")], DICT_SCHEMA)
    with pytest.raises(Exception):
        ops.item_index_map(dictionary).collect()


def _blobs(spark, per=40):
    rng = random.Random(7)
    centres = [(0.0, 0.0), (100.0, 0.0), (0.0, 100.0)]
    rows = []
    uid = 0
    for cx, cy in centres:
        for _ in range(per):
            rows.append((uid, [cx + rng.uniform(-1, 1), cy + rng.uniform(-1, 1)]))
            uid += 1
    return spark.createDataFrame(rows, "user_id long, features array<double>"), per


def test_kmeans_recovers_blobs(spark):
    vectors, per = _blobs(spark)
    centers, sizes, iterations = ops.fit_user_clusters(spark, vectors, k=3, max_iter=20, tol=0.01,
                                                       seed=1)
    assert sorted(sizes) == [per, per, per]
    assigned = ops.assign_clusters(vectors, centers)
    groups = assigned.groupBy("cluster_id").agg(F.collect_set(F.floor(F.col("user_id") / per))
                                                .alias("blobs")).collect()
    assert sorted(len(g.blobs) for g in groups) == [1, 1, 1]
    means = ops.member_means(spark, ops.assign_clusters(vectors, centers, keep_features=True))
    for cid, (mean, _) in means.items():
        assert sum((a - b) ** 2 for a, b in zip(centers[cid], mean)) ** 0.5 <= 0.01 or iterations >= 20


def test_assignment_ties_go_to_lower_id(spark):
    vectors = spark.createDataFrame([(1, [0.0, 0.0]), (2, [3.0, 4.0])],
                                    "user_id long, features array<double>")
    rows = {r.user_id: (r.cluster_id, r.distance)
            for r in ops.assign_clusters(vectors, [[1.0, 0.0], [-1.0, 0.0], [3.0, 4.0]]).collect()}
    assert rows == {1: (0, 1.0), 2: (2, 0.0)}


def test_saved_model_holds_the_centres_that_were_returned(spark, scratch):
    # Two places for five centres: some clusters stay empty and are dropped.
    vectors = spark.createDataFrame([(i, [float(i % 2), 0.0]) for i in range(40)],
                                    "user_id long, features array<double>")
    centers, sizes, _ = ops.fit_user_clusters(spark, vectors, k=5, seed=2, model_path=f"{scratch}/model")
    saved = ops.load_centers(spark, f"{scratch}/model")
    assert ops.center_list(saved) == centers and len(centers) == 2
    assert sorted(r["size"] for r in saved.collect()) == sorted(sizes) == [20, 20]


def test_prefix_is_ignored(spark):
    vectors, _ = _blobs(spark)
    records = vectors.select("user_id", F.concat(F.array((F.col("user_id") * 1000.0)), "features")
                             .alias("features"))
    body = ops.without_prefix(records)
    assert body.first().features == vectors.first().features


def test_profiles(spark):
    dictionary = spark.createDataFrame([(0, "a", "x"), (1, "b", "y"), (2, "c", "z"), (3, "d", "w")],
                                       DICT_SCHEMA)
    assigned = spark.createDataFrame([(0, 1, [0.0, 5.0, 5.0, 1.0]), (0, 2, [0.0, 5.0, 5.0, 0.0]),
                                      (1, 3, [9.0, 0.0, 0.0, 0.0])],
                                     "cluster_id int, user_id long, features array<double>")
    rows = {r.cluster_id: r for r in ops.segment_profiles(assigned, dictionary).collect()}
    assert rows[0].users == 2 and rows[0].top_items == ["b", "c", "d"]
    assert rows[0].mean_nonzero == 2.5
    assert rows[1].top_items == ["a", "b", "c"]


def test_compact_vectors_score_like_dense_ones(spark, odd):
    vectors = plans.materialized_vectors(spark, odd)
    size = vectors.selectExpr("size(features) as n").first().n
    some = [r.features for r in vectors.where("exists(features, x -> x > 0)").orderBy("user_id").limit(6).collect()]
    # Users stand on some centres, and two centres are alike.
    centers = [*some, some[0], [0.5] * size, [0.0] * size]
    dense = {r.user_id: (r.cluster_id, r.distance) for r in ops.assign_clusters(vectors, centers).collect()}
    compact = {r.user_id: (r.cluster_id, r.distance) for r in ops.assign_entries(vectors, centers).collect()}
    assert {u: c for u, (c, _) in compact.items()} == {u: c for u, (c, _) in dense.items()}
    assert all(abs(compact[u][1] - d) <= 1e-9 * (1 + d) for u, (_, d) in dense.items())
    means = ops.entry_means(ops.assign_entries(vectors, centers), size)
    other = ops.member_means(spark, ops.assign_clusters(vectors, centers, keep_features=True))
    assert means.keys() == other.keys()
    assert all(means[c][1] == other[c][1] and np.allclose(means[c][0], other[c][0]) for c in means)


def test_written_centres_explain_every_assignment(spark, odd):
    root, iterations = plans.clustered(spark, odd)
    centers = np.array(ops.center_list(ops.load_centers(spark, f"{root}/centers")))
    rows = plans.materialized_vectors(spark, odd).join(
        spark.read.parquet(f"{root}/users").select("user_id", "cluster_id", "distance"), "user_id").collect()
    assert len(rows) == spark.read.parquet(f"{root}/users").count() > 0
    apart = np.array([np.linalg.norm(centers - r.features, axis=1) for r in rows])
    assert [r.cluster_id for r in rows] == apart.argmin(axis=1).tolist()
    assert np.allclose([r.distance for r in rows], apart.min(axis=1))
    assert iterations <= plans.MAX_ITER
