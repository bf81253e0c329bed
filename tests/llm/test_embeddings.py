"""Embedding groups and components against brute force."""

import numpy as np

from cellpulse.llm.components import connected_components
from cellpulse.llm.embeddings import possible_pairs, quantise, similarity_groups, unit_length

SCHEMA = "vec_id long, embedding array<float>, node int"


def test_links_equal_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(120, 16)).astype("f4")
    vectors[40:80] = vectors[:40] + random.normal(size=(40, 16)).astype("f4") * 0.2
    vectors[80:90] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1), (204, [], 1)]
    found = {r.vec_id: r for r in similarity_groups(spark.createDataFrame(rows + odd, SCHEMA), tile_rows=25).collect()}
    unit = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    group = np.arange(120)
    for _ in range(120):
        group = np.where(close, group, 999).min(axis=1)
    assert [found[i].n_links for i in range(120)] == (close.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(120)] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(200, 205))
    assert similarity_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_codes_never_miss_a_close_pair():
    random = np.random.default_rng(2)
    # Near the threshold on purpose, with a few entries that dominate and some extreme lengths.
    one = random.normal(size=(600, 24)) ** 3
    other = one + random.normal(size=one.shape) * np.abs(one).mean() * 0.4
    one[:5] *= 1e200
    other[5:9] *= 1e-200
    a, b = unit_length(one), unit_length(other)
    near = np.vstack([block for _, block in possible_pairs(quantise(a), quantise(b), 0.95)])
    close = a @ b.T >= 0.95
    assert close.sum() > 50 and not (close & ~near).any() and near.sum() < 2 * close.sum() + 50


def test_vectors_of_different_lengths_do_not_link(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0, 0.0], 1), (3, [2.0, 0.0], 1), (4, [1.0, 0.0], 1)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in
             similarity_groups(spark.createDataFrame(rows, SCHEMA), tile_rows=2).collect()}
    assert found == {1: (2, 1), 2: (0, 2), 3: (2, 1), 4: (2, 1)}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 40)]
    links = spark.createDataFrame([*chain, *star, *chain, (5, 5), (None, 3)], "a long, b long").repartition(7)
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 40)}
