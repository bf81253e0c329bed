"""Influence scores against a direct solution, and shared users against brute force."""

import itertools
import random

import numpy as np
import pytest

from cellpulse.operators.affinity import item_affinity, item_recommendations, scoring_parts
from cellpulse.operators.network import caller_influence


def exact_scores(calls):
    calls = [(a, b) for a, b in calls if b is not None and a != b]
    ids = sorted({n for pair in calls for n in pair})
    place = {n: i for i, n in enumerate(ids)}
    counts = np.zeros((len(ids), len(ids)))
    for a, b in calls:
        counts[place[b], place[a]] += 1
    made = counts.sum(axis=0)
    shares = np.where(made > 0, counts / np.maximum(made, 1), 1 / len(ids))
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - 0.85 * shares, np.full(len(ids), 0.15))))


@pytest.mark.parametrize("options", [{}, {"edges_per_part": 7, "max_broadcast": 0}])
def test_scores_equal_the_direct_solution(spark, options):
    draw = random.Random(8)
    # A service line that everyone calls and that calls many, a closed pair, a chain and silent numbers.
    calls = [(draw.randint(1, 80), draw.randint(1, 110)) for _ in range(600)]
    calls += [(i, 500) for i in range(1, 80)] + [(500, i) for i in range(1, 60)]
    calls += [(601, 602), (602, 601)] * 5 + [(i, i + 1) for i in range(700, 712)] + [(3, None), (900, 900)]
    expected = exact_scores(calls)
    frame = spark.createDataFrame(calls * 2, "from_id long, to_id long")
    found = {r.user_id: r.score for r in caller_influence(frame, **options).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[n] / expected[n] - 1) < 0.001 for n in expected)
    assert np.mean(list(found.values())) == pytest.approx(1)


def test_scores_of_many_numbers_are_not_broadcast(spark):
    # Everyone in a ring of calls has the score 1; no table above 1 MB may pass through the Spark driver.
    ring = spark.range(30_000).selectExpr("id as from_id", "(id + 1) % 30000 as to_id")
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.maxBroadcastTableSize": "1m"}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        scores = caller_influence(ring)
        assert scores.count() == scores.where("abs(score - 1) < 0.001").count() == 30_000
    finally:
        for name in limits:
            spark.conf.unset(name)


def test_no_calls_give_no_scores(spark):
    assert caller_influence(spark.createDataFrame([(1, None), (2, 2)], "from_id long, to_id long")).count() == 0


@pytest.mark.parametrize("block_items", [3, 256])
def test_shared_users_equal_brute_force(spark, block_items):
    draw = random.Random(5)
    uses = [(draw.randint(1, 30), draw.randint(1, 25)) for _ in range(200)] + [(99, i) for i in range(1, 26)]
    rows = [(u, f"{'0' * (i % 2)}{i}") for u, i in uses] + [(None, "7"), (5, "x"), (5, None), (5, "99999999999")]
    held = {i: {u for u, j in uses if j == i} for _, i in uses}
    expected = {(a, b): (len(held[a]), len(held[b]), len(held[a] & held[b]))
                for a, b in itertools.combinations(sorted(held), 2) if held[a] & held[b]}
    found = item_affinity(spark.createDataFrame(rows, "user_id long, item_code string"), block_items).collect()
    assert {(r.item_a, r.item_b): (r.users_a, r.users_b, r.users_both) for r in found} == expected
    assert len(found) == len(expected)
    assert all(r.overlap == r.users_both / (r.users_a + r.users_b - r.users_both) for r in found)


def test_items_of_ordinary_users_are_not_shuffled_again(spark):
    rows = spark.range(600).selectExpr("id % 60 as user_id", "cast(id % 7 * (id % 11) as string) as item_code")
    found = item_affinity(rows)
    assert found.collect()
    run = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # Only the counts of pairs are.
    assert run.count("Exchange hashpartitioning") == 1 and "Exchange RoundRobin" not in run


@pytest.mark.parametrize("scored_rows", [40, 2_000_000])
def test_recommendations_equal_brute_force(spark, scored_rows):
    draw = random.Random(6)
    uses = {(draw.randint(1, 40), draw.randint(1, 30)) for _ in range(220)} | {(99, i) for i in range(1, 31)}
    uses |= {(200, 77), (201, 5)}
    users = {i: {u for u, j in uses if j == i} for _, i in uses}
    expected = set()
    for user in {u for u, _ in uses}:
        own = {i for i in users if user in users[i]}
        score = {j: sum(1_000_000 * len(users[i] & users[j]) // len(users[i] | users[j]) for i in own)
                 for j in users.keys() - own}
        best = sorted((-s, j) for j, s in score.items() if s > 0)[:10]
        expected |= {(user, rank, j, -s) for rank, (s, j) in enumerate(best, 1)}
    rows = [(u, str(i)) for u, i in uses] * 2 + [(None, "3"), (4, "x")]
    found = item_recommendations(spark.createDataFrame(rows, "user_id long, item_code string"),
                                 scored_rows=scored_rows).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("used, close", [
    (0, 0), (5, 900), (1_200_000, 400_000), (50_000_000, 30), (70_000_000, 9_000_000)])
def test_copies_of_close_items_stay_fewer_than_the_items_they_score(used, close):
    parts, blocks = scoring_parts(used, close, tasks=200)
    assert (parts - 1) * close <= used * blocks
    # No task holds more than its share of either table.
    assert used <= parts * 2_000_000 and close <= blocks * 2_000_000


def test_recommendations_without_close_items(spark):
    for rows in ([], [(None, "3"), (4, "x")], [(1, "5"), (1, "05"), (2, "6")]):
        assert item_recommendations(spark.createDataFrame(rows, "user_id long, item_code string")).count() == 0
