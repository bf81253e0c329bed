"""Sketch-based estimates stay within their stated error of the exact counts."""


from cellpulse.plans import calls, interests, usage


def test_peer_reach_estimates(spark, sf001):
    exact = calls.peer_reach(spark, sf001).select("peer_id", "callers")
    est = calls.approx_peer_reach(spark, sf001)
    joined = exact.join(est, "peer_id", "full").collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert abs(r.callers_est - r.callers) <= max(1, 0.05 * r.callers)
        if r.callers == 1:
            assert r.callers_est == 1


def test_item_reach_estimates(spark, odd):
    exact = usage.item_reach(spark, odd).select("item_code", "users")
    est = usage.approx_item_reach(spark, odd)
    joined = exact.join(est, "item_code", "full").collect()
    assert len(joined) == exact.count()
    for r in joined:
        assert abs(r.users_est - r.users) <= max(1, 0.05 * r.users)
        if r.users == 0:
            assert r.users_est == 0


def test_tagged_user_estimate(spark, sf001):
    exact = interests.tagged_user_count(spark, sf001).first().users
    est = interests.approx_tagged_user_count(spark, sf001).first().users_est
    assert abs(est - exact) <= max(1, 0.02 * exact)
