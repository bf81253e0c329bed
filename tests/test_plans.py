"""Physical plans: shuffles, partial aggregation, broadcasts and no Python on rows."""

import re

import pytest

from cellpulse.plans import calls, interests, mobility, segments, subscribers, usage


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan):
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", plan))


def test_call_detail_is_one_shuffle_after_partial_aggregation(spark, odd):
    plan = _plan(calls.call_detail(spark, odd))
    assert _shuffles(plan) == 1
    assert "partial_sum" in plan and "partial_count" in plan


def test_usage_totals_is_one_shuffle(spark, odd):
    plan = _plan(usage.usage_totals(spark, odd))
    assert _shuffles(plan) == 1
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,netdata)]" in plan


def test_scans_read_only_needed_columns(spark, odd):
    plan = _plan(calls.peer_reach(spark, odd))
    assert "ReadSchema: struct<from_id:bigint,to_id:bigint>" in plan


def test_sketches_merge_before_the_shuffle(spark, odd):
    plan = _plan(calls.approx_peer_reach(spark, odd))
    assert "partial_hll_sketch_agg" in plan


def test_global_top_n_keeps_n_rows_per_task(spark, odd):
    assert "TakeOrderedAndProject" in _plan(usage.heavy_users(spark, odd))


def test_item_vectors_broadcast_the_dictionary(spark, odd):
    assert "BroadcastHashJoin" in _plan(segments.user_item_vectors(spark, odd))


def test_overview_joins_come_after_per_user_aggregation(spark, odd):
    plan = _plan(subscribers.subscriber_overview(spark, odd))
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
    assert plan.count("partial_count") >= 3


@pytest.mark.parametrize("query", [calls.call_detail, usage.usage_totals, interests.merge_interest_tags,
                                   mobility.travel_modes, mobility.annotated_trajectories,
                                   subscribers.decode_consume, usage.vip_usage_summary])
def test_no_python_runs_on_rows(spark, odd, query):
    plan = _plan(query(spark, odd))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
