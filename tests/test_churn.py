"""The churn forecast on made-up habits, and its indifference to what comes later."""

import random

import pytest

from cellpulse.functions.times import MS_PER_DAY
from cellpulse.operators.churn import churn_forecast

NOW = 30 * MS_PER_DAY
CALLS, TEXTS = "from_id long, call_time long", "user_id long, text_time long"
SPENDING, PROFILES = "user_id long, consume_time long", "user_id long, pack string, vip_level string, ol_days int"


def forecast(spark, calls, texts=(), spending=(), profiles=()):
    tables = [spark.createDataFrame(list(rows), schema) for rows, schema in
              ((calls, CALLS), (texts, TEXTS), (spending, SPENDING), (profiles, PROFILES))]
    rows = churn_forecast(*tables, NOW).collect()
    found = {r.user_id: r.p_silent for r in rows}
    assert len(found) == len(rows) and all(0 <= p <= 1 for p in found.values())
    return found


def test_frequent_callers_stay(spark):
    draw = random.Random(3)
    # Odd numbers call every other day, even ones about every twelfth.
    habits = [(u, int((day + draw.random()) * MS_PER_DAY)) for u in range(400) for day in range(37)
              if draw.random() < (0.5 if u % 2 else 0.08)]
    earlier = [row for row in habits if row[1] < NOW]
    odd = dict(texts=[(1000, 3 * MS_PER_DAY), (1001, None)], spending=[(1002, 5), (3, None)],
               profiles=[(1, None, None, None), (1, "a", "V1", 90), (5, "a", "V1", -1)])
    found = forecast(spark, earlier + [(7, None)], **odd)
    assert found.keys() == {u for u, _ in earlier} | {1000}
    assert forecast(spark, habits, **odd) == found
    stays = {u for u, time in habits if time >= NOW}
    error = sum((p - (u not in stays)) ** 2 for u, p in found.items()) / len(found)
    silent = 1 - len(stays & found.keys()) / len(found)
    assert error < 0.8 * silent * (1 - silent)


@pytest.mark.parametrize("calls", [[], [(1, NOW - 1)], [(1, 5), (2, 5)], [(1, NOW + 1)]])
def test_nothing_to_learn_from(spark, calls):
    assert forecast(spark, calls).keys() == {u for u, time in calls if time < NOW}
