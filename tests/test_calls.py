"""Call operators: worked example, laws, and plan shape."""

# The raw lines, ids, phone numbers, tags and amounts built in this file are made up
# for the test; the malformed ones are malformed on purpose.

from pyspark.sql import functions as F

from cellpulse.operators import calls as ops

SCHEMA = ("from_id long, to_id long, call_time long, duration int, send_location int, "
          "receive_location int")


def _calls(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_worked_example(spark):
    calls = _calls(spark, [(1, 2, 1000, 30, 7, 9), (1, 2, 1000, 20, 7, 9), (3, 3, 1000, 5, 4, 4),
                           (5, None, 1000, 5, 4, 4)])
    got = sorted(tuple(r) for r in ops.call_detail(calls).collect())
    assert got == [(1, 2, 1000, 7, True, 50, 2), (2, 1, 1000, 9, False, 50, 2),
                   (3, 3, 1000, 4, False, 5, 1), (3, 3, 1000, 4, True, 5, 1)]


def test_legs_keep_nulls_and_double_rows(spark):
    calls = _calls(spark, [(1, None, 1, 2, 3, 4), (1, None, 1, 2, 3, 4)])
    legs = ops.call_legs(calls).collect()
    assert len(legs) == 4
    assert sorted(str(r.user_id) for r in legs) == ["1", "1", "None", "None"]


def test_detail_laws(spark, sf001):
    calls = spark.read.parquet(f"{sf001}/call_record.parquet")
    detail = ops.call_detail(calls)
    complete, _ = ops.complete_calls(calls)
    n = complete.count()
    totals = detail.agg(F.sum("call_count").alias("c"),
                        F.sum(F.when(F.col("is_out"), F.col("total_duration"))).alias("o"),
                        F.sum(F.when(~F.col("is_out"), F.col("total_duration"))).alias("i")).first()
    assert totals.c == 2 * n
    assert totals.o == totals.i


def test_clean_calls_is_idempotent(spark, odd):
    calls = spark.read.parquet(f"{odd}/call_record.parquet")
    clean, rejected = ops.clean_call_records(calls)
    again, rejected_again = ops.clean_call_records(clean)
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0
    assert rejected_again.count() == 0
    assert clean.count() + rejected.count() <= calls.count()


def test_mutual_pairs(spark):
    calls = _calls(spark, [(1, 2, 0, 1, 1, 1), (2, 1, 0, 1, 1, 1), (2, 1, 5, 1, 1, 1),
                           (1, 3, 0, 1, 1, 1), (4, 4, 0, 1, 1, 1)])
    assert [tuple(r) for r in ops.mutual_contacts(calls).collect()] == [(1, 2, 1, 2)]


def test_top_contacts_uses_a_partial_group_limit(spark, sf001):
    calls = spark.read.parquet(f"{sf001}/call_record.parquet")
    plan = ops.top_contacts(calls)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
