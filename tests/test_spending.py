"""Decoding spending text."""

# The raw lines, ids, phone numbers, tags and amounts built in this file are made up
# for the test; the malformed ones are malformed on purpose.

from cellpulse.operators import spending as ops


def test_decode_rules(spark):
    df = spark.createDataFrame([
        (1, 0, " voice:1.5, data:2 ,sms:n/a,voice:9,roam:-3.25,, vas , x:1e3,"),
        (2, 0, None), (3, 0, ""), (4, 0, "   "), (5, 0, "Data:+.5"),
    ], "user_id long, consume_time long, consume string")
    rows = [(r.user_id, r.category, r.amount) for r in ops.decode_consume(df).collect()]
    assert rows == [(1, "voice", 1.5), (1, "data", 2.0), (1, "sms", None), (1, "roam", -3.25),
                    (1, "vas", None), (1, "x", None), (5, "Data", 0.5)]


def test_spend_totals(spark):
    df = spark.createDataFrame([(1, 0, "a:1,b:n/a"), (1, 86400000, "a:2"), (1, 86400001, "a:2")],
                               "user_id long, consume_time long, consume string")
    rows = {r.category: (r.amount, r.entries, r.days)
            for r in ops.spend_by_category(ops.decode_consume(df)).collect()}
    assert rows == {"a": (5.0, 3, 2), "b": (0.0, 1, 1)}


def test_consume_map(spark):
    df = spark.createDataFrame([("a:1,b:x,a:3",), ("",)], "consume string")
    rows = [r.m for r in df.select(ops.consume_map("consume").alias("m")).collect()]
    assert rows == [{"a": 1.0, "b": None}, {}]
