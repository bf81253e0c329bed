"""Interest operators: worked examples, ordering and idempotence."""

# The raw lines, ids, phone numbers, tags and amounts built in this file are made up
# for the test; the malformed ones are malformed on purpose.

from pyspark.sql import functions as F

from cellpulse.operators import interests as ops
from cellpulse.sources.lines import parse_interest_lines


def _rows(spark, lines):
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    return parse_interest_lines(df).where(F.col("reject_reason").isNull())


LINES = ["1\t0204\t工具软件\t1", "1\t204\t工具软件\t2", "1\t0205\t工具\t3", "1\t0999\t其他\t4",
         "2\t0999\t其他\t5"]


def test_dedupe_worked_example(spark):
    kept = ops.dedupe_user_items(_rows(spark, LINES))
    got = sorted((r.user_id, r.item_code) for r in kept.collect())
    assert got == [(1, "0204"), (1, "0205"), (1, "0999"), (2, "0999")]


def test_dedupe_is_idempotent(spark, odd):
    from cellpulse.plans.interests import dedupe_user_items

    once = dedupe_user_items(spark, odd)
    relines = once.select(F.concat_ws("\t", F.col("user_id").cast("string"), "item_code",
                                      F.coalesce("item_name", F.lit("")),
                                      *[F.coalesce(F.col(c).cast("string"), F.lit("x"))
                                        for c in ("total_count", "total_flow", "total_time")],
                                      F.coalesce("client_type", F.lit("")),
                                      F.coalesce("busi_type", F.lit(""))).alias("line"))
    twice = ops.dedupe_user_items(parse_interest_lines(relines)
                                  .where(F.col("reject_reason").isNull()))
    assert twice.select("user_id", "item_code").exceptAll(once.select("user_id", "item_code")).count() == 0
    assert twice.count() == once.count()


def test_tag_merges(spark):
    rows = _rows(spark, LINES)
    exact = dict((r.user_id, r.tags) for r in ops.merge_interest_tags(rows).collect())
    substring = dict((r.user_id, r.tags) for r in ops.merge_interest_tags_substring(rows).collect())
    assert exact == {1: "工具,工具软件", 2: ""}
    assert substring == {1: "工具软件", 2: ""}


def test_merge_ignores_order_and_repeats(spark):
    a = ops.merge_interest_tags(_rows(spark, LINES)).collect()
    b = ops.merge_interest_tags(_rows(spark, list(reversed(LINES)) + LINES)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_interest_positions_follow_the_order(spark, odd):
    from cellpulse.plans.interests import user_interest

    rows = user_interest(spark, odd).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.user_id, -(r.total_flow if r.total_flow is not None else -(2 ** 62))) for r in rows]
    assert keys == sorted(keys)
    net = spark.read.parquet(f"{odd}/net_detail.parquet").where(F.col("user_id").isNotNull())
    assert len(rows) == net.count()
