"""Usage operators: the worked example, report lines and roll-ups."""

# The raw lines, ids, phone numbers, tags and amounts built in this file are made up
# for the test; the malformed ones are malformed on purpose.

from pyspark.sql import functions as F

from cellpulse.operators import usage as ops
from cellpulse.sources.lines import parse_net_lines


def test_worked_example(spark):
    lines = spark.createDataFrame([
        ("02040804,生活综合,C,10,20,30,4,11,011,42,30AAAAAA",),
        ("2040804,生活综合,C,1,2,9,1,1,11,42,30AAAAAA,",),
        ("02040804,生活综合,C,1,2,3,1,1,011,42,",),
        ("02040804,生活,综合,C,1,2,3,1,1,011,42,30AAAAAA",),
    ], "line string")
    parsed = parse_net_lines(lines).where(F.col("status") == "ok")
    report = ops.usage_report(ops.usage_totals(parsed)).collect()
    assert [(r.bucket, r.line) for r in report] == [(
        4, "2040804,42,11,30AAAAAA,C,生活综合\tLineRecord{upstream_flow=11, downstream_flow=22, "
           "total_stream=39, total_time=5, count=12}")]


def test_totals_conserve_measures(spark, sf001):
    from cellpulse.plans.usage import parsed_net_lines

    parsed = parsed_net_lines(spark, sf001).where(F.col("status") == "ok")
    totals = ops.usage_totals(parsed)
    sums = [F.sum(m).alias(m) for m in ops.MEASURES]
    assert parsed.agg(*sums).first() == totals.agg(*sums).first()


def test_rollup_levels_add_up(spark, odd):
    net = spark.read.parquet(f"{odd}/net_detail.parquet")
    levels = ops.usage_by_province_busi(net)
    total = levels.where(F.col("level") == "all").first()
    provinces = levels.where(F.col("level") == "province").agg(
        F.sum("rows").alias("rows"), F.sum("total_flow").alias("flow")).first()
    assert total.rows == provinces.rows == net.count()
    assert total.total_flow == provinces.flow


def test_quantiles_within_error(spark, sf001):
    net = spark.read.parquet(f"{sf001}/net_detail.parquet")
    q = {r.client_type: r for r in ops.traffic_quantiles(net).collect()}
    values = net.where(F.col("total_flow").isNotNull()).select("client_type", "total_flow").toPandas()
    for client, group in values.groupby("client_type", dropna=False):
        row = q[None if client != client else client]
        flows = group.total_flow
        n = len(flows)
        assert row.n == n
        for target, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (flows <= got).sum() >= (target - 0.01) * n
            assert (flows < got).sum() <= (target + 0.01) * n


def test_heavy_users_ranks(spark, sf001):
    net = spark.read.parquet(f"{sf001}/net_detail.parquet")
    ranks = [r.rank for r in ops.heavy_users(net).orderBy("rank").collect()]
    assert ranks == list(range(1, 101))
