"""Streaming jobs resume from their checkpoint and end equal to the batch jobs."""

import os
import re
import uuid

from pyspark.sql import functions as F

from cellpulse.operators import calls as call_ops
from cellpulse.operators import mobility as mobility_ops
from cellpulse.operators.messages import text_hourly
from cellpulse.operators import interests as interest_ops
from cellpulse.operators import usage as usage_ops
from cellpulse.sources.lines import parse_interest_lines, parse_net_lines
from cellpulse.streaming import jobs, partial_writer, read_parts, versioned_writer


def _land(df, landing, pieces=3):
    # Landing files arrive one after another; the order within the table is kept.
    ordered = df.withColumn("_o", F.monotonically_increasing_id())
    bounds = ordered.agg(F.min("_o"), F.max("_o")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // pieces + 1
    out = []
    for i in range(pieces):
        part = ordered.where((F.col("_o") >= lo + i * step) & (F.col("_o") < lo + (i + 1) * step))
        out.append((os.path.join(landing, f"piece-{i}-{uuid.uuid4().hex[:6]}"), part.drop("_o")))
    return out


def _run(spark, df, scratch, start):
    landing = os.path.join(scratch, "landing")
    pieces = _land(df.coalesce(1), landing)
    for i, (path, part) in enumerate(pieces):
        part.coalesce(1).write.parquet(path)
        source = (spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(landing))
        queries = start(source)
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_call_detail_stream(spark, odd, scratch):
    calls = spark.read.parquet(f"{odd}/call_record.parquet")
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    _run(spark, calls, scratch, lambda src: jobs.start_call_detail(src, table, ckpt, fold_every=2))
    got = jobs.read_call_detail(spark, table)
    assert _same(got.select(*call_ops.call_detail(calls).columns), call_ops.call_detail(calls))


def test_usage_and_tag_streams(spark, odd, scratch):
    feed = spark.read.parquet(f"{odd}/feed_lines.parquet")
    usage, interest = feed.where("feed = 'netdata'"), feed.where("feed = 'interest'")
    _run(spark, usage, f"{scratch}/u", lambda src: jobs.start_usage_totals(
        src, f"{scratch}/totals", f"{scratch}/rejected", f"{scratch}/ckpt", fold_every=2))
    expected = usage_ops.usage_totals(parse_net_lines(usage).where("status = 'ok'"))
    assert _same(jobs.read_usage_totals(spark, f"{scratch}/totals").select(*expected.columns), expected)
    _run(spark, interest, f"{scratch}/i", lambda src: jobs.start_interest_tags(
        src, f"{scratch}/tags", f"{scratch}/tag-ckpt", fold_every=2))
    expected = interest_ops.merge_interest_tags(parse_interest_lines(interest).where("user_id is not null"))
    assert _same(jobs.read_interest_tags(spark, f"{scratch}/tags"), expected)


def test_text_hourly_stream(spark, odd, scratch):
    texts = spark.read.parquet(f"{odd}/text_detail.parquet")
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    _run(spark, texts, scratch, lambda src: jobs.start_text_hourly(src, table, ckpt))
    assert _same(jobs.read_text_hourly(spark, table), text_hourly(texts))


def test_travel_modes_stream(spark, odd, scratch):
    traces = spark.read.parquet(f"{odd}/traces.parquet")
    sites = spark.read.parquet(f"{odd}/cell_sites.parquet")
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    _run(spark, traces, scratch, lambda src: jobs.start_travel_modes(src, sites, table, ckpt))
    assert _same(jobs.read_travel_modes(spark, table), mobility_ops.travel_modes(traces, sites))


def _total(parts):
    return parts.groupBy("k").agg(F.sum("v").alias("v"))


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_replayed_batch_is_counted_once(spark, scratch):
    table = f"{scratch}/parts"
    write = partial_writer(table, _total, _total, fold_every=100)
    first = spark.createDataFrame([(1, 10), (2, 20)], "k long, v long")
    write(first, 0)
    write(first, 0)  # the same batch again, as after a restart
    write(spark.createDataFrame([(1, 11)], "k long, v long"), 1)
    assert _rows(_total(read_parts(spark, table))) == [(1, 21), (2, 20)]


def test_folds_read_like_the_full_history(spark, scratch):
    table = f"{scratch}/parts"
    write = partial_writer(table, _total, _total, fold_every=3)
    batches = [[(1, 10), (2, 20), (1, 1)], [(1, 11)], [(3, 5)], [(2, 22), (3, 30)], [(1, 1)], [(4, 4)], [(4, 1)]]
    for number, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "k long, v long"), number)
        if number == 2:
            write(spark.createDataFrame(rows, "k long, v long"), number)  # stopped after the fold, and replayed
    # A fold that broke off is not recorded and changes nothing.
    spark.createDataFrame([(9, 9)], "k long, v long").write.parquet(f"{table}/folded/fold-unfinished")
    assert _rows(_total(read_parts(spark, table))) == [(1, 23), (2, 42), (3, 35), (4, 5)]
    plan = read_parts(spark, table)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*batch_id#\d+ > 5", plan)  # folded batches are not scanned


def test_unfinished_attempt_is_never_read(spark, scratch):
    table = f"{scratch}/table"
    full = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    full.limit(1).write.parquet(f"{table}/rows/batch_id=0/attempt=0")  # a write that broke off
    versioned_writer(table)(full, 0)
    versioned_writer(table)(full, 0)  # and the batch replayed twice
    assert _rows(read_parts(spark, table)) == [("a", 1), ("b", 2)]
