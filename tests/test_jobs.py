"""Writers and whole jobs: text layouts, refusal to overwrite, bucket and cluster folders."""

# The raw lines, ids, phone numbers, tags and amounts built in this file are made up
# for the test; the malformed ones are malformed on purpose.

import glob
import os

import pytest
from pyspark.sql import functions as F

from cellpulse.operators.usage import usage_by_day
from cellpulse.plans import jobs
from cellpulse.plans.warehouse import load_usage_files
from cellpulse.sinks.text import write_cluster_members
from cellpulse.sources.lines import warehouse_net_rows
from cellpulse.sinks.text import write_delimited
from cellpulse.sources import lines as readers


def _read_text(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_call_detail_job_writes_text_and_quarantine(spark, odd, scratch):
    calls = spark.read.parquet(f"{odd}/call_record.parquet")
    counts = jobs.run_call_detail_job(spark, calls, f"{scratch}/out", f"{scratch}/bad")
    nulls = calls.where(F.greatest(*[F.col(c).isNull() for c in calls.columns])).count()
    assert counts["rejected"] == nulls
    lines = _read_text(f"{scratch}/out")
    assert len(lines) == counts["output"]
    fields = lines[0].split("\t")
    assert len(fields) == 7 and fields[4] in ("0", "1")
    with pytest.raises(Exception):
        jobs.run_call_detail_job(spark, calls, f"{scratch}/out", f"{scratch}/bad2")


def test_delimited_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, None, True, "a b"), (2, 5, False, "中文")],
                               "a long, b int, c boolean, d string")
    write_delimited(df, f"{scratch}/t")
    assert sorted(_read_text(f"{scratch}/t")) == ["1\t\\N\t1\ta b", "2\t5\t0\t中文"]


def test_dedupe_job_orders_users_and_items(spark, scratch):
    fields = "\t5\t6\t7\tC\tB"
    texts = [f"{user}\t{item}\ttool{fields}" for user, item in
             [(20, "0300"), (3, "0204"), (20, "0204"), (3, "204"), ("x", "0204"), (3, "none"), (20, "0300")]]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)],
                                  "file_name string, line_no long, line string").repartition(3)
    counts = jobs.run_dedupe_job(spark, lines, f"{scratch}/items", f"{scratch}/bad")
    written = [tuple(line.split("\t")[:2]) for line in _read_text(f"{scratch}/items")]
    assert written == [("3", "0204"), ("20", "0204"), ("20", "0300")]
    assert counts == {"rejected": 2, "output": 3}


def test_usage_job_writes_twenty_bucket_folders(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet").where(F.col("feed") == "netdata")
    counts = jobs.run_usage_job(spark, lines, f"{scratch}/usage", f"{scratch}/rejected")
    buckets = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/usage/bucket=*"))
    assert 0 < len(buckets) <= 20
    assert counts["rejected"] > 0
    for b in buckets:
        n = int(b.split("=")[1])
        for line in _read_text(f"{scratch}/usage/{b}"):
            assert int(line.split(",")[0]) % 20 == n


def test_net_table_loads_each_file_once(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/feed_lines.parquet").where(F.col("feed") == "netdata")
    table = f"{scratch}/net_table"
    first = load_usage_files(spark, lines, table).count()
    assert load_usage_files(spark, lines, table).count() == first == lines.count()
    assert spark.newSession().sql("select count(*) from net_detail").first()[0] == first


def test_broken_load_is_not_seen_and_its_files_are_loaded_again(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/feed_lines.parquet").where(F.col("feed") == "netdata")
    table = f"{scratch}/net_table"
    part = warehouse_net_rows(lines.selectExpr("file_name", "0L as delivery_no", "line_no", "line")).limit(5)
    part.write.parquet(f"{table}/rows/load=unfinished")  # rows of a load that never finished
    assert load_usage_files(spark, lines, table).count() == lines.count()


def test_files_that_come_again_replace_their_lines(spark, scratch):
    # Usage lines made up for the test.
    rows = [(1, "day=2026-03-01/a", 1, "1,x,A,1,1,5,1,1,1,7,b"), (1, "day=2026-03-01/a", 2, "1,x,A,1,1,6,1,1,1,8,b"),
            (2, "day=2026-03-02/b", 1, "2,x,A,1,1,7,1,1,1,7,b"), (3, "day=2026-03-01/a", 1, "1,x,A,1,1,9,1,1,1,9,b"),
            (4, "day=2026-02-30/c", 1, "")]
    lines = spark.createDataFrame(rows, "delivery_no long, file_name string, line_no long, line string")
    reports = []
    for name, order in [("ahead", [(1, 2), (3, 4)]), ("late", [(3, 4), (1, 2), (1, 2)])]:
        for some in order:
            load_usage_files(spark, lines.where(F.col("delivery_no").isin(*some)), f"{scratch}/{name}", name)
        seen = spark.newSession().table(name)
        reports.append(sorted(usage_by_day(seen).collect(), key=str))
    assert reports[0] == reports[1]
    assert [(str(r.day), *r[1:]) for r in reports[0]] == [
        ("None", 1, 0, 0, 0), ("2026-03-01", 1, 1, 1, 9), ("2026-03-02", 1, 1, 1, 7)]


def test_call_text_job_splits_lines_into_output_and_rejects(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/feed_lines.parquet").where(F.col("feed") == "callrec")
    counts = jobs.run_call_text_job(spark, lines, f"{scratch}/calls", f"{scratch}/rejected")
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert 0 < counts["rejected"] == rejected.count() < lines.count()
    assert rejected.where("reject_reason is null").isEmpty()
    assert len(_read_text(f"{scratch}/calls")) == counts["output"] > 0


def test_large_cluster_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(40_000).selectExpr("0 as cluster_id", "id as user_id", "array(rand(1), rand(2)) as features")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64k")
    try:
        write_cluster_members(rows.union(rows.limit(3).selectExpr("1", "user_id", "features")), f"{scratch}/out")
    finally:
        spark.conf.unset(size)
    assert len(glob.glob(f"{scratch}/out/cluster_id=0/part-*")) > 1
    assert spark.read.parquet(f"{scratch}/out").count() == 40_003


def test_vectors_are_widened_only_as_they_are_written(spark, scratch):
    # 600 short rows fit one task; as vectors of 2,000 values they would be split over many.
    rows = spark.range(600).selectExpr("cast(id % 2 as int) as cluster_id", "id as user_id")
    wide = F.transform(F.sequence(F.lit(1), F.lit(2000)), lambda i: F.xxhash64("user_id", i).cast("double"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64k")
    try:
        write_cluster_members(rows, f"{scratch}/out", wide)
    finally:
        spark.conf.unset(size)
    assert [len(glob.glob(f"{scratch}/out/cluster_id={c}/part-*")) for c in (0, 1)] == [1, 1]
    back = spark.read.parquet(f"{scratch}/out")
    assert back.count() == back.join(rows.withColumn("features", wide), ["cluster_id", "user_id", "features"]).count() == 600


def test_interest_export_is_in_position_order(spark, odd, scratch):
    net = spark.read.parquet(f"{odd}/net_detail.parquet")
    n = jobs.export_user_interest(spark, net, f"{scratch}/table", f"{scratch}/text")
    text = _read_text(f"{scratch}/text")
    assert len(text) == n
    users = [int(t.split("\t")[1]) for t in text]
    assert users == sorted(users)
    back = readers.read_user_interest(spark, f"{scratch}/text")
    table = spark.read.parquet(f"{scratch}/table").drop("pos")
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_readers_round_trip(spark, scratch):
    calls = f"{scratch}/calls.txt"
    with open(calls, "w", encoding="utf-8") as fh:
        fh.write("1 2\t1000 30 7 9 note\n  3\t4\t5\t6\t7\t8\n")
    rows = [tuple(r) for r in readers.read_call_records(spark, calls).collect()]
    assert rows == [(1, 2, 1000, 30, 7, 9), (3, 4, 5, 6, 7, 8)]
    with open(calls, "a", encoding="utf-8") as fh:
        fh.write("1 2 3\n")
    with pytest.raises(Exception):
        readers.read_call_records(spark, calls).collect()
    assert readers.read_call_records(spark, calls, on_error="drop").count() == 2

    sites = f"{scratch}/sites.txt"
    with open(sites, "w", encoding="utf-8") as fh:
        fh.write("A 116.0 40.0\nB 116.0 40.1\nA 1.0 2.0\n")
    got = [(r.site_id, r.lng, r.line_no) for r in readers.read_site_list(spark, sites).collect()]
    assert got == [("A", 116.0, 0), ("B", 116.0, 1), ("A", 1.0, 2)]

    items = f"{scratch}/items.txt"
    with open(items, "w", encoding="utf-8") as fh:
        fh.write("0204\x01工具\n0101\x01b\n")
    got = [(r.item_index, r.item_code) for r in readers.read_item_dictionary(spark, items).collect()]
    assert got == [(0, "0204"), (1, "0101")]


def test_trajectory_state_merge_writes_a_new_folder(spark, odd, scratch):
    from cellpulse.operators.mobility import merge_trajectories

    traces = spark.read.parquet(f"{odd}/traces.parquet")
    early = traces.where(F.substring("payload", 1, 10) < "2026-03-16")
    late = traces.where(~(F.substring("payload", 1, 10) < "2026-03-16"))
    jobs.write_trajectory_state(merge_trajectories(early), f"{scratch}/state1")
    before = _read_text(f"{scratch}/state1")
    merged = jobs.run_incremental_merge(spark, f"{scratch}/state1", late, f"{scratch}/state2")
    assert _read_text(f"{scratch}/state1") == before
    full = merge_trajectories(traces)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_clean_calls_job_counts(spark, odd, scratch):
    calls = spark.read.parquet(f"{odd}/call_record.parquet")
    counts = jobs.run_clean_calls_job(spark, calls, f"{scratch}/clean", f"{scratch}/rejected")
    assert counts["output"] + counts["rejected"] + counts["removed_repeats"] == counts["input"]
    assert counts["removed_repeats"] > 0 and counts["rejected"] > 0


def test_tag_and_trajectory_writers(spark, odd, scratch):
    from cellpulse.operators.interests import merge_interest_tags
    from cellpulse.plans.interests import interest_lines

    tags = merge_interest_tags(interest_lines(spark, odd).where(F.col("user_id").isNotNull()))
    jobs.write_interest_tags(tags, f"{scratch}/tags")
    lines = _read_text(f"{scratch}/tags")
    assert len(lines) == tags.count()
    users = [int(line.split("\t")[0]) for line in lines]
    assert users == sorted(users)

    traces = spark.read.parquet(f"{odd}/traces.parquet")
    sites = spark.read.parquet(f"{odd}/cell_sites.parquet")
    n = jobs.run_trajectory_job(spark, traces, sites, f"{scratch}/trajectories")
    assert n == traces.select("user_id").distinct().count()
    with pytest.raises(Exception):
        jobs.run_trajectory_job(spark, traces, sites, f"{scratch}/trajectories")


def test_spending_view_reads_raw_text(spark, odd):
    consume = spark.read.parquet(f"{odd}/consume_detail.parquet")
    view = jobs.declare_spending_view(spark, consume, "spend_view_test")
    assert spark.sql("SELECT COUNT(*) FROM spend_view_test").first()[0] == view.count()


def test_tab_separated_readers(spark, scratch):
    profiles = f"{scratch}/user_base.txt"
    with open(profiles, "w", encoding="utf-8") as fh:
        fh.write("101\t畅享套餐58\tV3\t120\n102\t\t\tx\n")
    rows = [tuple(r) for r in readers.read_user_base(spark, profiles).collect()]
    assert rows == [(101, "畅享套餐58", "V3", 120), (102, "", "", None)]

    detail = f"{scratch}/user_call_detail.txt"
    with open(detail, "w", encoding="utf-8") as fh:
        fh.write("1\t2\t1000\t1\t30\t10001\n2\t1\t1000\t0\t30\t10002\n3\t4\t5\tmaybe\t6\t7\n")
    rows = [(r.user_id, r.is_out, r.location) for r in readers.read_user_call_detail(spark, detail).collect()]
    assert rows == [(1, True, "10001"), (2, False, "10002"), (3, None, "7")]

    texts = f"{scratch}/user_text_detail.txt"
    with open(texts, "w", encoding="utf-8") as fh:
        fh.write("7\t1000\t1\t10001\thello\tthere 👍\n")
    row = readers.read_user_text_detail(spark, texts).first()
    assert (row.user_id, row.is_out, row.content) == (7, True, "hello\tthere 👍")

    spend = f"{scratch}/user_consume_detail.txt"
    with open(spend, "w", encoding="utf-8") as fh:
        fh.write("7\t86400000\tvoice:1.5,data:2\n")
    row = readers.read_user_consume_detail(spark, spend).first()
    assert (row.user_id, row.consume_time, row.consume) == (7, 86400000, "voice:1.5,data:2")

    lines = f"{scratch}/interest.txt"
    with open(lines, "w", encoding="utf-8") as fh:
        fh.write("1\t0204\t工具\t5\t6\t7\tC\tB\nx\t0204\t工具\n1\tnone\t视频\n")
    got = [(r.user_id, r.item_code, r.item_name) for r in readers.read_interest_rows(spark, lines).collect()]
    assert got == [(1, "0204", "工具")]
    tagged = readers.read_interest_rows(spark, lines, any_item=True).collect()
    assert [(r.user_id, r.item_name) for r in tagged] == [(1, "工具"), (1, "视频")]

    net = f"{scratch}/net.txt"
    with open(net, "w", encoding="utf-8") as fh:
        fh.write("02040804,x,C,1,2,3,4,5,011,42,B\n02040804,x,C,1,2\n")
    strict = readers.read_net_detail(spark, net, exact_fields=True, on_error="drop").collect()
    assert [(r.item_code, r.province_id) for r in strict] == [("02040804", 11)]
    loose = readers.read_net_detail(spark, net).collect()
    assert len(loose) == 2 and loose[1].total_flow is None

    traces = f"{scratch}/traces.txt"
    with open(traces, "w", encoding="utf-8") as fh:
        fh.write("5\t2026-03-01 08:00:00\tA\tB,2026-03-01 09:00:00\tB\tC\n")
    row = readers.read_traces(spark, traces).first()
    assert row.user_id == 5 and row.payload.count(",") == 1


def test_cluster_export_has_one_folder_per_cluster(spark, scratch):
    from cellpulse.sinks.text import write_cluster_members

    assigned = spark.createDataFrame(
        [(0, 1, [0.0, 1.0]), (0, 2, [0.0, 1.0]), (2, 3, [5.0, 5.0])],
        "cluster_id int, user_id long, features array<double>")
    write_cluster_members(assigned, f"{scratch}/clusters")
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/clusters/cluster_id=*"))
    assert folders == ["cluster_id=0", "cluster_id=2"]
    back = spark.read.parquet(f"{scratch}/clusters")
    assert back.count() == 3 and back.select("user_id").distinct().count() == 3
