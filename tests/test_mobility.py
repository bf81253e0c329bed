"""Mobility operators: the worked trajectory, distances, modes and merges."""

# The raw lines, ids, phone numbers, tags and amounts built in this file are made up
# for the test; the malformed ones are malformed on purpose.

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellpulse.operators import mobility as ops
from cellpulse.plans.jobs import run_phone_trace_job
from cellpulse.sources.lines import read_traces

SITES = [("A", 116.0, 40.0, 0), ("B", 116.0, 40.1, 1), ("C", 116.0, 40.105, 2),
         ("D", 116.0, 41.0, 3), ("A", 0.0, 0.0, -1)]
DAY = "2014-10-12"
USER1 = ",".join([f"{DAY} 09:00:00\tC\tX", f"{DAY} 08:30:00\tA\tB", f"{DAY} 08:31:00\tB\tC",
                  f"{DAY} 08:30:00\tA\tD", f"{DAY} 10:00:00\tA\tD", f"{DAY} 08:00:00\tA\tA",
                  "bad\tA\tB"])


def _inputs(spark):
    traces = spark.createDataFrame([(1, USER1), (2, "bad\tA\tB")], "user_id long, payload string")
    sites = spark.createDataFrame(SITES, "site_id string, lng double, lat double, line_no int")
    return traces, sites


def test_worked_example(spark):
    traces, sites = _inputs(spark)
    rows = ops.travel_modes(traces, sites).orderBy("move_time").collect()
    got = [(r.move_time.strftime("%H:%M:%S"), r.from_site, r.to_site, r.distance_km, r.stay_sec,
            None if r.speed_kmh is None else round(r.speed_kmh, 3), r.travel_mode) for r in rows]
    assert got == [
        ("08:00:00", "A", "A", 0.0, 1800, 22.0, "bike|run|traffic"),
        ("08:30:00", "A", "B", 11.0, 60, 0.0, "stay"),
        ("08:31:00", "B", "C", 0.0, 1740, -2.069, "stay"),
        ("09:00:00", "C", "X", -1.0, 3600, 111.0, "Fast Rail"),
        ("10:00:00", "A", "D", 111.0, None, None, None),
    ]
    precise = ops.travel_modes(traces, sites, whole_km=False).orderBy("move_time").collect()
    assert precise[2].distance_km == 0.5566 and precise[1].travel_mode == "car"


def test_annotated_text(spark):
    traces, sites = _inputs(spark)
    rows = {r.user_id: r.trajectory for r in ops.annotated_trajectories(traces, sites).collect()}
    assert rows[2] == ""
    assert rows[1].endswith(f"{DAY} 09:00:00\tC\tX\t-1.0\t3600\tFast Rail\t,{DAY} 10:00:00\tA\tD\t111.0")
    assert rows[1].startswith(f"{DAY} 08:00:00\tA\tA\t0.0\t1800\tbike|run|traffic\t,")


def test_annotated_text_of_very_active_users_is_the_same(spark):
    hours = [f"2020-01-{day:02} {hour:02}:00:00\t{'ABCX'[hour % 4]}\t{'ABD'[day % 3]}" for day in range(1, 9)
             for hour in range(0, 24, day)]
    rows = [(user, ",".join(hours[user::4])) for user in range(3)] * 2 + [(0, ",".join(hours[::-1]))]
    rows += [(3, None), (4, ""), (5, "bad\tA\tB"), (None, hours[0])]
    traces = spark.createDataFrame(rows, "user_id long, payload string")
    sites = _inputs(spark)[1]
    # Nobody, some and everybody with a usable line count as very active.
    found = [sorted(ops.annotated_trajectories(traces, sites, active_chars=n).collect(), key=str)
             for n in (1_000_000, 3_000, 0)]
    assert found[0] == found[1] == found[2]
    texts = {r.user_id: r.trajectory for r in found[0]}
    assert len(found[0]) == len(texts) == 7 and [texts[u] for u in (3, 4, 5, None)] == [""] * 4
    assert [len(texts[0].split(",")), len(texts[1].split(","))] == [len(hours), len(hours[1::4])]


def test_moves_of_ordinary_users_are_shuffled_once(spark):
    traces, sites = _inputs(spark)
    lines = ops.annotated_trajectories(traces, sites)
    assert len(lines.collect()) == 2
    run = lines._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The moves and the list of users, both by user, and nothing by user and day.
    assert run.count("Exchange hashpartitioning(user_id") == 2 and "_bucket" not in run


def test_known_pair_distance(spark):
    moves = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), "P", "Q")],
                                  "user_id long, move_time timestamp_ntz, from_site string, to_site string")
    sites = spark.createDataFrame([("P", 116.41667, 39.91667), ("Q", 121.43333, 34.5)],
                                  "site_id string, lng double, lat double")
    whole = ops.move_distance(moves, sites).first().distance_km
    precise = ops.move_distance(moves, sites, whole_km=False).first().distance_km
    assert (whole, precise) == (748.0, 748.9739)


@pytest.mark.parametrize("speed,label", [(1.0, "stay"), (1.0001, "walk"), (12.0, "walk"),
                                         (25.0, "bike|run|traffic"), (40.0, "car"),
                                         (100.0, "subway|highway"), (250.0, "Fast Rail"),
                                         (250.5, "airplane"), (-3.0, "stay"), (None, None)])
def test_mode_bounds(spark, speed, label):
    from cellpulse.functions.geo import travel_mode

    df = spark.createDataFrame([(speed,)], "s double")
    assert df.select(travel_mode(F.col("s")).alias("m")).first().m == label


def test_merge_round_trip_and_users_without_moves(spark):
    traces, _ = _inputs(spark)
    merged = ops.merge_trajectories(traces)
    rows = {r.user_id: r for r in merged.collect()}
    assert rows[2].moves == [] and rows[2].text == ""
    assert len(rows[1].moves) == 5
    again = ops.merge_trajectories(merged.select("user_id", F.col("text").alias("payload")))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_next_move_crosses_days(spark):
    payload = "2026-03-01 23:59:00\tA\tB,2026-03-03 00:00:30\tB\tD,2026-03-03 01:00:00\tD\tA"
    traces = spark.createDataFrame([(7, payload)], "user_id long, payload string")
    sites = spark.createDataFrame(SITES, "site_id string, lng double, lat double, line_no int")
    rows = ops.travel_modes(traces, sites).orderBy("move_time").collect()
    assert [r.stay_sec for r in rows] == [86400 + 90, 3570, None]


def test_incremental_merge_equals_full_merge(spark, odd):
    traces = spark.read.parquet(f"{odd}/traces.parquet")
    early = traces.where(F.substring("payload", 1, 10) < "2026-03-16")
    late = traces.where(~(F.substring("payload", 1, 10) < "2026-03-16"))
    state = ops.merge_trajectories(early).select("user_id", "text")
    inc = ops.incremental_merge(state, late)
    full = ops.merge_trajectories(traces)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_moves_do_not_depend_on_line_order(spark, odd):
    traces = spark.read.parquet(f"{odd}/traces.parquet")
    a = ops.trace_moves(traces)
    b = ops.trace_moves(traces.unionByName(traces).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_travel_modes_broadcast_the_sites_and_shuffle_moves_once(spark, odd):
    from cellpulse.plans.mobility import travel_modes

    plan = travel_modes(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_times_ignore_the_session_zone(spark):
    # 02:30 on 2024-03-10 does not exist in New York; zoneless times must not care.
    payload = "2024-03-10 01:59:00\tA\tB,2024-03-10 02:30:00\tB\tC,2024-03-10 03:01:00\tC\tD"
    traces = spark.createDataFrame([(9, payload)], "user_id long, payload string")
    sites = spark.createDataFrame(SITES, "site_id string, lng double, lat double, line_no int")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = ops.travel_modes(traces, sites).orderBy("move_time").collect()
        od = ops.od_matrix(ops.trace_moves(traces)).orderBy("hour").collect()
        merged = ops.merge_trajectories(traces).first().text
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.stay_sec for r in rows] == [1860, 1860, None]
    assert [str(r.hour) for r in od] == ["2024-03-10 01:00:00", "2024-03-10 02:00:00",
                                         "2024-03-10 03:00:00"]
    assert merged == payload


@pytest.mark.parametrize("bucket_seconds", [60, 3600])
def test_bucket_width_does_not_change_the_result(spark, odd, bucket_seconds):
    traces = spark.read.parquet(f"{odd}/traces.parquet")
    sites = spark.read.parquet(f"{odd}/cell_sites.parquet")
    a = ops.travel_modes(traces, sites)
    b = ops.travel_modes(traces, sites, bucket_seconds=bucket_seconds)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trips_over_midnight_are_whole(spark):
    sites = [("A", 0.0, 0.0, 0), ("B", 0.5, 0.0, 1), ("C", 1.0, 0.0, 2)]
    moves = ["2026-03-01 22:00:00\tA\tA", "2026-03-01 23:30:00\tA\tB", "2026-03-02 00:30:00\tB\tC",
             "2026-03-04 00:30:00\tC\tC", "2026-03-04 02:00:00\tC\tB"]
    traces = spark.createDataFrame([(1, ",".join(moves)), (2, "2026-03-01 22:00:00\tA\tA")], "user_id long, payload string")
    cells = spark.createDataFrame(sites, "site_id string, lng double, lat double, line_no int")
    for seconds in (600, 86_400, 10 ** 7):
        trips = sorted(ops.user_trips(traces, cells, bucket_seconds=seconds).collect())
        assert [(r.user_id, str(r.start_time), str(r.end_time), r.from_site, r.to_site, r.legs) for r in trips] == [
            (1, "2026-03-01 22:00:00", "2026-03-02 00:30:00", "A", "C", 2),
            (1, "2026-03-04 00:30:00", "2026-03-04 02:00:00", "C", "B", 1)]


def test_leg_totals_match_the_travel_modes(spark, sf001):
    traces, sites = spark.read.parquet(f"{sf001}/traces.parquet"), spark.read.parquet(f"{sf001}/cell_sites.parquet")
    legs = ops.user_trips(traces, sites).agg(F.sum("legs")).first()[0]
    assert legs == ops.travel_modes(traces, sites).where("travel_mode <> 'stay'").count()


def test_phone_traces_are_read_back_by_the_trace_jobs(spark, odd, scratch):
    moves = run_phone_trace_job(spark.read.parquet(f"{odd}/call_record.parquet"),
                                spark.read.parquet(f"{odd}/text_detail.parquet"), f"{scratch}/traces")
    back = ops.trace_moves(read_traces(spark, f"{scratch}/traces"))
    assert moves.count() > 0
    assert moves.exceptAll(back).count() == back.exceptAll(moves).count() == 0
