"""Raw-line parsers: strict numbers, field counts, trimming."""

# The raw lines, ids, phone numbers, tags and amounts built in this file are made up
# for the test; the malformed ones are malformed on purpose.

import pytest

from cellpulse.functions.text import java_field_count, parse_int, parse_long
from cellpulse.functions.times import parse_move_time, utc_day, utc_hour
from cellpulse.sources.lines import (
    parse_call_lines, parse_interest_lines, parse_net_lines, read_traces, warehouse_net_rows,
)


def test_strict_integers(spark):
    df = spark.createDataFrame(
        [("011",), ("+5",), ("-0",), ("12x",), ("",), ("-",), ("1e3",), ("NaN",), ("3.5",),
         (" 7",), ("2147483648",), ("9223372036854775807",), ("9223372036854775808",)], "t string")
    rows = df.select(parse_int("t").alias("i"), parse_long("t").alias("l")).collect()
    assert [r.i for r in rows] == [11, 5, 0] + [None] * 10
    assert [r.l for r in rows] == [11, 5, 0, None, None, None, None, None, None, None,
                                   2147483648, 9223372036854775807, None]


def test_field_count_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a,b,",), ("",), (",,,",), ("a,,b",), ("a",)], "t string")
    got = [r.n for r in df.select(java_field_count("t", ",").alias("n")).collect()]
    assert got == [2, 1, 0, 3, 1]


def test_call_lines(spark):
    lines = spark.createDataFrame([
        ("1 2\t1000   30 7 9",),
        ("  1\t2\t1000\t30\t7\t9\textra tokens",),
        ("1 2 1000 30 7",),
        ("1 2 1000 3x 7 9",),
        ("1 2 1000 30 7 99999999999",),
        ("",),
    ], "line string")
    rows = parse_call_lines(lines).collect()
    assert [r.reject_reason for r in rows] == [None, None, "too_few_fields", "bad_number",
                                               "bad_number", "too_few_fields"]
    assert (rows[0].from_id, rows[0].to_id, rows[0].call_time, rows[0].duration,
            rows[0].send_location, rows[0].receive_location) == (1, 2, 1000, 30, 7, 9)


def test_net_lines_follow_the_usage_job(spark):
    lines = spark.createDataFrame([
        ("02040804,生活综合,C,10,20,30,4,11,011,42,30AAAAAA",),
        ("2040804,生活综合,C,1,2,9,1,1,11,42,30AAAAAA,",),
        ("02040804,生活综合,C,1,2,3,1,1,011,42,",),
        ("02040804,生活,综合,C,1,2,3,1,1,011,42,30AAAAAA",),
        ("  02040804,x,C,1,2,3,1,1,011,42,B\r",),
        ("02040804,x,C,1,2,3.5,1,1,011,42,B",),
    ], "line string")
    rows = parse_net_lines(lines).collect()
    assert [r.status for r in rows] == ["ok", "ok", "field_count", "field_count", "ok",
                                        "bad_number"]
    assert [r.fields for r in rows] == [11, 11, 10, 12, 11, 11]
    assert rows[0].item_code == "02040804" and rows[0].item_code_int == 2040804
    assert rows[4].busi_type == "B"


def test_warehouse_rows_keep_text_and_null_bad_numbers(spark):
    lines = spark.createDataFrame([("0204,a,C,1,,x,3",), ("",), ("0204,a,C,1,2,3,4,5,011,9,B\r,extra",)],
                                  "line string")
    rows = warehouse_net_rows(lines).collect()
    assert rows[0].up_flow == 1 and rows[0].down_flow is None and rows[0].total_flow is None
    assert rows[0].province_id is None
    assert rows[1].item_code == "" and rows[1].item_name is None
    assert rows[2].province_id == 11 and rows[2].busi_type == "B\r"


def test_interest_lines(spark):
    lines = spark.createDataFrame([
        ("1\t0204\t工具软件\t5\t6\t7\tC\tB",),
        (" 1\t204\t工具\r\n",),
        ("x\t0204\ttag",),
        ("2\t02x4\ttag",),
    ], "line string")
    rows = parse_interest_lines(lines).collect()
    assert [r.reject_reason for r in rows] == [None, None, "bad_user", "bad_item"]
    assert rows[1].item_name == "工具" and rows[1].total_count is None
    assert rows[0].item_code_int == 204 and rows[1].item_code_int == 204


def test_move_time_parsing(spark):
    df = spark.createDataFrame([
        ("2026-3-5 7:05:09",), ("2026-03-05 07:05:09.0",), ("bad",), ("0000-00-00 00:00:00",),
        ("2026-03-3x 10:00:00",), ("2026-02-30 10:00:00",), ("2026-13-01 10:00:00",),
        ("2026-03-01 24:00:00",), ("2026-03-01 10:00:60",), ("",),
    ], "t string")
    got = [r.m for r in df.select(parse_move_time("t").alias("m")).collect()]
    assert str(got[0]) == "2026-03-05 07:05:09" and got[1] == got[0]
    assert got[2:] == [None] * 8


def test_utc_day_and_hour_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1772323449000,), (-1,)], "ms long")
        rows = df.select(utc_day("ms").alias("d"), utc_hour("ms").alias("h")).collect()
        assert str(rows[0].d) == "2026-03-01" and str(rows[0].h) == "2026-03-01 00:00:00"
        assert str(rows[1].d) == "1969-12-31" and str(rows[1].h) == "1969-12-31 23:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_packed_moves_need_the_time_at_the_start(spark):
    from cellpulse.functions.times import packed_moves

    df = spark.createDataFrame([("x2026-03-05 07:05:09\tA\tB,2026-03-05 07:05:09.0\tA\tB\tC,a\tb",)],
                               "payload string")
    moves = df.select(packed_moves("payload").alias("m")).first().m
    assert [(None if m.move_time is None else str(m.move_time), m.from_site, m.to_site)
            for m in moves] == [(None, "A", "B"), ("2026-03-05 07:05:09", "A", "B")]


def test_numbers_end_with_the_text(spark):
    from cellpulse.functions.text import parse_int

    rows = spark.createDataFrame([("7",), ("7\r",), ("7\n",)], "t string")
    assert [r[0] for r in rows.select(parse_int("t")).collect()] == [7, None, None]


def test_written_nulls_read_back_as_null(spark, scratch):
    from cellpulse.sinks.text import write_delimited
    from cellpulse.sources.lines import read_user_base, read_user_consume_detail

    write_delimited(spark.createDataFrame([(1, None, "V1", 3)], "a long, b string, c string, d int"),
                    f"{scratch}/base")
    assert tuple(read_user_base(spark, f"{scratch}/base").first()) == (1, None, "V1", 3)
    write_delimited(spark.createDataFrame([(1, 2, None)], "a long, b long, c string"), f"{scratch}/spend")
    assert read_user_consume_detail(spark, f"{scratch}/spend").first()["consume"] is None


def test_trailing_white_space_does_not_reject_a_call_line(spark):
    lines = ["1 2 3 4 5 6\r", "\f1\t2 3\r4 5 6\n", "1 2 3 4 5 6x", "1 2 3 4 5"]
    found = parse_call_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [r.reject_reason for r in found] == [None, None, "bad_number", "too_few_fields"]


def test_fields_before_a_line_separator_all_count(spark):
    # U+2028 ends a line for "$" in patterns, but is text like any other here.
    line = "1,x,A,1,1,1,1,1,1,7,b"
    found = parse_net_lines(spark.createDataFrame([(line + ",,\u2028",), (line + ",,",)], "line string")).collect()
    assert [(r.fields, r.status) for r in found] == [(13, "field_count"), (11, "ok")]


def test_bad_trace_lines_follow_the_error_policy(spark, scratch):
    path = f"{scratch}/traces"
    spark.createDataFrame([("7\t2026-03-01 10:00:00\tA\tB",), ("x\tmoves",), ("8",)], "value string").write.text(path)
    assert read_traces(spark, path, on_error="drop").count() == 1
    assert read_traces(spark, path, on_error="null").where("user_id is null").count() == 2
    with pytest.raises(Exception, match="malformed line"):
        read_traces(spark, path).collect()
