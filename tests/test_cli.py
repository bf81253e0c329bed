"""The command line lists the table-level queries."""

from cellpulse.__main__ import available


def test_every_listed_query_takes_spark_and_a_folder():
    import inspect

    queries = available()
    assert {"call_detail", "travel_modes", "usage_totals", "segment_users"} <= set(queries)
    for name, fn in queries.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "folder"], name
