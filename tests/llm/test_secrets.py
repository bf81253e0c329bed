"""Secret scans of tables with odd columns and of later versions."""

import re
import time

from pyspark.sql import functions as F

from cellpulse.llm import secrets


def test_columns_named_like_those_of_the_ledger(spark):
    # Made-up credentials.
    rows = [(1, "password=hunter22", "mine", "old", 7), (2, "nothing here", "too", None, 8), (3, None, "x", "y", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, body string, blob string, spans string, rules int")
    found = secrets.with_findings(docs, secrets.scan_unseen(docs, text="body"), text="body")
    assert sorted(found.columns) == sorted(docs.columns)
    got = found.select("doc_id", "body", "blob", "rules", secrets.spans_text(F.col("spans"))).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, "password=hunter22", "mine", 7, "assign:0:17"), (2, "nothing here", "too", 8, ""),
                                       (3, None, "x", 9, "")]


def test_a_second_scan_reads_only_new_texts(spark):
    first = spark.createDataFrame([("token: abcdef1",), ("plain",)], "text string")
    later = first.union(spark.createDataFrame([("secret=zyxwvu9",)], "text string"))
    ledger = secrets.scan_unseen(first)
    new = secrets.scan_unseen(later, ledger)
    assert new.count() == 1
    found = secrets.with_findings(later, ledger.union(new))
    assert found.where(F.size("spans") > 0).count() == 2


def test_texts_with_very_many_secrets(spark):
    # Made-up keys, with letters outside the basic plane between them.
    def text(n):
        return "".join(f"😀 token={'x' * (i % 9 + 3)}{i} " for i in range(n))

    docs = spark.createDataFrame([(n, text(n)) for n in (0, 1, 2, 3, 1000, 20_000)], "n int, text string")
    started = time.monotonic()
    found = {r.n: r.spans for r in docs.select("n", secrets.find_secrets(F.col("text")).alias("spans")).collect()}
    assert time.monotonic() - started < 20
    for n, spans in found.items():
        expected = [m.span() for m in re.finditer(r"token=[a-z0-9]{6,}", text(n))]
        assert [(s.start, s.end) for s in spans] == expected
    clean = docs.where("n <= 1000").select("n", secrets.redacted(F.col("text"), secrets.find_secrets(F.col("text"))))
    assert {r[0]: r[1] for r in clean.collect()} == {
        n: re.sub(r"token=[a-z0-9]{6,}", "<assign>", text(n)) for n in (0, 1, 2, 3, 1000)}
