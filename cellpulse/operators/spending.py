"""Spending records: decoding the raw 'category:amount' text and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.times import utc_day

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Spaces and tabs at either end of a piece of text.
BLANK_EDGES = r"^[ \t]+|[ \t]+\z"


def _trim_blanks(c):
    return F.regexp_replace(c, BLANK_EDGES, "")


def consume_entries(c="consume") -> F.Column:
    """The kept entries of one spending text as array<struct<category, amount>>.

    The text is trimmed and split on ','; each entry is trimmed, empty
    entries are skipped, and the rest is split at its first ':'. An amount
    that is not a plain decimal is NULL, as is the amount of an entry with
    no ':'. A category repeated within the text keeps its first entry.
    The work stays inside the row: no shuffle.
    """
    text = _trim_blanks(F.col(c) if isinstance(c, str) else c)
    pieces = F.transform(F.split(text, ",", -1), _trim_blanks)
    pieces = F.filter(pieces, lambda p: p != "")

    def to_entry(p):
        has_colon = F.instr(p, ":") > 0
        category = F.when(has_colon, _trim_blanks(F.substring_index(p, ":", 1))).otherwise(p)
        return F.struct(category.alias("category"), p.alias("_p"), has_colon.alias("_c"))

    entries = F.transform(pieces, to_entry)

    def amount(e):
        rest = F.substring(e["_p"], F.instr(e["_p"], ":") + 1, 1 << 30)
        return F.when(e["_c"] & rest.rlike(DECIMAL_PATTERN), rest.try_cast("float"))

    typed = F.transform(entries, lambda e: F.struct(e["category"].alias("category"),
                                                    amount(e).alias("amount")))
    first_only = F.filter(
        typed,
        lambda e, i: ~F.exists(F.slice(typed, 1, i), lambda p: p["category"] == e["category"]))
    raw = F.col(c) if isinstance(c, str) else c
    return F.when(raw.isNull() | (text == ""),
                  F.array().cast("array<struct<category:string,amount:float>>")) \
        .otherwise(first_only)


def consume_map(c="consume") -> F.Column:
    """The spending text as map<string, float>: category to amount, first entry wins."""
    return F.map_from_entries(consume_entries(c))


def decode_consume(consume: DataFrame) -> DataFrame:
    """One row per kept spending entry: user, day stamp, category, amount."""
    return consume.select("user_id", "consume_time", F.inline(consume_entries("consume")))


def spend_by_category(entries: DataFrame) -> DataFrame:
    """Per user and category: total amount, entries and distinct UTC days."""
    return (entries.groupBy("user_id", "category")
            .agg(F.coalesce(F.sum(F.col("amount").cast("double")), F.lit(0.0)).alias("amount"),
                 F.count(F.lit(1)).alias("entries"),
                 F.count_distinct(utc_day("consume_time")).alias("days")))
