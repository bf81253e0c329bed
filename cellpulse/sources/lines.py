"""Parsers for raw delimited lines, and file readers built on them.

Every parser takes a DataFrame with a string column of raw lines (by default
``line``) and returns typed columns plus a ``reject_reason`` that is NULL for
accepted lines. The same parsers back the file readers at the bottom, which
read text files with ``spark.read.text`` so that the text layouts live here
and nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions.text import (
    java_field_count, parse_int, parse_long, split_blanks, split_keep,
    strip_trailing_empty, trim_control,
)

CALL_FIELDS = [("from_id", "bigint"), ("to_id", "bigint"), ("call_time", "bigint"),
               ("duration", "int"), ("send_location", "int"), ("receive_location", "int")]

NET_FIELDS = [("item_code", "string"), ("item_name", "string"), ("client_type", "string"),
              ("up_flow", "bigint"), ("down_flow", "bigint"), ("total_flow", "bigint"),
              ("total_time", "bigint"), ("total_count", "bigint"), ("province_id", "int"),
              ("user_id", "bigint"), ("busi_type", "string")]

INTEREST_FIELDS = [("user_id", "bigint"), ("item_code", "string"), ("item_name", "string"),
                   ("total_count", "bigint"), ("total_flow", "bigint"), ("total_time", "bigint"),
                   ("client_type", "string"), ("busi_type", "string")]

TRACE_FIELDS = [("user_id", "bigint"), ("payload", "string")]


def _typed(text: Column, type_name: str) -> Column:
    if type_name == "bigint":
        return parse_long(text)
    if type_name == "int":
        return parse_int(text)
    return text


def _parsed_once(parsed: DataFrame, original: list) -> DataFrame:
    """Emit the parsed fields of each line through a one-row generator.

    Later filters on the parsed fields (reject reason, status) then read
    the generator's output; without it Spark would push them below the
    projection and parse every line a second time inside the filter.
    """
    derived = [c for c in parsed.columns if c not in original]
    return parsed.select(*original, F.inline(F.array(F.struct(*derived))))


def _lenient(text: Column, type_name: str) -> Column:
    # Numbers that do not parse become NULL, text stays as it is.
    return _typed(text, type_name).cast(type_name) if type_name != "string" else text


# ---------------------------------------------------------------- call records

def parse_call_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Six whitespace-separated numbers per line; extra tokens are ignored.

    A line with fewer than six tokens, or whose first six tokens are not all
    plain integers within their types, is rejected whole.
    """
    tokens = split_blanks(F.col(line_col))
    out = lines.withColumn("_tok", tokens)
    typed = [_typed(F.get(F.col("_tok"), i), t).alias(name)
             for i, (name, t) in enumerate(CALL_FIELDS)]
    out = out.select("*", *typed)
    all_ok = None
    for name, _ in CALL_FIELDS:
        cond = F.col(name).isNotNull()
        all_ok = cond if all_ok is None else all_ok & cond
    reason = (F.when(F.size("_tok") < 6, F.lit("too_few_fields"))
              .when(~all_ok, F.lit("bad_number")))
    return _parsed_once(out.withColumn("reject_reason", reason).drop("_tok"), lines.columns)


# ------------------------------------------------------------------ usage lines

NET_NUMERIC = {"up_flow", "down_flow", "total_flow", "total_time", "total_count",
               "user_id", "item_code", "province_id"}


def parse_net_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Usage lines as the usage job reads them.

    The line is trimmed, trailing empty fields are dropped, and exactly 11
    comma-separated fields must remain. item_code and province_id must be
    32-bit integers and the five measures and user_id 64-bit integers;
    text fields are kept exactly. Adds ``fields``, ``status`` ('ok',
    'field_count' or 'bad_number'), ``item_code_int`` and the typed columns.
    """
    trimmed = trim_control(F.col(line_col))
    out = lines.withColumn("_trim", trimmed)
    out = out.withColumn("fields", java_field_count(F.col("_trim"), ","))
    out = out.withColumn("_parts", split_keep(strip_trailing_empty(F.col("_trim"), ","), ","))
    cols = []
    for i, (name, t) in enumerate(NET_FIELDS):
        raw = F.get(F.col("_parts"), i)
        if name == "item_code":
            cols.append(raw.alias("item_code"))
            cols.append(parse_int(raw).alias("item_code_int"))
        else:
            cols.append(_typed(raw, t).alias(name))
    out = out.select("*", *cols)
    numbers_ok = None
    for name, _ in NET_FIELDS:
        if name in NET_NUMERIC:
            c = F.col("item_code_int" if name == "item_code" else name).isNotNull()
            numbers_ok = c if numbers_ok is None else numbers_ok & c
    status = (F.when(F.col("fields") != 11, F.lit("field_count"))
              .when(~numbers_ok, F.lit("bad_number"))
              .otherwise(F.lit("ok")))
    out = (out.withColumn("status", status)
           .withColumn("reject_reason", F.when(F.col("status") != "ok", F.col("status")))
           .drop("_trim", "_parts"))
    return _parsed_once(out, lines.columns)


def warehouse_net_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Usage lines as a delimited-text warehouse table reads them.

    Split on every ',' with nothing trimmed; field i fills column i, missing
    fields are NULL, extra fields are dropped, and a number that does not
    parse is NULL. Text fields keep every character, a trailing CR included.
    """
    parts = split_keep(F.col(line_col), ",")
    cols = [_lenient(F.get(parts, i), t).alias(name) for i, (name, t) in enumerate(NET_FIELDS)]
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(*keep, *cols)


# --------------------------------------------------------------- interest lines

def parse_interest_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """User-first interest lines: trimmed, split on tabs, eight fields.

    Adds the typed fields, ``item_code_int`` (NULL if the code is not a
    32-bit integer) and ``reject_reason``: 'bad_user' when field 1 is not a
    64-bit integer, 'bad_item' when field 2 is not a 32-bit integer.
    Missing trailing fields are NULL.
    """
    parts = F.split(trim_control(F.col(line_col)), "\t", -1)
    out = lines.withColumn("_parts", parts)
    cols = []
    for i, (name, t) in enumerate(INTEREST_FIELDS):
        raw = F.get(F.col("_parts"), i)
        cols.append(_typed(raw, t).alias(name))
        if name == "item_code":
            cols.append(parse_int(raw).alias("item_code_int"))
    out = out.select("*", *cols)
    reason = (F.when(F.col("user_id").isNull(), F.lit("bad_user"))
              .when(F.col("item_code_int").isNull(), F.lit("bad_item")))
    return _parsed_once(out.withColumn("reject_reason", reason).drop("_parts"), lines.columns)


# ------------------------------------------------------------------ file readers

def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def _finish(parsed: DataFrame, fields, on_error: str) -> DataFrame:
    """Apply an error policy: 'fail' stops the job on the first bad line,
    'drop' leaves bad lines out, 'null' keeps them as all-NULL rows."""
    names = [n for n, _ in fields]
    ok = F.col("reject_reason").isNull()
    if on_error == "fail":
        guard = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed line: "), F.col("line"))))
        return parsed.where(guard).select(*names)
    if on_error == "drop":
        return parsed.where(ok).select(*names)
    if on_error == "null":
        return parsed.select(*[F.when(ok, F.col(n)).alias(n) for n in names])
    raise ValueError(f"on_error must be 'fail', 'drop' or 'null', not {on_error!r}")


def read_call_records(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Call-record text files: six numbers per line split on blanks."""
    return _finish(parse_call_lines(_read_lines(spark, path)), CALL_FIELDS, on_error)


def read_net_detail(spark: SparkSession, path: str, exact_fields: bool = False,
                    on_error: str = "null") -> DataFrame:
    """Usage text files, 11 comma-separated fields.

    With ``exact_fields`` the usage job's rules apply (trim, exactly 11
    fields, strict numbers) and ``on_error`` decides what happens to the
    rest; otherwise lines are read as a delimited warehouse table does.
    """
    lines = _read_lines(spark, path)
    if exact_fields:
        return _finish(parse_net_lines(lines), NET_FIELDS, on_error)
    return warehouse_net_rows(lines)


def read_interest_rows(spark: SparkSession, path: str, on_error: str = "drop",
                       any_item: bool = False) -> DataFrame:
    """User-first, tab-separated interest lines.

    With ``any_item`` a line whose item code is no integer is not a bad line;
    merging tags needs those too, since it only reads the user and the tag.
    """
    parsed = parse_interest_lines(_read_lines(spark, path))
    if any_item:
        parsed = parsed.withColumn(
            "reject_reason", F.when(F.col("user_id").isNull(), F.col("reject_reason")))
    return _finish(parsed, INTEREST_FIELDS, on_error)


def read_traces(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Trace lines: user id, a tab, then the packed moves.

    A line without a tab, or whose user is not a 64-bit integer, is a bad line.
    """
    lines = _read_lines(spark, path)
    parts = F.split(F.col("line"), "\t", 2)
    parsed = lines.select("line", parse_long(F.get(parts, 0)).alias("user_id"), F.get(parts, 1).alias("payload"))
    reason = F.when(F.col("payload").isNull(), "no_moves").when(F.col("user_id").isNull(), "bad_user")
    return _finish(parsed.withColumn("reject_reason", reason), TRACE_FIELDS, on_error)


def read_site_list(spark: SparkSession, path: str) -> DataFrame:
    """Site list text, 'site lng lat' per line, with each line's position.

    Each file is read whole so that line positions are exact; the site list
    is a small lookup file.
    """
    files = spark.read.text(path, wholetext=True)
    lines = files.select(F.posexplode(F.split(F.col("value"), "\r?\n")).alias("line_no", "line"))
    parts = F.split(F.col("line"), "[ \t]", -1)
    return (lines.where(F.trim(F.col("line")) != "")
            .select(F.get(parts, 0).alias("site_id"),
                    F.get(parts, 1).try_cast("double").alias("lng"),
                    F.get(parts, 2).try_cast("double").alias("lat"),
                    F.col("line_no").cast("int").alias("line_no")))


def read_item_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Item dictionary text, '\\x01'-separated; the line number is the vector index."""
    files = spark.read.text(path, wholetext=True)
    lines = files.select(F.posexplode(F.split(F.col("value"), "\r?\n")).alias("item_index", "line"))
    parts = F.split(F.col("line"), "\u0001", -1)
    return (lines.where(F.col("line") != "")
            .select(F.col("item_index").cast("int").alias("item_index"),
                    F.get(parts, 0).alias("item_code"),
                    F.get(parts, 1).alias("item_name")))


def _text(parts: Column, index: int) -> Column:
    """A text field; ``\\N`` reads as NULL."""
    field = F.get(parts, index)
    return F.when(field != "\\N", field)


def read_user_base(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated subscriber profiles: user_id, pack, vip_level, ol_days."""
    parts = split_keep(F.col("line"), "\t")
    return _read_lines(spark, path).select(
        parse_long(F.get(parts, 0)).alias("user_id"), _text(parts, 1).alias("pack"),
        _text(parts, 2).alias("vip_level"), parse_int(F.get(parts, 3)).alias("ol_days"))


def _flag(text: Column) -> Column:
    return (F.when(text.isin("1", "true", "TRUE", "True"), F.lit(True))
            .when(text.isin("0", "false", "FALSE", "False"), F.lit(False)))


def read_user_call_detail(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated per-subscriber call detail; the direction is '1' or '0'."""
    parts = split_keep(F.col("line"), "\t")
    return _read_lines(spark, path).select(
        parse_long(F.get(parts, 0)).alias("user_id"), parse_long(F.get(parts, 1)).alias("peer_id"),
        parse_long(F.get(parts, 2)).alias("call_time"), _flag(F.get(parts, 3)).alias("is_out"),
        parse_int(F.get(parts, 4)).alias("duration"), _text(parts, 5).alias("location"))


def read_user_text_detail(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated text messages; content is the rest of the line."""
    parts = F.split(F.col("line"), "\t", 5)
    return _read_lines(spark, path).select(
        parse_long(F.get(parts, 0)).alias("user_id"), parse_long(F.get(parts, 1)).alias("text_time"),
        _flag(F.get(parts, 2)).alias("is_out"), _text(parts, 3).alias("location"),
        _text(parts, 4).alias("content"))


def read_user_consume_detail(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated spending rows; the third field is raw 'k:v,k:v' text."""
    parts = split_keep(F.col("line"), "\t")
    return _read_lines(spark, path).select(
        parse_long(F.get(parts, 0)).alias("user_id"),
        parse_long(F.get(parts, 1)).alias("consume_time"), _text(parts, 2).alias("consume"))


USER_INTEREST_FIELDS = [("province_id", "int"), ("user_id", "bigint"), ("item_code", "string"),
                        ("item_name", "string"), ("total_flow", "bigint"),
                        ("total_count", "bigint"), ("total_time", "bigint"),
                        ("up_flow", "bigint"), ("down_flow", "bigint"),
                        ("client_type", "string"), ("busi_type", "string")]


def read_user_interest(spark: SparkSession, path: str) -> DataFrame:
    """The province-first, tab-separated interest export; ``\\N`` reads as NULL."""
    parts = split_keep(F.col("line"), "\t")
    cols = []
    for i, (name, t) in enumerate(USER_INTEREST_FIELDS):
        cols.append(_lenient(_text(parts, i), t).alias(name))
    return _read_lines(spark, path).select(*cols)
