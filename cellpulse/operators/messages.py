"""Text messages: per-subscriber summaries and daily volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.times import utc_day


def text_message_summary(texts: DataFrame) -> DataFrame:
    """Per user: sent, received and undirected messages, active days, characters.

    Characters are Unicode code points of the content (an emoji is one).
    """
    return (texts.groupBy("user_id")
            .agg(F.count_if(F.col("is_out")).alias("sent"),
                 F.count_if(~F.col("is_out")).alias("received"),
                 F.count_if(F.col("is_out").isNull()).alias("unknown"),
                 F.count_distinct(utc_day("text_time")).alias("days"),
                 F.coalesce(F.sum(F.char_length("content")), F.lit(0)).cast("bigint").alias("chars")))


def direction(is_out="is_out") -> F.Column:
    col = F.col(is_out)
    return (F.when(col, F.lit("out")).when(~col, F.lit("in")).otherwise(F.lit("unknown")))


def text_daily_volume(texts: DataFrame) -> DataFrame:
    """Messages and distinct users per UTC day and direction."""
    return (texts.groupBy(utc_day("text_time").alias("day"), direction().alias("direction"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("user_id").alias("users")))


def text_hourly(texts: DataFrame) -> DataFrame:
    """Messages and distinct users per UTC hour and cell (rows with a cell only)."""
    from cellpulse.functions.times import utc_hour

    return (texts.where(F.col("location").isNotNull())
            .groupBy(utc_hour("text_time").alias("hour"), "location")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("user_id").alias("users")))
