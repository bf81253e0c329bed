"""Typed warehouse tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column layout of each warehouse table, in stored order.
TABLE_COLUMNS = {
    "call_record": ["from_id", "to_id", "call_time", "duration", "send_location",
                    "receive_location"],
    "net_detail": ["item_code", "item_name", "client_type", "up_flow", "down_flow",
                   "total_flow", "total_time", "total_count", "province_id", "user_id",
                   "busi_type"],
    "feed_lines": ["feed", "file_name", "line_no", "line"],
    "text_detail": ["user_id", "text_time", "is_out", "location", "content"],
    "consume_detail": ["user_id", "consume_time", "consume"],
    "user_base": ["user_id", "pack", "vip_level", "ol_days"],
    "traces": ["user_id", "payload"],
    "cell_sites": ["site_id", "lng", "lat", "line_no"],
    "item_dictionary": ["item_index", "item_code", "item_name"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one warehouse table; later projections and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Raw lines of one feed from the landing table, as (file_name, line_no, line)."""
    lines = read_table(spark, folder, "feed_lines")
    return lines.where(lines.feed == feed).select("file_name", "line_no", "line")
