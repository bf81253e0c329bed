"""Headerless delimited text and partitioned outputs.

All writers use Spark's default save mode, which refuses to write into an
existing output folder, so a rerun can never mix with or clobber an earlier
result. Output folders appear only when the job commits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

NULL_TEXT = "\\N"


def _as_text(df: DataFrame, name: str, null_text: str | None) -> Column:
    col = F.col(name)
    if isinstance(df.schema[name].dataType, BooleanType):
        col = F.when(col, F.lit("1")).when(~col, F.lit("0"))
    else:
        col = col.cast("string")
    return F.coalesce(col, F.lit(null_text)) if null_text is not None else col


def delimited_lines(df: DataFrame, sep: str = "\t", null_text: str | None = NULL_TEXT,
                    keep: tuple = ()) -> DataFrame:
    """One text line per row: fields joined by ``sep``, booleans as 1/0, NULL as ``\\N``."""
    fields = [c for c in df.columns if c not in keep]
    line = F.concat_ws(sep, *[_as_text(df, c, null_text) for c in fields])
    return df.select(*keep, line.alias("value"))


def write_lines(lines: DataFrame, path: str, partition_by: tuple = ()) -> None:
    """Write a ``value`` column as text; fails if ``path`` already exists."""
    writer = lines.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t",
                    null_text: str | None = NULL_TEXT) -> None:
    """Materialise a result as headerless delimited text."""
    write_lines(delimited_lines(df, sep, null_text), path)


def write_usage_buckets(report: DataFrame, path: str) -> None:
    """Usage report lines in one output folder per bucket (``bucket=N``).

    Rows are gathered by bucket to keep files few; a large bucket is split
    over several tasks, which write into its one folder.
    """
    lines = report.select("bucket", F.col("line").alias("value"))
    write_lines(lines.hint("rebalance", "bucket"), path, partition_by=("bucket",))


def write_vectors(vectors: DataFrame, path: str) -> None:
    """Store keyed vectors for the clustering stage to read back."""
    vectors.write.mode("errorifexists").parquet(path)


def write_cluster_members(assigned: DataFrame, path: str, features: str | Column = "features") -> None:
    """Each user with cluster and vector, one output folder per cluster.

    A large cluster is split over several tasks, which write into its folder.
    ``features`` may be an expression that widens compact vectors: rows are moved
    and sorted as they come, and each vector is widened as it is written.
    """
    vector = F.col(features) if isinstance(features, str) else features
    (assigned.hint("rebalance", "cluster_id").sortWithinPartitions("cluster_id")
     .select("cluster_id", "user_id", vector.alias("features"))
     .write.mode("errorifexists").partitionBy("cluster_id").parquet(path))
