"""Building blocks shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def smallest_by(order: list, values: list) -> Column:
    """Aggregate expressions picking, per group, the row smallest by ``order``.

    ``order`` is a list of ``(column, descending)`` pairs, compared in turn
    with NULLs last. The pick is a ``min`` over a struct, so it combines
    partially on the map side and a hot group never lands in one task whole.
    Descending order is only defined for numeric columns. Use
    :func:`unpack_smallest` on the aggregated result.
    """
    fields = []
    for i, (col, descending) in enumerate(order):
        c = F.col(col) if isinstance(col, str) else col
        fields.append(c.isNull().alias(f"_n{i}"))
        fields.append((-c.cast("double") if descending else c).alias(f"_v{i}"))
    for v in values:
        fields.append(F.col(v).alias(f"_x_{v}"))
    return F.min(F.struct(*fields)).alias("_best")


def unpack_smallest(df: DataFrame, values: list) -> DataFrame:
    """Expand the struct produced by :func:`smallest_by` into value columns."""
    return df.select(*[c for c in df.columns if c != "_best"],
                     *[F.col(f"_best._x_{v}").alias(v) for v in values])


def top_n(df: DataFrame, group_cols: list, order: list, n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under a total order, numbered from 1.

    Spark plans ``row_number() <= n`` with a partial group limit before the
    shuffle, so each map task forwards at most ``n`` rows per group and a
    hot group cannot flood one reducer.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n).withColumn(rank_col, F.col(rank_col).cast("int"))


def with_position(sorted_df: DataFrame, pos_col: str = "pos") -> DataFrame:
    """Number the rows of a globally sorted DataFrame 1..n without one-task windows.

    Each row of the range-sorted output is tagged with its partition and
    its index inside the partition, and the tagged table is written once
    (so the tags are fixed); per-partition row counts are summed into
    offsets over a table of one row per partition, and each row's position
    is its partition's offset plus its index inside the partition.
    """
    from cellpulse.session import materialize

    marked = materialize(sorted_df
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()), "positions")
    counts = marked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    offsets = offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    # One row per partition of the sort: bounded by the partition count.
    joined = marked.join(F.broadcast(offsets), "_pid")
    index_in_part = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (joined.withColumn(pos_col, F.col("_off") + index_in_part + 1)
            .drop("_pid", "_mid", "_off"))


def sized_broadcast(df: DataFrame, max_rows: int, bound_from: DataFrame | None = None) -> DataFrame:
    """Broadcast a lookup table only if it has at most ``max_rows`` rows.

    The count runs once on the lookup side, or on ``bound_from`` when the
    lookup is derived from it and cannot have more rows (a Parquet table's
    row count comes from file footers). Above the bound the table is
    returned as it is and Spark plans a shuffle join instead.
    """
    n = (bound_from if bound_from is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df
