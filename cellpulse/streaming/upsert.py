"""Tables that grow by whole batches and count only finished writes.

A batch's rows go to ``rows/batch_id=N/attempt=<id>``; once they are written, a
one-row record under ``commits`` names the attempt. Readers take one recorded
attempt of every batch, so a write that broke off is never seen, a batch
replayed after a restart counts once, and nothing is ever deleted.

Totals are kept as each batch's own partial results, which readers merge. From
time to time all of them are folded into one part, so that readers scan that
part and the few batches after it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

VERSION_COL = "batch_id"
ATTEMPT_COL = "attempt"


def versioned_writer(table_path: str):
    """A ``foreachBatch`` function that stores each batch's rows as one version."""
    root = table_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(
            f"{root}/rows/{VERSION_COL}={batch_id}/{ATTEMPT_COL}={attempt}")
        record = batch.sparkSession.range(1).select(
            F.lit(batch_id).cast("int").alias(VERSION_COL), F.lit(attempt).alias(ATTEMPT_COL))
        record.coalesce(1).write.mode("append").parquet(f"{root}/commits")

    return write


def committed_attempts(spark: SparkSession, table_path: str) -> DataFrame | None:
    """One finished attempt of every batch, or None before the first."""
    try:
        records = spark.read.parquet(f"{table_path.rstrip('/')}/commits")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return records.groupBy(VERSION_COL).agg(F.min(ATTEMPT_COL).alias(ATTEMPT_COL))


def read_versions(spark: SparkSession, table_path: str, schema: StructType | None = None) -> DataFrame:
    """All versions of a table, one finished attempt per batch, with ``batch_id``."""
    rows = f"{table_path.rstrip('/')}/rows"
    reader = spark.read.option("basePath", rows)
    if schema is not None:
        fields = [f for f in schema.fields if f.name != VERSION_COL]
        reader = reader.schema(StructType(fields + [StructField(VERSION_COL, IntegerType()),
                                                    StructField(ATTEMPT_COL, StringType())]))
    versions = reader.parquet(rows)
    done = committed_attempts(spark, table_path)
    if done is None:
        return versions.where("false").drop(ATTEMPT_COL)
    return versions.join(done, [VERSION_COL, ATTEMPT_COL]).drop(ATTEMPT_COL)


def _newest_fold(spark: SparkSession, table_path: str):
    """(upto, attempt) of the finished fold that covers most batches, or None."""
    try:
        records = spark.read.parquet(f"{table_path.rstrip('/')}/folds")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return records.orderBy(F.desc("upto"), ATTEMPT_COL).first()


def read_parts(spark: SparkSession, table_path: str) -> DataFrame:
    """Partial results of all finished batches: the newest fold and the batches after it."""
    batches = read_versions(spark, table_path)
    fold = _newest_fold(spark, table_path)
    if fold is None:
        return batches.drop(VERSION_COL)
    folded = spark.read.parquet(f"{table_path.rstrip('/')}/folded/{fold.attempt}")
    return folded.unionByName(batches.where(F.col(VERSION_COL) > fold.upto).drop(VERSION_COL))


def fold_parts(spark: SparkSession, table_path: str, merge, upto: int) -> None:
    """Merge the partial results of all batches up to ``upto``, the newest one, into one part.

    Like a batch it counts once it is recorded, so a fold that broke off changes nothing.
    """
    root, attempt = table_path.rstrip("/"), f"fold-{uuid.uuid4().hex}"
    merge(read_parts(spark, table_path)).write.parquet(f"{root}/folded/{attempt}")
    record = spark.range(1).select(F.lit(upto).cast("int").alias("upto"), F.lit(attempt).alias(ATTEMPT_COL))
    record.coalesce(1).write.mode("append").parquet(f"{root}/folds")


def partial_writer(table_path: str, partial, merge, fold_every: int):
    """A ``foreachBatch`` function that stores ``partial`` of each batch and folds now and then."""
    write = versioned_writer(table_path)

    def store(batch: DataFrame, batch_id: int) -> None:
        write(partial(batch), batch_id)
        if (batch_id + 1) % fold_every == 0:
            fold_parts(batch.sparkSession, table_path, merge, batch_id)

    return store
