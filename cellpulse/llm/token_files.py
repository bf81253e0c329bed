"""Token ids of a corpus as Parquet files that can be read selectively.

One row holds one document: its key, where its ids begin within the part, how
many there are, and the ids as a list column. Ids are dictionary-encoded and
row groups and pages are kept small, so the page index lets a reader fetch a
few documents, or only the counts, without touching the rest.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.llm.batches import text_slices, with_columns
from cellpulse.llm.tokens import corpus_encoder, tokenizer_path
from cellpulse.session import scratch_path

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
}


def encoded_lists(texts: pa.Array, path: str, end_id: int | None) -> pa.Array:
    """Each text's ids as a list array, with ``end_id`` behind each if there is one."""
    ids, ends = corpus_encoder(path).encode(texts)
    if end_id is not None:
        ids = np.insert(ids, ends, end_id)
        ends = ends + np.arange(1, len(ends) + 1)
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                    pa.array(ids.astype(np.int32)))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id",
                      text: str = "text", end_id: int | None = None) -> None:
    """Encode all texts and write them to a new folder in ascending key order.

    A null text counts as empty and still gets the end id; null keys come
    first; rows that repeat a key are all written, next to each other. Each
    part is a range of keys, and parts are numbered in key order.
    """
    def run(batches):
        part, start = TaskContext.get().partitionId(), 0
        for piece in text_slices(batches, text):
            lists = encoded_lists(piece.column(text), tokenizer, end_id)
            sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
            yield with_columns(piece, drop=(text,), part=pa.array(np.full(len(sizes), part, np.int32)),
                               part_start=pa.array(start + np.cumsum(sizes) - sizes),
                               n_tokens=pa.array(sizes), ids=lists)
            start += int(sizes.sum())

    kind = docs.schema[key].dataType.simpleString()
    (docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
     .mapInArrow(run, f"`{key}` {kind}, part int, part_start long, n_tokens long, ids array<int>")
     .write.options(**FILE_OPTIONS).parquet(folder))


def read_token_files(spark, folder: str) -> DataFrame:
    """The written rows with ``start``, the number of ids in all documents before.

    The parts' totals come from the count column alone; there is one row for
    each part, so their running sum is small and can be sent to every task.
    Columns that a query does not use, the ids included, are not read.
    """
    rows = spark.read.parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return (rows.join(F.broadcast(parts), "part")
            .withColumn("start", F.col("before") + F.col("part_start"))
            .drop("part", "part_start", "before"))


def with_checksum(rows: DataFrame, column: str = "ids") -> DataFrame:
    """Replace a list of ids by the CRC-32 of its little-endian 32-bit words."""
    def run(batches):
        for batch in batches:
            lists = batch.column(column)
            at = lists.offsets.to_numpy()
            words = memoryview(lists.values.to_numpy().astype("<u4")).cast("B")
            sums = [crc32(words[4 * a:4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield with_columns(batch, drop=(column,), ids_crc32=pa.array(sums, pa.int64()))

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != column]
    return rows.mapInArrow(run, ", ".join([*kept, "ids_crc32 long"]))


def token_file_index(spark, folder: str) -> DataFrame:
    """Write the documents table as token files and describe each document from them:
    position, number of ids and checksum."""
    target = scratch_path(spark, "tokens")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target,
                      tokenizer_path("word_bpe_49k.json"), end_id=2)
    return with_checksum(read_token_files(spark, target)).select(
        "doc_id", "start", "n_tokens", "ids_crc32")
