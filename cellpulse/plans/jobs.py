"""Whole jobs that write their results: the runbooks of the package.

Each job reads its inputs, writes the result (and any rejected input, with
the reason) under the given paths, and returns counts. Results go to new
folders only; a job refuses to write into an existing output folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators import calls as call_ops
from cellpulse.operators import interests as interest_ops
from cellpulse.operators import mobility as mobility_ops
from cellpulse.operators import segments as segment_ops
from cellpulse.operators import usage as usage_ops
from cellpulse.session import materialize
from cellpulse.sinks.text import (
    delimited_lines, write_cluster_members, write_delimited, write_lines,
    write_usage_buckets, write_vectors,
)
from cellpulse.sources.lines import (
    parse_call_lines, parse_interest_lines, parse_net_lines, read_traces,
)


def _count(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    return spark.read.format(fmt).load(path).count()


# ---------------------------------------------------------------------- calls

def run_call_detail_job(spark: SparkSession, calls: DataFrame, out_path: str,
                        quarantine_path: str) -> dict:
    """Call detail as tab-separated text (direction as 1/0); incomplete rows quarantined."""
    clean, rejected = call_ops.complete_calls(calls.select(*call_ops.CALL_COLUMNS))
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    write_delimited(call_ops.call_detail(clean), out_path)
    return {"rejected": _count(spark, quarantine_path),
            "output": _count(spark, out_path, "text")}


def run_call_text_job(spark: SparkSession, lines: DataFrame, out_path: str,
                      quarantine_path: str) -> dict:
    """Call detail from raw lines; rejected lines kept with file, line number and reason."""
    parsed = parse_call_lines(lines)
    (parsed.where(F.col("reject_reason").isNotNull())
     .select("file_name", "line_no", "line", "reject_reason")
     .write.mode("errorifexists").parquet(quarantine_path))
    good = parsed.where(F.col("reject_reason").isNull()).select(*call_ops.CALL_COLUMNS)
    write_delimited(call_ops.call_detail(good), out_path)
    return {"rejected": _count(spark, quarantine_path),
            "output": _count(spark, out_path, "text")}


def run_clean_calls_job(spark: SparkSession, calls: DataFrame, out_path: str,
                        quarantine_path: str) -> dict:
    """Distinct complete call rows; counts of rejected rows and removed repeats."""
    clean, rejected = call_ops.clean_call_records(calls)
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    clean.write.mode("errorifexists").parquet(out_path)
    counts = calls.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(F.greatest(*[F.col(c).isNull() for c in call_ops.CALL_COLUMNS])).alias("rejected"),
    ).first()
    kept = _count(spark, out_path)
    return {"input": counts["input"], "rejected": counts["rejected"], "output": kept,
            "removed_repeats": counts["input"] - counts["rejected"] - kept}


# ---------------------------------------------------------------------- usage

def run_usage_job(spark: SparkSession, lines: DataFrame, out_path: str,
                  quarantine_path: str) -> dict:
    """The usage job: validated lines, five sums per key, 20 bucket outputs."""
    parsed = parse_net_lines(lines)
    (parsed.where(F.col("status") != "ok")
     .select("file_name", "line_no", "line", F.col("status").alias("reject_reason"))
     .write.mode("errorifexists").parquet(quarantine_path))
    totals = usage_ops.usage_totals(parsed.where(F.col("status") == "ok"))
    write_usage_buckets(usage_ops.usage_report(totals), out_path)
    return {"rejected": _count(spark, quarantine_path),
            "output": _count(spark, out_path, "text")}


def declare_spending_view(spark: SparkSession, consume: DataFrame,
                          name: str = "user_consume_detail") -> DataFrame:
    """Declare the decoded spending table as a view over the raw text rows.

    Nothing is copied: every query on the view decodes the raw
    'category:amount' text as it reads it.
    """
    from cellpulse.operators.spending import decode_consume

    decoded = decode_consume(consume)
    decoded.createOrReplaceTempView(name)
    return spark.table(name)


# ------------------------------------------------------------------ interests

def export_user_interest(spark: SparkSession, net: DataFrame, table_path: str,
                         text_path: str) -> int:
    """Write the interest table, then its tab-separated text export in ``pos`` order."""
    ordered = interest_ops.order_user_interest(interest_ops.user_interest(net))
    ordered.write.mode("errorifexists").parquet(table_path)
    table = spark.read.parquet(table_path)
    export = table.orderBy("pos").drop("pos")
    write_delimited(export, text_path)
    return table.count()


def run_dedupe_job(spark: SparkSession, lines: DataFrame, out_path: str,
                   quarantine_path: str) -> dict:
    """One interest line per user and item, ordered by user then item."""
    parsed = parse_interest_lines(lines)
    (parsed.where(F.col("reject_reason").isNotNull())
     .select("file_name", "line_no", "line", "reject_reason")
     .write.mode("errorifexists").parquet(quarantine_path))
    kept = interest_ops.dedupe_user_items(parsed.where(F.col("reject_reason").isNull()))
    write_delimited(kept.orderBy("user_id", "item_code"), out_path)
    return {"rejected": _count(spark, quarantine_path), "output": _count(spark, out_path, "text")}


def write_interest_tags(tags: DataFrame, path: str) -> None:
    """User and tag list as tab-separated lines, ordered by user."""
    write_delimited(tags.orderBy("user_id"), path, null_text=None)


# ------------------------------------------------------------------- mobility

def write_trajectory_state(merged: DataFrame, path: str) -> None:
    """Merged trajectories as trace-format lines: user, tab, moves text."""
    write_delimited(merged.select("user_id", "text"), path, null_text=None)


def run_incremental_merge(spark: SparkSession, state_path: str, new_traces: DataFrame,
                          out_path: str) -> DataFrame:
    """Merge new trace lines into the state at ``state_path``; write the new state.

    The earlier state is only read; the new state goes to ``out_path`` and
    is complete once that folder exists. Returns the new state as a table.
    """
    state = read_traces(spark, state_path).select("user_id", F.col("payload").alias("text"))
    merged = materialize(mobility_ops.incremental_merge(state, new_traces), "trajectories")
    write_trajectory_state(merged, out_path)
    return merged


def run_trajectory_job(spark: SparkSession, traces: DataFrame, cell_sites: DataFrame,
                       out_path: str) -> int:
    """Annotated trajectories, one tab-separated line per user.

    The site list reaches every task as a broadcast lookup.
    """
    lines = mobility_ops.annotated_trajectories(traces, cell_sites)
    write_delimited(lines, out_path, null_text=None)
    return _count(spark, out_path, "text")


def run_phone_trace_job(calls: DataFrame, texts: DataFrame, out_path: str) -> DataFrame:
    """Moves seen by calls and messages, written as trace lines that the trace jobs read.

    Returns the moves as a table.
    """
    moves = materialize(mobility_ops.phone_traces(calls, texts), "phone-moves")
    write_delimited(mobility_ops.trace_lines(moves), out_path, null_text=None)
    return moves


# ------------------------------------------------------------------- segments

def run_segmentation(spark: SparkSession, net: DataFrame, dictionary: DataFrame, out_root: str,
                     k: int = 10, max_iter: int = 20, tol: float = 0.01, seed: int = 42,
                     min_value: float = 10, run_name: str | None = None) -> DataFrame:
    """The segmentation run, each stage written under a new dated folder.

    Stages: interest export, user vectors (read back for fitting), k-means
    centres (the model that a later run reloads), and the per-cluster export. Returns ``(user_id,
    cluster_id)`` read back from the export.
    """
    run_name = run_name or _dt.datetime.now(_dt.timezone.utc).strftime("run=%Y%m%dT%H%M%S%fZ")
    root = f"{out_root.rstrip('/')}/{run_name}"
    export_user_interest(spark, net, f"{root}/interest_table", f"{root}/interest_text")
    interest = spark.read.parquet(f"{root}/interest_table").drop("pos")
    write_vectors(segment_ops.user_item_entries(interest, dictionary, min_value), f"{root}/vectors")
    features = segment_ops.dense_from_entries("entries", dictionary.count()).alias("features")
    vectors = spark.read.parquet(f"{root}/vectors").select("user_id", "entries", features)
    centers, _, _ = segment_ops.fit_user_clusters(spark, vectors, k=k, max_iter=max_iter, tol=tol, seed=seed,
                                                  model_path=f"{root}/centers", entries="entries")
    assigned = segment_ops.assign_entries(vectors, centers)
    write_cluster_members(assigned, f"{root}/clusters", features)
    return spark.read.parquet(f"{root}/clusters").select("user_id", "cluster_id")


__all__ = ["run_call_detail_job", "run_call_text_job", "run_clean_calls_job", "run_usage_job",
           "declare_spending_view", "export_user_interest", "run_dedupe_job",
           "write_interest_tags", "write_trajectory_state", "run_incremental_merge",
           "run_trajectory_job", "run_phone_trace_job", "run_segmentation", "delimited_lines", "write_lines"]
