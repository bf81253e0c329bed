"""cellpulse: Spark jobs over mobile-subscriber data.

The package turns raw call records, usage lines, interest lines, text messages,
spending records and cell-site traces into per-subscriber tables: call detail,
traffic totals, interest tags, trajectories with travel modes, and k-means
segments. Every job is a DataFrame plan that Catalyst optimises; nothing is
pulled through the Spark driver except small lookup tables of checked size and
k-means centres.

Layout:
    sources/    readers for the warehouse tables and for raw delimited text
    functions/  column expressions (strict number parsing, times, distances)
    operators/  table-level operators, DataFrame in, DataFrame out
    plans/      whole jobs over a folder of tables, and their writers
    sinks/      delimited text, bucketed and per-cluster outputs
    streaming/  Structured Streaming versions of the keyed jobs
"""

__version__ = "0.1.0"
