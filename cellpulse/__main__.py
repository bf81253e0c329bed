"""Command line: run one query over a folder of tables and write the result.

    python -m cellpulse list
    python -m cellpulse run QUERY TABLES_FOLDER OUTPUT_FOLDER [--format parquet|csv]

The output folder must not exist yet. Queries are the table-level plans in
``cellpulse.plans``; jobs with their own layouts (bucketed text, quarantine,
streaming) are called from Python.
"""

from __future__ import annotations

import argparse
import sys

from cellpulse.plans import calls, interests, mobility, segments, subscribers, usage, warehouse

MODULES = (calls, usage, interests, subscribers, mobility, segments, warehouse)
# Helpers of the plans that are not queries of (spark, folder).
SKIP = {"clustered", "cluster_prefixed_records", "loaded_files", "declare_usage_table", "load_usage_files",
        "run_interest_library"}


def available() -> dict:
    """Query name to function of (spark, folder), for every table-level plan."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and getattr(fn, "__module__", "") == module.__name__
                    and not name.startswith("_") and name not in SKIP):
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="cellpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("query")
    run.add_argument("tables")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    queries = available()
    if args.command == "list":
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'list'")
    from cellpulse.session import build_session

    spark = build_session(f"cellpulse-{args.query}")
    result = queries[args.query](spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
