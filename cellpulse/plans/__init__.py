"""Whole jobs over a folder of warehouse tables.

Each query function takes ``(spark, folder)``, reads the tables it needs
from ``folder`` and returns the result DataFrame without running it. Where
SQL can state a query's result, the module keeps it beside the query as a
``*_SQL`` constant written for DuckDB over views named like the tables;
the tests compare the two.
"""
