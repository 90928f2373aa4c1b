"""matchday: JSON sports feeds turned into analytics tables with Spark.

The package fetches provider feeds from a table of requests, parses and flattens
the JSON responses into fixed schemas, keeps Parquet snapshots per run, refreshes
raw, silver and gold tables, and reports on loads, fetch health and data quality.
"""
