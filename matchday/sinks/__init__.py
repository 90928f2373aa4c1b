"""Sinks: versioned tables, per-run snapshots, partitioned layouts and CSV export."""
