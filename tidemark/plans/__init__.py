"""Whole jobs: each reads its tables from a data folder, runs its operators and writes its outputs.

Every public function here takes ``(spark, data_dir)`` plus keyword
parameters with defaults, and returns the job's result as a DataFrame.
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect, tables registered as views) for every job it can state."""
    from tidemark.plans import catalogs_sql, landing_sql, metrics_sql, reconcile_sql, sheets_sql, streams_sql

    merged: dict[str, str] = {}
    for module in (sheets_sql, catalogs_sql, landing_sql, metrics_sql, reconcile_sql, streams_sql):
        merged.update(module.ORACLE_SQL)
    return merged
