"""Query plans over the panel tables: each takes ``(spark, folder)`` and
returns a DataFrame.  Reference SQL for DuckDB sits beside the plans whose
result it can state exactly."""
