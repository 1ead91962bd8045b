"""Data quality audits for missing, duplicate or late data in messages, the event store and reports.

Each audit is a function of DataFrames, paired with a `(spark, tables_dir)` wrapper that runs it
against a snapshot.
"""
