"""Read-only analyses of the event store and the daily reports.

Each analysis is a DataFrame transformation, paired with a `(spark, tables_dir)` entry point that
runs it on a snapshot.
"""
