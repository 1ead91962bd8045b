"""Batch jobs that modify a warehouse: regroup, summarise, and store and report maintenance.

Each job takes a `Warehouse` and has a companion function taking `(spark, tables_dir)` that runs the
job on a snapshot in a sandbox and returns its output.
"""
