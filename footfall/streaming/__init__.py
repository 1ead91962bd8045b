"""Structured Streaming jobs over the message log.

Each job is a class that runs against a `Warehouse`. A companion function taking
`(spark, tables_dir)` replays a snapshot's messages through the job, stopping and restarting it
partway, and returns the job's output.
"""
