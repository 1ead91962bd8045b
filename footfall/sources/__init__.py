"""Data sources and sinks: the message log, landing areas, partitioned tables and databases."""
