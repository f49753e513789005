"""Predefined queries. Each takes a SparkSession and a dataset directory and returns a DataFrame.

A dataset contains a warehouse snapshot as of `SNAPSHOT_AT` and the following year's deliveries,
which are loaded at `RUN_AT`. Queries that modify tables write only to scratch space.
"""

from datetime import datetime

SNAPSHOT_AT = datetime(2025, 1, 1)
RUN_AT = datetime(2026, 1, 1)
