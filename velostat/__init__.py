"""velostat: daily bike-share trip metrics on Spark.

The library keeps a registry of when each rider was first seen, computes mean
trip durations over configurable keys, and flags riders who return exactly one,
three or seven calendar days after their first trip.  Every job is written with
the DataFrame API so that Catalyst and adaptive execution plan it; inputs and
outputs are date-partitioned Parquet folders that are safe to rerun.
"""

__version__ = "0.1.0"
