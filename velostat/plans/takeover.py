"""Taking over a deployment whose files other jobs keep reading.

The registry is a plain folder, durations lie in ``start_date=D`` folders,
retention seeds likewise, and later stages below ``1/``, ``3/`` and ``7/``.
All are JSON Lines with one file a folder.  They are read where they lie, and
what is missing up to a date is filled in one plan for all days instead of a
run per date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.plans.common import as_date, filed_through, filing_days
from velostat.plans.duration import daily_duration
from velostat.plans.registry import update_registry
from velostat.plans.retention import retention_as_scheduled, store_chain
from velostat.plans.schedule import latest_stages, resume
from velostat.schemas import DURATION_KEYS
from velostat.sources.stores import JsonRetentionStore, PlainRegistry, duration_store


class PlainDeployment:
    """The stores of such a deployment.

    With ``file_format`` "json.gz" durations and stages are written packed, to a tenth of the
    size or less, where the other jobs read them with Spark.  Files of both kinds are read.
    """

    def __init__(self, spark: SparkSession, registry: str, durations: str, retention: str, keys: Sequence[str] = DURATION_KEYS,
                 file_format: str = "json"):
        self.keys = keys
        self.registry = PlainRegistry(spark, registry)
        self.durations = duration_store(spark, durations, keys, file_format, single_file=True)
        self.retention = JsonRetentionStore(spark, retention, keys, single_file=True, file_format=file_format)

    def catch_up(self, trips: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
        """Do what the daily runs of ``first`` to ``last`` would; returns each cohort day's highest stage as stored.

        Stored stages are extended but never rewritten, and a chain that broke
        before ``first`` is left as it is.  The registry is replaced last: until
        then a stopped catch-up can start again and sees what it saw before.
        Catching up again changes nothing.
        """
        first, last = as_date(first), as_date(last)
        trips, registry = filed_through(trips, last), self.registry.read()
        if self.retention.days():
            resume(self.retention, trips, registry, first - dt.timedelta(days=1), last)
        new = sorted(day for day in filing_days(trips) - set(self.retention.days()) if day >= first)
        if new:
            self.durations.write_days(daily_duration(trips.where(F.col("start_date").isin(new)), self.keys))
            rows = retention_as_scheduled(trips, registry, last, keys=self.keys, base=self.durations.read_days(new))
            store_chain(self.retention, rows, last)
        update_registry(self.registry, trips)
        return latest_stages(self.retention.read_all())
