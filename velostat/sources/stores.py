"""Stored outputs of the daily jobs.

* :class:`RegistryStore` keeps the rider registry as numbered snapshots.  A new
  registry is written to a fresh snapshot folder; it becomes current only when
  the store has marked it complete, so a failed write never damages the
  registry being replaced.  One writer at a time.
* :class:`PlainRegistry` keeps it as one folder that other jobs can read.
* :class:`DayStore` is a table partitioned by ``start_date`` (trips, durations).
* :class:`RetentionStore` holds the retention seed (stage 0) and the stages 1, 3
  and 7 in ``stage=S/start_date=D`` partitions; a run replaces exactly one.
* :class:`JsonRetentionStore` keeps the stages in folders of their own.

Tables are Parquet, or JSON Lines where ``file_format`` is "json".  With "json.gz"
these files are packed, which Spark's readers see by their names.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
import time
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostat.schemas import (
    DURATION_KEYS,
    REGISTRY,
    REGISTRY_COLUMNS,
    RETENTION_LAGS,
    SEED_STAGE,
    TRIPS,
    column_names,
    duration_schema,
    retention_schema,
    state_schema,
)
from velostat.session import new_work_dir
from velostat.sources import storage

log = logging.getLogger("velostat")

COMMIT_MARKER, LOCATION = "_COMMITTED", "_LOCATION"
RUN_LABEL = "_RUN_DATE="


class RegistryStore:
    """Versioned rider registry: ``<root>/version=N/`` snapshots.

    A snapshot's folder holds its rows, or a file that names the existing folder
    which does.  So a registry kept elsewhere is taken over without a copy.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_format = file_format
        self._written: list[int] = []

    def _snapshot(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"

    def _all_versions(self) -> list[int]:
        out = []
        for name in storage.child_dirs(self.spark, self.root):
            if name.startswith("version="):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def _next_version(self) -> int:
        return max(self._all_versions(), default=0) + 1

    def committed_versions(self) -> list[int]:
        return [v for v in self._all_versions()
                if storage.exists(self.spark, f"{self._snapshot(v)}/{COMMIT_MARKER}")]

    def current_version(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def read(self) -> DataFrame:
        """The current registry; a registry that does not exist yet reads as empty."""
        version = self.current_version()
        if version is None:
            log.warning("no committed registry under %s; starting empty", self.root)
            return storage.empty_frame(self.spark, REGISTRY)
        return self.read_version(version)

    def run_dates(self) -> dict[dt.date, int]:
        """The snapshot that the first finished run of each date left."""
        found = {}
        for version in self.committed_versions():
            for name in storage.child_files(self.spark, self._snapshot(version)):
                if name.startswith(RUN_LABEL):
                    found.setdefault(dt.date.fromisoformat(name.removeprefix(RUN_LABEL)), version)
        return found

    def version_of_run(self, run_date: dt.date) -> int | None:
        """The snapshot that the first finished run of a date left, if there is one."""
        return self.run_dates().get(run_date)

    def read_version(self, version: int) -> DataFrame:
        location = f"{self._snapshot(version)}/{LOCATION}"
        if storage.exists(self.spark, location):
            file_format, path = storage.read_mark(self.spark, location).split(" ", 1)
            return storage.read_or_empty(self.spark, path, REGISTRY, "registry", file_format)
        return storage.load(self.spark, self._snapshot(version), REGISTRY, self.file_format)

    def take_over(self, path: str, file_format: str = "parquet") -> int:
        """Make an existing registry folder the current snapshot where it lies.

        It is only read: the next ``replace`` writes a snapshot of this store.  A
        folder that doesn't exist reads as an empty registry.
        """
        version = self._next_version()
        storage.mark(self.spark, f"{self._snapshot(version)}/{LOCATION}", f"{file_format} {path}")
        storage.mark(self.spark, f"{self._snapshot(version)}/{COMMIT_MARKER}")
        return version

    def expire(self, keep: int = 1, reruns_from: dt.date | None = None) -> None:
        """Delete superseded snapshots written through this object, but for the last ``keep`` committed ones.

        A snapshot that a run date left stays, as a rerun of the date needs it,
        unless the date is before ``reruns_from``.  Snapshots of earlier sessions are
        left to the operator of the storage.
        """
        kept = set(self.committed_versions()[-max(1, keep):])
        kept |= {version for day, version in self.run_dates().items() if reruns_from is None or day >= reruns_from}
        for version in [v for v in self._written if v not in kept]:
            storage.remove_own_folder(self.spark, self._snapshot(version))
            self._written.remove(version)

    def rewrite_older_snapshots(self, kept: Callable[[DataFrame], DataFrame]) -> None:
        """Leave in every snapshot but the current one only the rows that ``kept`` returns of it.

        Snapshots keep their run dates, so these can still be run again, and one that
        loses nothing isn't touched.  Those that were never finished are emptied.  Of a
        registry that was taken over, the store keeps a copy of the rows left; the
        folder itself belongs to its owner.
        """
        current = self.current_version()
        for version in [v for v in self._all_versions() if v != current]:
            path = self._snapshot(version)
            names = storage.child_files(self.spark, path)
            finished = COMMIT_MARKER in names
            before = self.read_version(version) if finished else storage.empty_frame(self.spark, REGISTRY)
            copy = new_work_dir(self.spark, "snapshot-copy")
            if storage.write_counted(kept(before), copy) < before.count() or not finished:
                if LOCATION in names:
                    log.warning("%s was taken over and still holds the rows removed here", storage.read_mark(self.spark, f"{path}/{LOCATION}"))
                storage.write_counted(storage.load(self.spark, copy, REGISTRY), path, self.file_format)
                for name in [n for n in names if n.startswith(RUN_LABEL)] + [COMMIT_MARKER] * finished:
                    storage.mark(self.spark, f"{path}/{name}")
            storage.remove_own_folder(self.spark, copy)

    def replace(self, registry: DataFrame, run_date: dt.date | None = None) -> int:
        """Stage ``registry`` as a new snapshot, make it current once complete, and return its number of rows.

        ``run_date`` labels the snapshot, so that a rerun of the date finds it.
        """
        version = self._next_version()
        rows = storage.write_counted(registry.select(*REGISTRY_COLUMNS).distinct(), self._snapshot(version), self.file_format, "errorifexists")
        self._written.append(version)
        if run_date is not None:
            storage.mark(self.spark, f"{self._snapshot(version)}/{RUN_LABEL}{run_date.isoformat()}")
        storage.mark(self.spark, f"{self._snapshot(version)}/{COMMIT_MARKER}")
        return rows


class PlainRegistry:
    """The rider registry as one plain folder with a JSON Lines file, which jobs of another system read as well.

    A new registry is written beside the folder and takes its place once complete.
    The folder that was there first is set aside as ``<path>.replaced-...`` and
    left to its owner; those written through this object are deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._own = False

    def _set_aside(self) -> list[str]:
        parent, name = self.path.rsplit("/", 1)
        return [f"{parent}/{n}" for n in sorted(storage.child_dirs(self.spark, parent)) if n.startswith(f"{name}.replaced-")]

    def read(self) -> DataFrame:
        """The registry.  If a replacement stopped between its two renames, the old folder is put back first."""
        if not storage.exists(self.spark, self.path) and self._set_aside():
            log.warning("putting back %s, whose replacement was not finished", self._set_aside()[-1])
            storage.rename(self.spark, self._set_aside()[-1], self.path)
        return storage.read_or_empty(self.spark, self.path, REGISTRY, "registry", "json")

    def replace(self, registry: DataFrame) -> int:
        """Write ``registry``, then let it take the old one's place; returns its number of rows."""
        stamp = f"{time.time_ns():020d}"
        staged, old = f"{self.path}.staged-{stamp}", f"{self.path}.replaced-{stamp}"
        rows = storage.write_counted(registry.select(*REGISTRY_COLUMNS).distinct(), staged, "json", "errorifexists", single_file=True)
        existed = storage.exists(self.spark, self.path)
        if existed:
            storage.rename(self.spark, self.path, old)
        storage.rename(self.spark, staged, self.path)
        if existed and self._own:
            storage.remove_own_folder(self.spark, old)
        self._own = True
        return rows


class DayStore:
    """A table partitioned by ``start_date``."""

    def __init__(self, spark: SparkSession, root: str, schema=None, dedupe: bool = True, file_format: str = "parquet",
                 single_file: bool = False):
        self.spark = spark
        self.single_file = single_file
        self.root = root.rstrip("/")
        self.schema = schema
        self.dedupe = dedupe
        self.file_format = file_format

    def _prepared(self, df: DataFrame) -> DataFrame:
        return df.distinct() if self.dedupe else df

    def day_path(self, day: dt.date) -> str:
        return storage.partition_path(self.root, {"start_date": day.isoformat()})

    def read(self) -> DataFrame:
        df = storage.read_or_empty(self.spark, self.root, self.schema, "table", self.file_format)
        return df.select(*column_names(self.schema))

    def read_days(self, days: Iterable[dt.date]) -> DataFrame:
        """Rows of the given days; only a day that is absent is skipped."""
        present = []
        for day in days:
            if storage.exists(self.spark, self.day_path(day)):
                present.append(self.day_path(day))
            else:
                log.warning("no partition for %s under %s; reading it as empty", day, self.root)
        if not present:
            return storage.empty_frame(self.spark, self.schema)
        df = storage.load(self.spark, present, self.schema, self.file_format, basePath=self.root)
        return df.select(*column_names(self.schema))

    def write_day(self, df: DataFrame, day: dt.date) -> int:
        """Replace one day as a whole and return its number of rows; no rows clears the day."""
        rows = df.where(F.col("start_date") == F.lit(day)) if "start_date" in df.columns else df
        return storage.overwrite_partition(self._prepared(rows), self.root, {"start_date": day.isoformat()}, self.file_format,
                                           self.single_file)

    def days(self) -> list[dt.date]:
        """The days that have a partition."""
        names = storage.child_dirs(self.spark, self.root)
        return [dt.date.fromisoformat(n.split("=", 1)[1]) for n in names if n.startswith("start_date=")]

    def clear_days(self, days: Iterable[dt.date]) -> None:
        """Leave the given days without rows."""
        for day in days:
            self.write_day(storage.empty_frame(self.spark, self.schema), day)

    def write_days(self, df: DataFrame) -> set[dt.date]:
        """Replace every day present in ``df`` and return these days; others stay untouched."""
        written = Observation()
        rows = self._prepared(df).observe(written, F.collect_set("start_date").alias("days"))
        storage.overwrite_partitions(rows, self.root, ["start_date"], self.file_format, self.single_file)
        days = storage.observed(written, "days")
        return {r["start_date"] for r in df.select("start_date").distinct().collect()} if days is None else set(days)

    def write_back(self, df: DataFrame) -> None:
        """Replace every day present in ``df`` by rows that were read from this store.

        They are distinct where they have to be, and lie by day.
        """
        storage.overwrite_partitions(df, self.root, ["start_date"], self.file_format, self.single_file, dealt=not self.single_file)


def trip_store(spark: SparkSession, root: str, schema=TRIPS) -> DayStore:
    """Trips by filing day; repeated records are kept as filed."""
    return DayStore(spark, root, schema, dedupe=False)


def duration_store(spark: SparkSession, root: str, keys: Sequence[str] = DURATION_KEYS,
                   file_format: str = "parquet", single_file: bool = False) -> DayStore:
    return DayStore(spark, root, duration_schema(keys), file_format=file_format, single_file=single_file)


class RetentionStore:
    """Retention seed and stages: ``<root>/stage=S/start_date=D/``, grouped by ``keys``."""

    file_format, single_file = "parquet", False

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] = DURATION_KEYS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema, self.state = retention_schema(keys), state_schema(keys)

    def _stage_root(self, stage: int) -> str:
        return f"{self.root}/stage={stage}"

    def stage_path(self, stage: int, day: dt.date) -> str:
        return storage.partition_path(self.root, {"stage": stage, "start_date": day.isoformat()})

    def has_stage(self, stage: int, day: dt.date) -> bool:
        return storage.exists(self.spark, self.stage_path(stage, day))

    def read_all(self) -> DataFrame:
        """Every stored row with its stage, in the state's column order."""
        df = storage.read_parquet_or_empty(self.spark, self.root, self.state, "retention store")
        return df.select(*column_names(self.state))

    def read_stage(self, stage: int, day: dt.date) -> DataFrame:
        """Distinct rows of one stage of one cohort day; absent reads as empty with a warning."""
        if not self.has_stage(stage, day):
            log.warning("retention stage %s of %s is missing; its next stage will be empty", stage, day)
            return storage.empty_frame(self.spark, self.schema)
        path = self.stage_path(stage, day)
        data_schema = T.StructType([f for f in self.schema.fields if f.name != "start_date"])
        df = self.spark.read.schema(data_schema).parquet(path)
        return df.withColumn("start_date", F.lit(day)).select(*column_names(self.schema)).distinct()

    def write_stage(self, rows: DataFrame, stage: int, day: dt.date) -> int:
        """Replace one (stage, cohort day) partition and return its number of rows; ``rows`` are distinct, and no rows clear it."""
        data = rows.select(*column_names(self.schema))
        return storage.overwrite_partition(data, self.root, {"stage": stage, "start_date": day.isoformat()})

    def write_stages(self, rows: DataFrame, dedupe: bool = True) -> None:
        """Replace exactly the (stage, start_date) partitions present in ``rows``."""
        data = rows.select(*column_names(self.state))
        storage.overwrite_partitions(data.distinct() if dedupe else data, self.root, ["stage", "start_date"])

    def write_back(self, rows: DataFrame) -> None:
        """Replace the (stage, start_date) partitions present in rows that were read from this store, and so lie by partition."""
        storage.overwrite_partitions(rows.select(*column_names(self.state)), self.root, ["stage", "start_date"], dealt=True)

    def write_stages_of(self, rows: DataFrame, stages: dict[int, Callable[[DataFrame], DataFrame]]) -> None:
        """Store stages that follow from the same rows, each by its function; days that a stage has no rows of stay untouched.

        The rows are dealt out by day once for all stages, in ranges of like size, as kept rows aren't rebalanced.
        """
        dealt = (rows.repartition("start_date") if self.single_file else rows.repartitionByRange("start_date", "user_id")).persist()
        for stage, rows_of in stages.items():
            storage.overwrite_partitions(rows_of(dealt).select(*column_names(self.schema)), self._stage_root(stage), ["start_date"],
                                         self.file_format, dealt=True)
        dealt.unpersist()

    def import_state(self, state: DataFrame) -> None:
        """Load stored stages given as one table with a ``stage`` column, rows as stored."""
        self.write_stages(state, dedupe=False)


class JsonRetentionStore(RetentionStore):
    """Retention as JSON Lines: the seed in ``<root>/start_date=D/``, stage S in ``<root>/S/start_date=D/``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str] = DURATION_KEYS, single_file: bool = False,
                 file_format: str = "json"):
        super().__init__(spark, root, keys)
        self.single_file, self.file_format = single_file, file_format

    def _stage_root(self, stage: int) -> str:
        return f"{self.root}/{stage}" if stage else self.root

    def stage_path(self, stage: int, day: dt.date) -> str:
        return storage.partition_path(self._stage_root(stage), {"start_date": day.isoformat()})

    def read_all(self) -> DataFrame:
        stages = [storage.read_or_empty(self.spark, f"{root}/start_date=*", self.schema, f"retention stage {stage}", "json", basePath=root)
                  .withColumn("stage", F.lit(stage)) for stage in (SEED_STAGE, *RETENTION_LAGS) for root in [self._stage_root(stage)]]
        return functools.reduce(DataFrame.unionByName, stages).select(*column_names(self.state))

    def days(self, stage: int = SEED_STAGE) -> list[dt.date]:
        """The cohort days that have the stage."""
        names = storage.child_dirs(self.spark, self._stage_root(stage))
        return [dt.date.fromisoformat(n.split("=", 1)[1]) for n in names if n.startswith("start_date=")]

    def read_stage(self, stage: int, day: dt.date) -> DataFrame:
        rows = storage.read_or_empty(self.spark, self.stage_path(stage, day), self.schema, f"retention stage {stage}", "json",
                                     basePath=self._stage_root(stage))
        return rows.select(*column_names(self.schema)).distinct()

    def write_back(self, rows: DataFrame) -> None:
        self.write_stages(rows, dedupe=False)

    def write_stage(self, rows: DataFrame, stage: int, day: dt.date) -> int:
        return storage.overwrite_partition(rows.select(*column_names(self.schema)), self._stage_root(stage),
                                           {"start_date": day.isoformat()}, self.file_format, self.single_file)

    def write_stages(self, rows: DataFrame, dedupe: bool = True) -> None:
        rows = (rows.distinct() if dedupe else rows).persist()  # read once for each stage
        for stage in (SEED_STAGE, *RETENTION_LAGS):
            storage.overwrite_partitions(rows.where(F.col("stage") == stage).select(*column_names(self.schema)),
                                         self._stage_root(stage), ["start_date"], self.file_format, self.single_file)
        rows.unpersist()
