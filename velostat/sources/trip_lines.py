"""Raw daily JSON Lines trip files.

Files live in ``<root>/start_date=YYYY-MM-DD/part-*.json``.  They are read as
text, large files in several splits, so that every physical line keeps its file
and line number for quarantine, then parsed with the built-in JSON functions in
:mod:`velostat.functions.parsing`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.functions.parsing import is_blank, is_json_object, parse_trip_line, raw_fields, trip_line_status
from velostat.schemas import TRIP_COLUMNS, TRIP_LINES
from velostat.sources import storage


# Verdicts of lines that cannot become trips.
UNREADABLE = ["blank", "not_object"]


def day_folder(root: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/start_date={day.isoformat()}"


def read_trip_line_files(spark: SparkSession, root: str, days: Iterable[dt.date]) -> DataFrame:
    """Physical lines of the given days' files: (start_date, source_file, line_no, line).

    Only the named day folders are listed, and all present ones are read in one
    scan; absent days contribute no rows.
    """
    folders = []
    for day in days:
        folder = day_folder(root, day)
        if storage.exists(spark, folder):
            folders.append(folder)
        else:
            storage.log.warning("no trip files for %s under %s", day, root)
    if not folders:
        return storage.empty_frame(spark, TRIP_LINES)
    return numbered_lines(spark.read.option("lineSep", "\n").text(folders)).select(
        F.to_date(F.regexp_extract("path", r"start_date=(\d{4}-\d{2}-\d{2})/[^/]+$", 1)).alias("start_date"),
        F.regexp_extract("path", r"(start_date=[^/]+/[^/]+)$", 1).alias("source_file"),
        "line_no",
        F.regexp_replace("value", r"\r$", "").alias("line"),
    )


def numbered_lines(files: DataFrame) -> DataFrame:
    """Lines of text files with their path and number in the file: (path, line_no, value).

    A split's rows come in file order, so a line's place in its split is its row
    number less the split's first.  The lines of earlier splits are added from a
    table of one row per split; the lines themselves are not shuffled by file.
    """
    rows = files.select(F.input_file_name().alias("path"), F.input_file_block_start().alias("split"),
                        F.monotonically_increasing_id().alias("row"), "value")
    splits = rows.groupBy("path", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return rows.join(F.broadcast(splits), ["path", "split"]).select(
        "path", (F.col("row") - F.col("first") + F.col("before") + 1).cast("int").alias("line_no"), "value")


def parse_trip_lines(lines: DataFrame, with_day: bool = True) -> DataFrame:
    """Typed trips from raw lines: one row per non-blank line, repeats kept.

    A line that is not a JSON object gives a row whose fields are all NULL.
    """
    keep = ["start_date"] if with_day else []
    return lines.where(~is_blank("line")).select(*keep, *parse_trip_line("line"))


def parse_and_judge(lines: DataFrame) -> DataFrame:
    """Every line with its verdict and its typed columns; the text is kept only where it is quarantined."""
    # Columns of their own, as each line's JSON would else be read again for every use.
    read = lines.withColumn("raw", raw_fields("line")).withColumn("ok", is_json_object("line", F.col("raw")))
    known = "line", F.col("raw"), F.col("ok")
    judged = read.select(*lines.columns, trip_line_status(*known).alias("status"), *parse_trip_line(*known))
    return judged.withColumn("line", F.when(F.col("status").isin(UNREADABLE), F.col("line")))


def validate_trip_lines(lines: DataFrame) -> DataFrame:
    """A verdict per line: blank, not_object, bad_timestamp, bad_duration or ok."""
    return lines.select("source_file", "line_no", trip_line_status("line").alias("status"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become trips (blank or not a JSON object), with file and line."""
    verdicts = lines.select("start_date", "source_file", "line_no", "line",
                            trip_line_status("line").alias("status"))
    return verdicts.where(F.col("status").isin(UNREADABLE))


__all__ = [
    "TRIP_COLUMNS",
    "day_folder",
    "parse_trip_lines",
    "quarantined_lines",
    "read_trip_line_files",
    "validate_trip_lines",
]
