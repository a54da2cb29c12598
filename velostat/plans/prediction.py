"""Day-7 return prediction for new riders.

Examples are new riders on a cohort day (first seen that day), described by
their retention rows: how many route rows they have, their mean trip length,
subscriber type and the day-1 and day-3 flags.  Rows whose day-7 flag is known,
from stored stages and from the recomputation, train a logistic regression
(Spark ML, trained with distributed aggregation); rows whose day-7 flag is
still pending are scored.

A pending day-1 or day-3 flag is no sign that the rider stayed away.  The model
therefore also learns from every example as it looked before those flags were
due, with the flags marked as pending.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.functions.dates import calendar_day
from velostat.operators.retention import first_seen_from_days, rider_days
from velostat.plans.common import LAST_LOADED_DAY, as_date, trips_of
from velostat.plans.registry import read_registry_table
from velostat.plans.retention import RETENTION_COLUMNS, retention_chain
from velostat.schemas import PENDING
from velostat.session import new_work_dir
from velostat.sources.tables import read_table

FEATURES = ["route_rows", "mean_duration", "is_subscriber", "day_1_back", "day_3_back", "day_1_pending", "day_3_pending"]


def rider_examples(rows: DataFrame, new_riders: DataFrame) -> DataFrame:
    """One example per (cohort day, new rider) from retention rows."""
    kind = F.lower(F.trim(F.col("subscriber_type")))
    per_rider = rows.join(new_riders, ["user_id", "start_date"], "left_semi").groupBy("start_date", "user_id").agg(
        F.count(F.lit(1)).cast("double").alias("route_rows"),
        F.coalesce(F.avg("avg_duration_sec"), F.lit(0.0)).alias("mean_duration"),
        F.max(F.when(kind == "subscriber", 1.0).otherwise(0.0)).alias("is_subscriber"),
        F.max("day_1_retention").alias("day_1_retention"),
        F.max("day_3_retention").alias("day_3_retention"),
        F.max("day_7_retention").alias("day_7_retention"),
    )
    return per_rider.withColumn("mean_duration", F.log1p(F.greatest("mean_duration", F.lit(0.0))))


def with_flag_features(examples: DataFrame) -> DataFrame:
    """Each early flag as two numbers: whether the rider was back, and whether that is still open."""
    flags = {n: F.col(f"day_{n}_retention") for n in (1, 3)}
    return examples.withColumns({f"day_{n}_back": (flag == 1).cast("double") for n, flag in flags.items()}
                                | {f"day_{n}_pending": (flag == PENDING).cast("double") for n, flag in flags.items()})


def as_seen_earlier(examples: DataFrame) -> DataFrame:
    """Every example with all flags, without the day-3 flag, and without both."""
    known = F.explode(F.array(F.lit(0), F.lit(1), F.lit(3)))
    return examples.withColumn("known", known).withColumns({
        f"day_{n}_retention": F.when(F.col("known") >= n, F.col(f"day_{n}_retention")).otherwise(PENDING) for n in (1, 3)}).drop("known")


def train_and_score(examples: DataFrame, seed: int = 7):
    """Fit on examples with a known day-7 flag; return (model, scored pending examples)."""
    labeled = examples.where(F.col("day_7_retention") >= 0).withColumn(
        "label", F.col("day_7_retention").cast("double")
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, labelCol="label"),
    ])
    # A model that was just fitted refers to its session, which can't be sent to tasks once it has observed a write.
    path = f"{new_work_dir(examples.sparkSession, 'model')}/model"
    pipeline.fit(with_flag_features(as_seen_earlier(labeled))).save(path)
    model = PipelineModel.load(path)
    pending = examples.where(F.col("day_7_retention") < 0)
    return model, model.transform(with_flag_features(pending))


def scored_output(scored: DataFrame) -> DataFrame:
    return scored.select(
        "start_date", "user_id",
        "day_1_retention", "day_3_retention",
        vector_to_array("probability")[1].alias("day_7_probability"),
        F.col("prediction").cast("int").alias("predicted_day_7_retention"),
    )


def predict_day_7_retention(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Score new riders of cohort days whose day-7 flag is still pending."""
    trips = trips_of(spark, tables_dir)
    as_of: dt.date = as_date(as_of or LAST_LOADED_DAY)
    registry = read_registry_table(spark, tables_dir)
    computed = retention_chain(trips, registry, as_of)
    state = read_table(spark, tables_dir, "retention_state")
    latest = state.groupBy("start_date").agg(F.max("stage").alias("stage"))  # a row per cohort day
    stored = state.join(latest, ["start_date", "stage"]).select(*RETENTION_COLUMNS).distinct()
    seen = first_seen_from_days(registry, rider_days(trips))
    new_riders = seen.where(F.col("first_timestamp").isNotNull()).select(
        "user_id", calendar_day("first_timestamp").alias("start_date")
    )
    examples = materialize(rider_examples(computed.unionByName(stored), new_riders))
    _, scored = train_and_score(examples)
    return scored_output(scored)


def materialize(examples: DataFrame) -> DataFrame:
    """Write the examples once to the shared work folder, so training iterations
    read a small table instead of re-running the retention plan."""
    path = f"{new_work_dir(examples.sparkSession, 'examples')}/examples"
    examples.write.parquet(path)
    return examples.sparkSession.read.parquet(path)
