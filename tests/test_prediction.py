"""Day-7 prediction: probabilities of held-out riders against a constant guess."""

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from velostat.operators.retention import first_seen_from_days, rider_days
from velostat.plans.common import loaded_day_range, trips_of
from velostat.plans.prediction import materialize, rider_examples, train_and_score, with_flag_features
from velostat.plans.registry import read_registry_table
from velostat.plans.retention import retention_chain
from velostat.functions.dates import calendar_day


def test_day_7_model_beats_a_constant_guess_on_held_out_riders(spark, tables):
    trips = trips_of(spark, tables)
    as_of = loaded_day_range(trips)[1]
    registry = read_registry_table(spark, tables)
    seen = first_seen_from_days(registry, rider_days(trips))
    new_riders = seen.where(F.col("first_timestamp").isNotNull()).select(
        "user_id", calendar_day("first_timestamp").alias("start_date")
    )
    examples = materialize(rider_examples(retention_chain(trips, registry, as_of), new_riders))
    known = examples.where(F.col("day_7_retention") >= 0)
    train, held_out = known.randomSplit([0.7, 0.3], seed=11)
    model, _ = train_and_score(train)
    scored = model.transform(with_flag_features(held_out).withColumn("label", F.col("day_7_retention").cast("double")))
    rows = scored.select("label", vector_to_array("probability")[1].alias("chance")).toPandas()
    share = known.agg(F.avg("day_7_retention")).first()[0]
    loss = lambda chance: -np.mean(np.where(rows["label"] == 1, np.log(chance), np.log(1 - chance)))
    assert loss(rows["chance"]) < loss(share)
    returned, others = rows["chance"][rows["label"] == 1], rows["chance"][rows["label"] == 0]
    assert np.mean(returned.to_numpy()[:, None] > others.to_numpy()[None, :]) > 0.55


def test_predictions_cover_pending_new_riders_only(spark, small_tables):
    from velostat.plans.prediction import predict_day_7_retention

    out = predict_day_7_retention(spark, small_tables)
    assert out.columns == ["start_date", "user_id", "day_1_retention", "day_3_retention",
                           "day_7_probability", "predicted_day_7_retention"]
    as_of = loaded_day_range(trips_of(spark, small_tables))[1]
    rows = out.collect()
    stored = spark.read.parquet(f"{small_tables}/retention_state.parquet")
    unfinished = {r[0] for r in stored.groupBy("start_date").agg(F.max("stage").alias("s")).where("s < 7").select("start_date").collect()}
    assert all((as_of - r["start_date"]).days < 7 or r["start_date"] in unfinished for r in rows)
    # A flag is shown as pending until its own day has come.
    assert all((r["day_3_retention"] == -1) == ((as_of - r["start_date"]).days < 3) for r in rows if r["start_date"] not in unfinished)
    assert all(0.0 <= r["day_7_probability"] <= 1.0 for r in rows)


def test_riders_are_scored_in_a_session_that_observed_a_write(spark, tmp_path):
    rows = spark.range(40).selectExpr("double(id % 3) AS route_rows", "1.0D AS mean_duration", "1.0D AS is_subscriber",
                                      "int(id % 2) AS day_1_retention", "0 AS day_3_retention", "int(id % 4) - 1 AS day_7_retention")
    counted = Observation()
    rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(f"{tmp_path}/rows")
    assert counted.get == {"rows": 40}
    _, scored = train_and_score(rows.where("day_7_retention < 2"))
    assert scored.select("probability").count() == len(scored.select("probability").collect()) == 10
