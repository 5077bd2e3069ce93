"""Learned models over flights, trained and scored with Spark ML.

Both models split by time: they learn from flights scheduled before a
cutoff and score flights on or after it, so no later flight leaks into
training.  Features come only from what is known at scheduling time:
airports, aircraft type, flight number, scheduled hour and weekday, and
the scheduled duration.  Fitted pipelines are saved under the shared
checkpoint folder (or a path given by the caller).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.durations import duration_seconds
from flightmart.functions.utc import whole_seconds_between
from flightmart.operators.relations import arrived, distinct_flights
from flightmart.plans.status import merged_status
from flightmart.session import run_folder
from flightmart.sources.tables import TableSource, read_table

CUTOFF = dt.datetime(2016, 9, 20, tzinfo=dt.timezone.utc)
CATEGORICAL = ("departure_airport", "arrival_airport", "aircraft_code")


def schedule_features(flights: DataFrame) -> DataFrame:
    """Numeric schedule features: planned minutes, UTC hour and ISO weekday of the scheduled departure."""
    micros = F.unix_micros("scheduled_departure")
    return flights.withColumns(
        {
            # a duration that doesn't parse follows from the times
            "planned_minutes": F.coalesce(duration_seconds("scheduled_duration"), whole_seconds_between("scheduled_arrival", "scheduled_departure")) / 60.0,
            "dep_hour": F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000.0),
            "dep_weekday": F.pmod(F.floor(micros / F.lit(86_400_000_000)) + 3, F.lit(7)).cast("double"),
        }
    )


def _encoders(extra_numeric: list[str]) -> list:
    stages = []
    for c in CATEGORICAL:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
    stages.append(
        VectorAssembler(
            inputCols=[f"{c}_vec" for c in CATEGORICAL] + extra_numeric, outputCol="features", handleInvalid="keep"
        )
    )
    return stages


def actual_duration_model(
    spark: SparkSession,
    source: "TableSource | str",
    cutoff: dt.datetime = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predicted actual minutes of arrived flights scheduled at or after ``cutoff``.

    The model learns the difference between actual and scheduled duration
    (Huber loss, robust to the rare very long or broken records) from the
    route, aircraft, flight number and departure time, and adds it back to
    the schedule.
    """
    flights = schedule_features(distinct_flights(read_table(spark, source, "flights_v").where(arrived())))
    labelled = (
        flights.withColumn("label_minutes", duration_seconds("actual_duration") / 60.0)
        .where(F.col("label_minutes").isNotNull() & F.col("planned_minutes").isNotNull())
        .withColumn("residual", F.col("label_minutes") - F.col("planned_minutes"))
    )
    train = labelled.where(F.col("scheduled_departure") < F.lit(cutoff))
    test = labelled.where(F.col("scheduled_departure") >= F.lit(cutoff))
    regression = LinearRegression(
        featuresCol="features", labelCol="residual", predictionCol="residual_hat", loss="huber", regParam=1.0, maxIter=100
    )
    model = Pipeline(stages=_encoders(["dep_hour", "dep_weekday"]) + [regression]).fit(train)
    model.write().overwrite().save(model_path or run_folder(spark, "actual_duration_model"))
    scored = model.transform(test)
    return scored.select("flight_id", (F.col("planned_minutes") + F.col("residual_hat")).alias("predicted_minutes"))


def cancellation_model(
    spark: SparkSession,
    source: "TableSource | str",
    cutoff: dt.datetime = CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Probability that a flight is cancelled, for flights scheduled at or after ``cutoff``.

    Labels use each flight's current status after applying the status
    feed (which runs past the flights snapshot).  Output: flight_id, the
    predicted probability and the observed outcome, so the score can be
    evaluated (for example by area under the ROC curve).
    """
    flights = read_table(spark, source, "flights_v")
    current = merged_status(flights, read_table(spark, source, "flight_updates")).select(
        "flight_id", F.col("status").alias("current_status")
    )
    data = (
        schedule_features(distinct_flights(flights))
        .join(current, "flight_id")
        .withColumn("label", (F.col("current_status") == "Cancelled").cast("double"))
        .fillna(0.0, ["planned_minutes"])
    )
    # flights whose fate is open teach nothing
    known = F.col("current_status").isin("Departed", "Arrived", "Cancelled")
    train = data.where((F.col("scheduled_departure") < F.lit(cutoff)) & known)
    test = data.where(F.col("scheduled_departure") >= F.lit(cutoff))
    classifier = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    model = Pipeline(stages=_encoders(["planned_minutes", "dep_hour", "dep_weekday"]) + [classifier]).fit(train)
    model.write().overwrite().save(model_path or run_folder(spark, "cancellation_model"))
    scored = model.transform(test)
    p_cancel = vector_to_array("probability")[1]
    return scored.select("flight_id", p_cancel.alias("cancel_probability"), (F.col("label") == 1.0).alias("cancelled"))
