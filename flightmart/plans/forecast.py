"""Forecast of the legs a flight will have sold when it leaves, made two weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.utc import instant
from flightmart.operators.relations import distinct_flights, distinct_legs, has_left
from flightmart.plans.models import schedule_features
from flightmart.plans.sales import booking_dates
from flightmart.session import run_folder
from flightmart.sources.tables import TableSource, read_table
from flightmart.sources.warehouse import replace_table

HORIZON = dt.timedelta(days=14)
TRAIN_BEFORE, SCORE_FROM = instant(dt.date(2016, 9, 1)), instant(dt.date(2016, 9, 15))


def flights_as_known(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Flights that left, with their final number of legs and how many were booked by ``HORIZON`` before departure.

    Legs are counted by the date of their booking, so a flight's features never see a later one.
    """
    flights = distinct_flights(read_table(spark, source, "flights_v").where(has_left()))
    legs = distinct_legs(read_table(spark, source, "ticket_flights")).select("ticket_no", "flight_id")
    legs = legs.join(booking_dates(spark, source).select("ticket_no", "book_date"), "ticket_no", "left")
    legs = legs.join(flights.select("flight_id", (F.col("scheduled_departure") - F.lit(HORIZON)).alias("known_at")), "flight_id")
    sold = legs.groupBy("flight_id").agg(F.count(F.lit(1)).alias("legs"), F.count_if(F.col("book_date") <= F.col("known_at")).alias("early_legs"))
    return schedule_features(flights.join(sold, "flight_id", "left").fillna(0, ["legs", "early_legs"])).fillna(0.0, ["planned_minutes"])


def final_sales_forecast(
    spark: SparkSession,
    source: "TableSource | str",
    model_path: str | None = None,
    errors_table: str = "flightmart_sales_forecast_errors",
) -> DataFrame:
    """(flight_id, predicted_legs) of flights from ``SCORE_FROM`` on, learnt from those before ``TRAIN_BEFORE``.

    Trees learn from the schedule how many legs such a flight sells, on a logarithmic scale, as a few flights sell a
    hundred times as many as others.  Where more legs are sold already, their number is the forecast.  How much is sold in
    the last two weeks isn't learnt: it changes from month to month, and made forecasts worse.  The model is saved, and its
    mean absolute error is written to ``errors_table`` beside that of the training flights' median.
    """
    data = flights_as_known(spark, source).withColumn("log_legs", F.log1p("legs"))
    train = data.where(F.col("scheduled_departure") < F.lit(TRAIN_BEFORE))
    later = data.where(F.col("scheduled_departure") >= F.lit(SCORE_FROM))
    if train.isEmpty():
        return later.select("flight_id", F.col("early_legs").cast("double").alias("predicted_legs"))
    aircraft = StringIndexer(inputCol="aircraft_code", outputCol="aircraft", handleInvalid="keep")
    features = VectorAssembler(inputCols=["aircraft", "planned_minutes", "dep_hour", "dep_weekday"], outputCol="features")
    trees = GBTRegressor(labelCol="log_legs", maxDepth=2, maxIter=10, minInstancesPerNode=20, seed=1)
    model = Pipeline(stages=[aircraft, features, trees]).fit(train)
    model.write().overwrite().save(model_path or run_folder(spark, "final_sales_forecast"))
    scored = model.transform(later).withColumn("predicted_legs", F.greatest(F.expm1("prediction"), F.col("early_legs").cast("double")))
    median = train.agg(F.median("legs")).scalar()
    errors = scored.agg(F.avg(F.abs(F.col("predicted_legs") - F.col("legs"))).alias("model_error"), F.avg(F.abs(F.col("legs") - median)).alias("median_error"))
    replace_table(errors, errors_table)
    return scored.select("flight_id", "predicted_legs")
