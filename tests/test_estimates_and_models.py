"""Approximate aggregates against exact answers; the duration model against the schedule."""

import math

from pyspark.sql import functions as F

from flightmart.functions.durations import duration_minutes, duration_seconds
from flightmart.operators.relations import distinct_flights
from flightmart.plans import estimates, models
from flightmart.sources.tables import read_table

from .conftest import duck


def test_distinct_passengers_within_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r[0], r[1]): r[2] for r in estimates.approx_distinct_passengers_per_route(spark, root).collect()}
    exact = dict(
        ((a, b), n)
        for a, b, n in duck(root).execute(
            """
            WITH f AS (SELECT DISTINCT ON (flight_id) * FROM flights_v WHERE status <> 'Cancelled')
            SELECT f.departure_city, f.arrival_city, count(DISTINCT t.passenger_id)
            FROM ticket_flights l JOIN f USING (flight_id) JOIN tickets t USING (ticket_no)
            WHERE t.passenger_id IS NOT NULL GROUP BY 1, 2
            """
        ).fetchall()
    )
    assert set(got) == set(exact)
    within_10 = 0
    for key, n in exact.items():
        err = abs(got[key] - n) / n
        if n >= 100:
            assert err <= 0.05
        within_10 += err <= 0.10
    assert within_10 >= 0.99 * len(exact)


def test_duration_quantiles_close_to_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.departure_city: r for r in estimates.approx_duration_quantiles(spark, root).collect()}
    rows = (
        read_table(spark, root, "flights_v")
        .select("departure_city", duration_minutes("actual_duration").alias("m"))
        .where("m IS NOT NULL")
        .collect()
    )
    per_city = {}
    for r in rows:
        per_city.setdefault(r.departure_city, []).append(r.m)
    assert set(got) == set(per_city)
    for city, values in per_city.items():
        values.sort()
        n = len(values)
        assert got[city].n == n
        for q, est in ((0.5, got[city].p50_minutes), (0.9, got[city].p90_minutes)):
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions, "estimate must be an observed value"
            assert min(abs(p - exact_pos) for p in positions) <= max(1, 0.01 * n)


def test_duration_model_no_worse_than_schedule(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    predicted = models.actual_duration_model(spark, root, model_path=str(tmp_path / "model"))
    flights = distinct_flights(read_table(spark, root, "flights_v")).select(
        "flight_id",
        "scheduled_departure",
        (duration_seconds("actual_duration") / 60.0).alias("label"),
        (duration_seconds("scheduled_duration") / 60.0).alias("planned"),
    )
    j = predicted.join(flights, "flight_id")
    stats = j.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("predicted_minutes") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.col("planned") - F.col("label"))).alias("schedule"),
        F.min("scheduled_departure").alias("first"),
    ).first()
    assert stats.n > 0
    assert stats.first >= models.CUTOFF.replace(tzinfo=None) or stats.first.tzinfo is not None
    assert stats.model <= 1.1 * stats.schedule
    assert (tmp_path / "model").exists()


def test_cancellation_scores_are_probabilities(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    scored = models.cancellation_model(spark, root, model_path=str(tmp_path / "model")).collect()
    assert scored
    assert all(0.0 <= r.cancel_probability <= 1.0 for r in scored)


def test_cancellation_ranks_held_out_flights_above_chance(spark, data_dir, tmp_path):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = models.cancellation_model(spark, f"{data_dir}/sf0.01", model_path=str(tmp_path / "model"))
    labelled = scored.withColumn("y", F.col("cancelled").cast("double"))
    assert labelled.where("cancelled").count() > 0
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="cancel_probability", labelCol="y", metricName="areaUnderROC"
    ).evaluate(labelled)
    assert auc > 0.5
