"""The command-line jobs over a folder of relations."""

import uuid

from flightmart.__main__ import main


def test_mart_and_load_jobs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    suffix = uuid.uuid4().hex[:6]
    main(["mart", "--source", root, "--results-table", f"cli_results_{suffix}"])
    ids = {r.id for r in spark.table(f"cli_results_{suffix}").select("id").distinct().collect()}
    assert ids == set(range(1, 22)) - {12}
    main(["load", "--source", root, "--seats-table", f"cli_seats_{suffix}", "--flights-table", f"cli_flights_{suffix}"])
    assert spark.table(f"cli_flights_{suffix}").count() == spark.read.parquet(f"{root}/flights_v.parquet").count()
    assert "data_act_dep" in spark.table(f"cli_flights_{suffix}").columns
