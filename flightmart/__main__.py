"""Command-line entry: ``spark-submit --py-files flightmart.zip flightmart/__main__.py <job> ...``
(or ``python -m flightmart <job> ...`` with a local session).

Jobs:

* ``load``: copy seats as a snapshot table and flights as a table
  partitioned by the UTC date of actual departure.
* ``mart``: answer the twenty questions and replace the results table.
* ``nightly``: copy all relations into ``--database``, answer the questions from
  the copies and replace the results table there.
* ``stream``: apply the flight status feed to the flights table
  (processes what is available and stops, or runs every ``--every``).

Sources are a folder of Parquet relations, a catalog prefix
(``--catalog-prefix``), or for ``load`` and ``nightly`` a JDBC URL with ``--user`` and
``--password-file`` (the password is never taken on the command line).
"""

from __future__ import annotations

import argparse

from flightmart.plans import loads, mart, nightly
from flightmart.session import builder
from flightmart.sources.tables import TableSource
from flightmart.streaming import feed


def _source(args) -> "TableSource | str":
    if args.catalog_prefix is not None:
        return TableSource(catalog_prefix=args.catalog_prefix)
    return args.source


def _jdbc_options(args, slice_column: str | None) -> dict:
    if not str(args.source).startswith("jdbc:"):
        return {}
    props = {"user": args.user} if args.user else {}
    if args.password_file:
        with open(args.password_file, encoding="utf-8") as fh:
            props["password"] = fh.read().strip()
    if args.driver:
        props["driver"] = args.driver
    options = {"properties": props}
    if slice_column and args.slices > 1 and args.lower is not None and args.upper is not None:
        options.update(slice_column=slice_column, lower=args.lower, upper=args.upper, slices=args.slices)
    return options


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flightmart")
    parser.add_argument("job", choices=["load", "mart", "nightly", "stream"])
    parser.add_argument("--source", help="folder of Parquet relations or a jdbc: URL")
    parser.add_argument("--catalog-prefix", help="read catalog tables <prefix><relation> instead")
    parser.add_argument("--database", default="default", help="where the nightly run keeps its tables")
    parser.add_argument("--seats-table", default="flightmart_wh_seats")
    parser.add_argument("--flights-table", default="flightmart_wh_flights")
    parser.add_argument("--results-table", default="flightmart_results")
    parser.add_argument("--status-table", default="flightmart_flight_status_stream")
    parser.add_argument("--state-dir", help="stream state folder on shared storage (default: under the checkpoint folder)")
    parser.add_argument("--every", help="processing-time trigger for the stream, e.g. '1 minute'")
    parser.add_argument("--user")
    parser.add_argument("--password-file")
    parser.add_argument("--driver")
    parser.add_argument("--slices", type=int, default=1, help="parallel slices of flight_id for a JDBC read")
    parser.add_argument("--lower", type=int)
    parser.add_argument("--upper", type=int)
    args = parser.parse_args(argv)

    spark = builder(f"flightmart-{args.job}").getOrCreate()
    source = _source(args)
    if args.job == "load":
        loads.warehouse_load(
            spark,
            source,
            seats_table=args.seats_table,
            flights_table=args.flights_table,
            seats_options=_jdbc_options(args, None),
            flights_options=_jdbc_options(args, "flight_id"),
        )
    elif args.job == "nightly":
        options = {name: _jdbc_options(args, "flight_id" if name in ("flights_v", "ticket_flights") else None) for name in nightly.RELATIONS}
        nightly.load_and_mart(spark, source, args.database, results_table=args.results_table, jdbc_options=options)
    elif args.job == "mart":
        mart.results_mart(spark, source, results_table=args.results_table)
    else:
        trigger = {"processingTime": args.every} if args.every else None
        feed.flight_updates_stream_merge(spark, source, table=args.status_table, state_dir=args.state_dir, trigger=trigger)
        if trigger:
            spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
