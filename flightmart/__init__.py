"""flightmart: Spark-native analytics over an airline booking database.

The package loads booking, ticket and flight relations into warehouse
tables, answers a fixed set of questions about bookings, passengers,
routes, aircraft, revenue and flight times, and keeps flight status
current from a stream of status messages.  Every job is expressed with
DataFrame operations so that Catalyst and the adaptive planner choose
the physical strategy and the work spreads over the cluster.
"""

from flightmart.sources.tables import TableSource, read_table

__all__ = ["TableSource", "read_table"]
