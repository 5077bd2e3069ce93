"""Questions and reports about bookings and their parties of passengers.

A booking has no table of its own: it is the group of tickets rows that
share ``book_ref``.  Questions count rows as they come (a repeated row
counts again); reports collapse exact copies first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.parties import party_classes, party_counts
from flightmart.operators.relations import distinct_legs, distinct_tickets
from flightmart.sources.tables import TableSource, read_table


def _tickets(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    return read_table(spark, source, "tickets")


def booking_sizes(tickets: DataFrame) -> DataFrame:
    """(book_ref, size, rows): size counts rows with a passenger id, rows counts all rows."""
    return tickets.groupBy("book_ref").agg(
        F.count("passenger_id").alias("size"), F.count(F.lit(1)).alias("rows")
    )


def max_party_size(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Largest number of passengers (non-null passenger ids, repeats counted) in one booking."""
    sizes = booking_sizes(_tickets(spark, source))
    return sizes.agg(F.max("size").alias("max_party_size")).where(F.col("max_party_size").isNotNull())


def bookings_above_row_ratio(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Bookings with more rows than (all rows div distinct whole rows).

    This threshold is 1 unless rows repeat heavily, so the answer is
    usually the number of bookings with more than one ticket row.
    """
    tickets = _tickets(spark, source)
    # One pass over whole rows gives both the row count (sum of copies)
    # and the distinct row count (number of groups).
    copies = tickets.groupBy(*tickets.columns).agg(F.count(F.lit(1)).alias("copies"))
    n, d = F.sum("copies"), F.count(F.lit(1))
    threshold = copies.agg(F.when(d > 0, ((n - F.pmod(n, d)) / d).cast("long"))).scalar()
    sizes = booking_sizes(tickets)
    return sizes.agg(F.count_if(F.col("rows") > threshold).alias("bookings"))


def bookings_above_mean(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Bookings whose row count exceeds the exact mean rows per booking."""
    sizes = booking_sizes(_tickets(spark, source))
    totals = sizes.agg(F.struct(F.sum("rows").alias("total"), F.count(F.lit(1)).alias("bookings"))).scalar()
    # rows > total / n  <=>  rows * n > total, in exact integer arithmetic
    return sizes.agg(F.count_if(F.col("rows") * totals["bookings"] > totals["total"]).alias("bookings"))


def _of_largest_parties(tickets: DataFrame, counted: Column) -> DataFrame:
    """One row: the sum of ``counted`` over the parties of the largest size, where ``bookings`` is how many share a party.

    Sums by size and a choice of the largest one need no second look at the tickets.
    """
    members = tickets.where(F.col("passenger_id").isNotNull()).select("book_ref", F.col("passenger_id").alias("pid"))
    by_size = party_counts(members).groupBy("size").agg(F.sum(counted).alias("n"))
    return by_size.agg(F.coalesce(F.max_by("n", "size"), F.lit(0)).cast("long").alias("n"))


def repeated_parties(spark: SparkSession, source: "TableSource | str", min_repeats: int = 3) -> DataFrame:
    """Among bookings of the largest size, the number of distinct parties shared by at least ``min_repeats`` bookings."""
    repeated = F.when(F.col("bookings") >= min_repeats, 1).otherwise(0)
    return _of_largest_parties(_tickets(spark, source), repeated).select(F.col("n").alias("repeated_parties"))


def repeated_party_bookings(spark: SparkSession, source: "TableSource | str", min_repeats: int = 2) -> DataFrame:
    """Among bookings of the largest size, the number of bookings whose party is shared by at least ``min_repeats`` bookings."""
    shared = F.when(F.col("bookings") >= min_repeats, F.col("bookings")).otherwise(0)
    return _of_largest_parties(_tickets(spark, source), shared).select(F.col("n").alias("bookings"))


def party_manifest(spark: SparkSession, source: "TableSource | str", size: int = 3) -> DataFrame:
    """Every tickets row (repeats and null ids included) of bookings with exactly ``size`` passengers."""
    tickets = _tickets(spark, source)
    matching = booking_sizes(tickets).where(F.col("size") == size).select("book_ref")
    return tickets.join(matching, "book_ref", "left_semi").select(
        "book_ref", "passenger_id", "passenger_name", "contact_data"
    )


def booking_summary(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """One row per booking: distinct tickets, distinct passengers, distinct legs and their total fare."""
    tickets = distinct_tickets(_tickets(spark, source)).select("ticket_no", "book_ref", "passenger_id")
    legs = distinct_legs(read_table(spark, source, "ticket_flights"))
    per_ticket = legs.groupBy("ticket_no").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("amount").alias("amount")
    )
    # One row per ticket leaves a single distinct aggregate (passengers),
    # which Spark plans without expanding rows.
    return tickets.join(per_ticket, "ticket_no", "left").groupBy("book_ref").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("passenger_id").alias("passengers"),
        F.coalesce(F.sum("legs"), F.lit(0)).cast("long").alias("legs"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
    )


def booking_size_distribution(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Number of bookings per party size, size being distinct tickets of the booking."""
    tickets = distinct_tickets(_tickets(spark, source))
    sizes = tickets.groupBy("book_ref").agg(F.count(F.lit(1)).alias("party_size"))
    return sizes.groupBy("party_size").agg(F.count(F.lit(1)).alias("bookings"))


def party_repeats(spark: SparkSession, source: "TableSource | str", min_bookings: int = 2) -> DataFrame:
    """Groups of passengers (sets of distinct ids) that book together at least ``min_bookings`` times."""
    tickets = _tickets(spark, source)
    members = (
        tickets.where(F.col("passenger_id").isNotNull())
        .select("book_ref", F.col("passenger_id").alias("pid"))
        .distinct()
    )
    classes = party_classes(members)
    counted = classes.groupBy("party_class").agg(
        F.count(F.lit(1)).alias("bookings"), F.min("book_ref").alias("rep")
    ).where(F.col("bookings") >= min_bookings)
    # Only one booking per qualifying party is materialised as a list.
    rep_members = members.join(counted.select(F.col("rep").alias("book_ref")), "book_ref", "left_semi")
    lists = rep_members.groupBy("book_ref").agg(F.array_sort(F.collect_list("pid")).alias("party"))
    return counted.join(lists, counted["rep"] == lists["book_ref"]).select(
        "party", F.size("party").alias("party_size"), "bookings"
    )


def co_travelers(spark: SparkSession, source: "TableSource | str", min_shared: int = 3) -> DataFrame:
    """Pairs of passengers holding tickets together in at least ``min_shared`` bookings.

    A pair can only qualify when both passengers are in at least
    ``min_shared`` bookings, so occasional passengers are removed before
    the self-join on book_ref; the join is then limited to frequent
    travellers.
    """
    tickets = _tickets(spark, source)
    member = tickets.where(F.col("passenger_id").isNotNull()).select("book_ref", "passenger_id").distinct()
    frequent = member.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
    kept = member.join(frequent.select("passenger_id"), "passenger_id", "left_semi")
    a = kept.select("book_ref", F.col("passenger_id").alias("passenger_a"))
    b = kept.select("book_ref", F.col("passenger_id").alias("passenger_b"))
    pairs = a.join(b, "book_ref").where(F.col("passenger_a") < F.col("passenger_b"))
    return (
        pairs.groupBy("passenger_a", "passenger_b")
        .agg(F.count(F.lit(1)).alias("shared_bookings"))
        .where(F.col("shared_bookings") >= min_shared)
    )


def canonical_name(c: "F.Column | str"):
    """Trim, collapse inner white space to one space, upper-case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(F.regexp_replace(col, r"\s+", " ")))


def passenger_name_conflicts(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Passenger ids seen with more than one raw name, and how many canonical names those collapse to."""
    tickets = _tickets(spark, source).where(F.col("passenger_id").isNotNull())
    # First collapse to one row per (passenger, raw name) with its row count,
    # so the outer aggregate has a single distinct count.
    names = tickets.groupBy("passenger_id", "passenger_name").agg(F.count(F.lit(1)).alias("rows"))
    return (
        names.groupBy("passenger_id")
        .agg(
            F.count("passenger_name").alias("raw_names"),
            F.count_distinct(canonical_name("passenger_name")).alias("canonical_names"),
            F.sum("rows").cast("long").alias("tickets"),
        )
        .where(F.col("raw_names") > 1)
    )


def passenger_contacts(spark: SparkSession, source: "TableSource | str") -> DataFrame:
    """Phone and email parsed from each ticket's JSON contact data.

    The whole text must be one JSON object, or both are null: single
    quotes, text after the object and other kinds of JSON give nulls
    instead of failing the job.
    """
    tickets = distinct_tickets(_tickets(spark, source))
    # As the only element of a list, the text has to be complete: a parser stops after the first whole value.
    listed = F.when(F.col("contact_data").rlike(r"}\s*$"), F.concat(F.lit("["), "contact_data", F.lit("]")))
    objects = F.from_json(listed, "array<struct<phone string, email string>>", {"allowSingleQuotes": "false"})
    contact = F.when(F.size(objects) == 1, objects[0])
    return tickets.select("ticket_no", "passenger_id", contact["phone"].alias("phone"), contact["email"].alias("email"))


# Reference SQL (DuckDB dialect, relations registered as views under their
# names) stating what the questions above return; the tests compare them.
MAX_PARTY_SIZE_SQL = """
SELECT max(n) AS max_party_size
FROM (SELECT book_ref, count(passenger_id) AS n FROM tickets GROUP BY book_ref)
HAVING max(n) IS NOT NULL
"""

BOOKINGS_ABOVE_ROW_RATIO_SQL = """
WITH t AS (SELECT count(*) AS n FROM tickets),
     d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM tickets)),
     s AS (SELECT book_ref, count(*) AS rows FROM tickets GROUP BY book_ref)
SELECT count(*)::BIGINT AS bookings FROM s, t, d WHERE d.n > 0 AND s.rows > t.n // d.n
"""

BOOKINGS_ABOVE_MEAN_SQL = """
WITH s AS (SELECT book_ref, count(*) AS rows FROM tickets GROUP BY book_ref),
     m AS (SELECT sum(rows) AS total, count(*) AS n FROM s)
SELECT count(*)::BIGINT AS bookings FROM s, m WHERE s.rows * m.n > m.total
"""

_LARGEST_PARTIES_SQL = """
WITH sizes AS (SELECT book_ref, count(passenger_id) AS size FROM tickets GROUP BY book_ref),
     m AS (SELECT max(size) AS m FROM sizes),
     parties AS (
       SELECT t.book_ref, list_sort(list(t.passenger_id)) AS party
       FROM tickets t JOIN sizes s USING (book_ref), m
       WHERE s.size = m.m AND m.m > 0 AND t.passenger_id IS NOT NULL
       GROUP BY t.book_ref),
     per_party AS (SELECT party, count(*) AS n FROM parties GROUP BY party)
"""

REPEATED_PARTIES_SQL = _LARGEST_PARTIES_SQL + """
SELECT count(*) FILTER (WHERE n >= 3)::BIGINT AS repeated_parties FROM per_party
"""

REPEATED_PARTY_BOOKINGS_SQL = _LARGEST_PARTIES_SQL + """
SELECT coalesce(sum(n) FILTER (WHERE n >= 2), 0)::BIGINT AS bookings FROM per_party
"""

PARTY_MANIFEST_SQL = """
SELECT book_ref, passenger_id, passenger_name, contact_data FROM tickets
WHERE book_ref IN (SELECT book_ref FROM tickets GROUP BY book_ref HAVING count(passenger_id) = 3)
"""

BOOKING_SUMMARY_SQL = """
WITH legs AS (SELECT DISTINCT ON (ticket_no, flight_id) ticket_no, flight_id, amount FROM ticket_flights),
     tb AS (SELECT DISTINCT ticket_no, book_ref FROM tickets),
     lt AS (SELECT tb.book_ref, count(*) AS legs, sum(amount) AS total FROM legs JOIN tb USING (ticket_no) GROUP BY tb.book_ref),
     p AS (SELECT book_ref, count(DISTINCT ticket_no) AS tickets, count(DISTINCT passenger_id) AS passengers FROM tickets GROUP BY book_ref)
SELECT p.book_ref, p.tickets, p.passengers, coalesce(lt.legs, 0)::BIGINT AS legs, CAST(lt.total AS DECIMAL(20,2)) AS total_amount
FROM p LEFT JOIN lt USING (book_ref)
"""

BOOKING_SIZE_DISTRIBUTION_SQL = """
SELECT party_size, count(*)::BIGINT AS bookings
FROM (SELECT book_ref, count(DISTINCT ticket_no)::BIGINT AS party_size FROM tickets GROUP BY book_ref)
GROUP BY party_size
"""

PARTY_REPEATS_SQL = """
WITH m AS (SELECT DISTINCT book_ref, passenger_id FROM tickets WHERE passenger_id IS NOT NULL),
     p AS (SELECT book_ref, list_sort(list(passenger_id)) AS party FROM m GROUP BY book_ref)
SELECT party, len(party)::INT AS party_size, count(*)::BIGINT AS bookings FROM p GROUP BY party HAVING count(*) >= 2
"""

CO_TRAVELERS_SQL = """
WITH m AS (SELECT DISTINCT book_ref, passenger_id FROM tickets WHERE passenger_id IS NOT NULL)
SELECT a.passenger_id AS passenger_a, b.passenger_id AS passenger_b, count(*)::BIGINT AS shared_bookings
FROM m a JOIN m b ON a.book_ref = b.book_ref AND a.passenger_id < b.passenger_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""

PASSENGER_NAME_CONFLICTS_SQL = """
SELECT passenger_id, count(DISTINCT passenger_name)::BIGINT AS raw_names,
       count(DISTINCT upper(trim(regexp_replace(passenger_name, '\\s+', ' ', 'g'))))::BIGINT AS canonical_names,
       count(*)::BIGINT AS tickets
FROM tickets WHERE passenger_id IS NOT NULL GROUP BY passenger_id HAVING count(DISTINCT passenger_name) > 1
"""

PASSENGER_CONTACTS_SQL = """
SELECT ticket_no, passenger_id,
  CASE WHEN json_valid(contact_data) AND try(json_type(contact_data)) = 'OBJECT' THEN try(json_extract_string(contact_data, '$.phone')) END AS phone,
  CASE WHEN json_valid(contact_data) AND try(json_type(contact_data)) = 'OBJECT' THEN try(json_extract_string(contact_data, '$.email')) END AS email
FROM (SELECT DISTINCT ON (ticket_no) * FROM tickets)
"""
