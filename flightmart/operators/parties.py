"""Grouping bookings by their exact party (multiset of passenger ids).

Collecting each booking's passenger list into an array and grouping by
the array needs the whole list of a booking in one task.  Instead, each
booking gets a multiset fingerprint built from two independent 64-bit
hashes of (passenger_id, multiplicity), summed with aggregates that
combine map-side, so a huge booking is reduced in parallel.  Bookings
with equal (size, fingerprint) form a candidate class.  Membership is
then verified exactly: a booking joins the class representative (its
smallest book_ref) on (class, passenger_id, multiplicity) and belongs to
the class only when every distinct passenger matched and both have the
same number of distinct passengers.  The join is one-to-one per
passenger, so no pairs of bookings are ever formed.  A booking that
fails verification (a hash collision) is regrouped by its exact sorted
list; in practice that set is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.session import cut_lineage


def _fingerprint_cols():
    h1 = F.xxhash64("pid", "mult").cast("decimal(38,0)")
    h2 = F.hash("mult", "pid").cast("decimal(38,0)") * F.lit(4294967296) + F.hash("pid").cast("decimal(38,0)")
    return h1, h2


def party_classes(members: DataFrame, fingerprint=None) -> DataFrame:
    """Assign each booking a party class.

    ``members``: rows (book_ref, pid) with pid not null, one row per
    passenger occurrence (repeats kept, as they count toward the party).
    Returns (book_ref, party_class, size): bookings in one class have
    exactly the same multiset of passenger ids.  ``party_class`` is a
    string key; ``size`` is the number of occurrences.  ``fingerprint``
    returns the two per-(pid, mult) hash columns (default: xxhash64 and
    Murmur3 based); any function gives the same classes, only the amount
    of verification work changes.

    The tagged (book_ref, pid, mult, fingerprint) relation is written
    once with ``checkpoint()`` to the shared checkpoint folder; the
    verification joins read it instead of recomputing it from the source.
    """
    mult = members.groupBy("book_ref", "pid").agg(F.count(F.lit(1)).alias("mult"))
    h1, h2 = (fingerprint or _fingerprint_cols)()
    per_booking = mult.groupBy("book_ref").agg(
        F.sum("mult").alias("size"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum(h1).alias("fp1"),
        F.sum(h2).alias("fp2"),
    )
    fp = F.concat_ws(":", F.col("size").cast("string"), F.col("fp1").cast("string"), F.col("fp2").cast("string"))
    tagged = mult.join(per_booking.select("book_ref", "size", "distinct_ids", fp.alias("fp")), "book_ref")
    tagged = cut_lineage(tagged)

    reps = tagged.groupBy("fp").agg(F.min("book_ref").alias("rep"))
    rep_rows = tagged.join(reps.withColumnRenamed("rep", "book_ref"), ["fp", "book_ref"], "left_semi").select(
        "fp", "pid", "mult", F.col("distinct_ids").alias("rep_distinct")
    )
    checked = (
        tagged.join(rep_rows, ["fp", "pid", "mult"], "left")
        .groupBy("book_ref", "fp", "size", "distinct_ids")
        .agg(F.count("rep_distinct").alias("matched"), F.max("rep_distinct").alias("rep_distinct"))
        .withColumn(
            "verified",
            (F.col("matched") == F.col("distinct_ids")) & (F.col("rep_distinct") == F.col("distinct_ids")),
        )
    )
    good = checked.where("verified").select("book_ref", F.col("fp").alias("party_class"), "size")
    # Exact fallback for fingerprint collisions only (in practice empty).
    bad = checked.where(~F.col("verified")).select("book_ref", "size")
    bad_lists = (
        tagged.join(bad.select("book_ref"), "book_ref", "left_semi")
        .select("book_ref", F.explode(F.array_repeat("pid", F.col("mult").cast("int"))).alias("pid"))
        .groupBy("book_ref")
        .agg(F.array_sort(F.collect_list("pid")).alias("ids"))
        .join(bad, "book_ref")
        .select("book_ref", F.concat(F.lit("x:"), F.to_json(F.col("ids"))).alias("party_class"), "size")
    )
    return good.unionByName(bad_lists)


def party_counts(members: DataFrame) -> DataFrame:
    """(size, bookings) of every party: how many bookings have exactly these passengers, repeats counted.

    ``members`` is as for ``party_classes``.  Each booking is reduced to its
    size and three 64-bit hashes of its passengers, so counting parties
    takes one pass over the members and no list of any booking is built.
    Parties count as one when all 192 bits agree.
    """
    mult = members.groupBy("book_ref", "pid").agg(F.count(F.lit(1)).alias("mult"))
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "pid", "mult")).alias(f"hash_{seed}") for seed in range(3)]
    parties = mult.groupBy("book_ref").agg(F.sum("mult").alias("size"), *hashes)
    return parties.groupBy("size", "hash_0", "hash_1", "hash_2").agg(F.count(F.lit(1)).alias("bookings")).select("size", "bookings")
