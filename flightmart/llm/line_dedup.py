"""Line deduplication: boilerplate lines that spread over many sites stay in one document only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.storage import stored

#: A line on at least this many sites is boilerplate.
LEAST_SITES = 5

#: Estimates within this share of the threshold are replaced by exact counts.  A sketch of 2^12 registers errs by
#: 1.6 % (one standard deviation), so this is six deviations.
NEAR = 0.1
SKETCH_SIZE = 12


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def spread_lines(docs: DataFrame, least_sites: int = LEAST_SITES, id_column: str = "doc_id", site_column: str = "source", text_column: str = "text") -> DataFrame:
    """``line, doc_id, place``: the hash of every line on ``least_sites`` sites or more and where it comes first.

    Each line has a HyperLogLog sketch of its sites; sketches merge by aggregation, before and after the
    shuffle, so a line on a third of all documents costs no task more than another.  Lines whose estimate is
    near the threshold are counted exactly.  White space around a line does not matter, and lines without words
    are not counted.  Documents without a site are on no site.
    """
    lines = docs.select(F.col(id_column).alias("doc_id"), F.col(site_column).cast("string").alias("site"), F.posexplode(_lines(F.col(text_column))).alias("place", "text"))
    hashed = lines.select("doc_id", "site", "place", line_hash(F.col("text")).alias("line")).where("line IS NOT NULL")
    seen = hashed.groupBy("line").agg(
        F.count("site").alias("times"), F.hll_sketch_agg("site", SKETCH_SIZE).alias("sites"), F.min(F.struct("doc_id", "place")).alias("first")
    )
    # a line is on no more sites than it has occurrences
    estimated = seen.where(F.col("times") >= least_sites).select("line", "first", F.hll_sketch_estimate("sites").alias("sites"))
    estimated = stored(estimated.where(F.col("sites") >= least_sites * (1 - NEAR)), "line_dedup")
    near = estimated.where(F.col("sites") <= least_sites * (1 + NEAR))
    counted = hashed.join(near.select("line"), "line", "left_semi").select("line", "site").distinct().groupBy("line").agg(F.count("site").alias("exact"))
    spread = estimated.join(counted, "line", "left").where(F.coalesce("exact", "sites") >= least_sites)
    return spread.select("line", "first.doc_id", "first.place")


def line_hash(line: Column) -> Column:
    """A 128-bit hash of a line without the white space around it; null for a line without words."""
    trimmed = F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    return F.when(trimmed != "", F.unhex(F.md5(trimmed)))


def without_spread_lines(docs: DataFrame, least_sites: int = LEAST_SITES, id_column: str = "doc_id", site_column: str = "source", text_column: str = "text") -> DataFrame:
    """``docs`` with every boilerplate line removed from the text, except where it comes first.

    First is by document id, then by place.  The other lines keep their order and every character.  All rows and
    columns stay; a text may become empty, and a null text stays null.  Rows that repeat an id lose the same
    lines.  Rows without an id stay as they are.
    """
    spread = stored(spread_lines(docs, least_sites, id_column, site_column, text_column), "line_dedup")
    lines = docs.select(F.col(id_column).alias("doc_id"), F.posexplode(_lines(F.col(text_column))).alias("place", "text"))
    lines = lines.select("doc_id", "place", line_hash(F.col("text")).alias("line")).where("line IS NOT NULL")
    first = (F.col("l.doc_id") == F.col("s.doc_id")) & (F.col("l.place") == F.col("s.place"))
    repeats = lines.alias("l").join(spread.alias("s"), "line").where(~first)
    removals = stored(repeats.groupBy("l.doc_id").agg(F.collect_set("l.place").alias("places")), "line_dedup")
    removals = removals.select(F.col("doc_id").alias("removal_id"), F.col("places").alias("removal_places"))
    places = removals["removal_places"]  # ``docs`` may have a column of this name
    kept = F.filter(_lines(docs[text_column]), lambda line, place: ~F.array_contains(places, place))
    text = F.when(places.isNull(), docs[text_column]).otherwise(F.array_join(kept, "\n"))
    # a merge join at every size: the list grows with the corpus
    joined = docs.join(removals.hint("merge"), docs[id_column] == removals["removal_id"], "left")
    return joined.select(*[text.alias(c) if c == text_column else docs[c] for c in docs.columns])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder with cross-site boilerplate removed, and how many characters each lost."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    cleaned = without_spread_lines(docs.withColumn("chars_before", F.length("text")))
    return cleaned.select("doc_id", "source", "text", (F.col("chars_before") - F.length("text")).alias("removed_chars"))
