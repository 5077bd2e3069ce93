"""Exact duplicates: documents whose texts are equal once white space is deleted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.storage import stored

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Hot groups are compared in this many parts before their results meet.
COMPARE_PARTS = 64


def without_white_space(text: Column) -> Column:
    """The text with every white-space character deleted; null counts as empty."""
    return reduce(lambda t, char: F.replace(t, F.lit(char), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def content_hash(content: Column) -> Column:
    return F.unhex(F.md5(content))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document, which document of its group of equal texts stays.

    Texts are grouped by a 128-bit content hash.  The bytes inside each group are then compared, and should
    different texts share a hash, the group is divided by the texts themselves.  The longest original text
    stays (code points), among equally long ones the one with the smallest id.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.  A null text is empty,
    and empty texts equal each other.  Rows that repeat an id together with its text stay or go together.
    Columns other than the id and the text are not read.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    content = without_white_space(F.col("text"))
    hashed = stored(
        texts.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"), content.alias("content")).select(
            "doc_id", "chars", content_hash(F.col("content")).alias("hash"), F.sha2("content", 256).alias("text_sha256")
        ),
        "exact_dedup",
    )
    groups = _groups(hashed)
    mixed = stored(_mixed_groups(texts, hashed, groups), "exact_dedup")
    if not mixed.isEmpty():
        hashed = stored(_divided(texts, hashed, mixed), "exact_dedup")
        groups = _groups(hashed)
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return hashed.join(groups, "hash", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def _groups(hashed: DataFrame) -> DataFrame:
    """Hashes of two or more documents, with the number of documents and the one that stays."""
    first = F.min(F.struct((-F.col("chars")).alias("shorter"), "doc_id")).alias("first")
    return stored(hashed.groupBy("hash").agg(F.count("*").alias("group_size"), first).where("group_size > 1"), "exact_dedup")


def _members(texts: DataFrame, hashed: DataFrame, hashes: DataFrame) -> DataFrame:
    """The documents under the given hashes, with the text that is compared."""
    members = hashed.join(hashes.select("hash"), "hash", "left_semi").select("doc_id", "hash").distinct()
    content = texts.select("doc_id", without_white_space(F.col("text")).alias("content"))
    # an id may have other texts, which are not in the group
    return content.withColumn("hash", content_hash(F.col("content"))).join(members, ["doc_id", "hash"])


def _mixed_groups(texts: DataFrame, hashed: DataFrame, groups: DataFrame) -> DataFrame:
    """Hashes under which the texts differ: none, but for a collision.

    A group holds one text exactly when its smallest and its largest text agree.  Each group is compared in
    parts first, so that no task gets a hot group whole.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(COMPARE_PARTS)).alias("part")
    parts = _members(texts, hashed, groups).groupBy("hash", part).agg(F.min("content").alias("low"), F.max("content").alias("high"))
    return parts.groupBy("hash").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low <> high").select("hash")


def _divided(texts: DataFrame, hashed: DataFrame, mixed: DataFrame) -> DataFrame:
    """``hashed`` with the text itself appended to the hash wherever different texts share one."""
    own = _members(texts, hashed, mixed).select("doc_id", "hash", F.concat("hash", F.encode("content", "utf-8")).alias("longer")).distinct()
    return hashed.join(own, ["doc_id", "hash"], "left").withColumn("hash", F.coalesce("longer", "hash")).drop("longer")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of the folder."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
