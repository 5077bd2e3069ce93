"""I-Match document fingerprints: hashes of a document's medium-rare terms under several random lexicons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Terms are used that occur in at least and at most these shares of the documents.
RAREST, MOST_COMMON = 0.001, 0.1

#: Random lexicons: a quarter each keep one term in 8, in 32, in 128 and in 512, so that short and long documents
#: alike find lexicons that hold a few of their terms.
LEXICONS, ONE_TERM_IN = 28, (8, 32, 128, 512)


def terms(text: Column) -> Column:
    """The words of a text as written, with empty strings between repeated spaces."""
    spaced = reduce(lambda t, char: F.replace(t, F.lit(char), F.lit(" ")), "\n\t\r\x0b\x0c", F.coalesce(text, F.lit("")))
    return F.split(spaced, " ")


def medium_rare_terms(docs: DataFrame, text_column: str = "text", rarest: float = RAREST, most_common: float = MOST_COMMON) -> DataFrame:
    """The 64-bit hashes of terms whose share of documents lies in the band, a band of inverse document frequency.

    There are at most (mean distinct terms of a document) / ``rarest`` of them, however large the corpus.
    """
    words = docs.select(F.explode(F.array_distinct(terms(F.col(text_column)))).alias("term"))
    counted = words.where("term <> ''").select(F.xxhash64("term").alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    total = docs.select(F.count("*").alias("total"))
    low, high = (total.select(F.col("total") * share).scalar() for share in (rarest, most_common))
    return counted.where((F.col("documents") >= low) & (F.col("documents") <= high)).select("term")


def random_lexicons(band: DataFrame) -> DataFrame:
    """``term, lexicon``: which of the random lexicons hold which terms of the band."""
    keeps = lambda lexicon: F.element_at(F.array(*map(F.lit, ONE_TERM_IN)), lexicon % len(ONE_TERM_IN) + 1)
    holds = lambda lexicon: F.pmod(F.xxhash64("term", lexicon), keeps(lexicon).cast("long")) == 0
    return band.select("term", F.explode(F.filter(F.sequence(F.lit(0), F.lit(LEXICONS - 1)), holds)).alias("lexicon"))


def fingerprints(docs: DataFrame, lexicons: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, fingerprint``: for each lexicon with terms of the document, the hash of those terms.

    The terms are distinct and sorted before they are hashed.  An element holds the lexicon's number and
    27 bits of the hash.  A document without any term in any lexicon has one element, the
    hash of its whole text, so equal texts always have equal fingerprints.  Null texts are empty.  Rows that
    repeat an id and its text give one row.  ``keep`` names other columns to return, from one of such rows.
    """
    text = F.coalesce(text_column, F.lit(""))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"), F.struct(F.lit(0), *keep).alias("kept"))
    # the empty term stands in a lexicon of its own, so that every document has a row and the texts are read once
    words = texts.select("doc_id", "text_hash", "kept", F.explode(F.concat(F.array(F.lit("")), terms(F.col("text")))).alias("word"))
    words = words.select("doc_id", "text_hash", "kept", F.xxhash64("word").alias("term"))
    marker = docs.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("term"), F.lit(LEXICONS).alias("lexicon"))
    # the lexicons' size is bounded, see medium_rare_terms
    known = words.join(F.broadcast(lexicons.unionByName(marker)), "term")
    is_marker = F.col("lexicon") == LEXICONS
    found = known.groupBy("doc_id", "text_hash").agg(
        F.collect_set(_packed(F.col("lexicon"), F.hash("term"))).alias("terms"), F.first(F.when(is_marker, F.col("kept")), True).alias("kept")
    )
    # what follows stays in the document's partition
    of_lexicon = found.select("doc_id", "text_hash", "kept", F.explode("terms").alias("term")).groupBy("doc_id", "text_hash", _lexicon(F.col("term")).alias("lexicon"))
    hashed = of_lexicon.agg(F.hash(F.array_sort(F.collect_list("term"))).alias("hash"), F.first("kept").alias("kept"))
    element = F.when(~is_marker, _packed(F.col("lexicon"), F.col("hash")))
    packed = hashed.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(element)).alias("elements"), F.first("kept").alias("kept"))
    whole = F.array(_packed(F.lit(LEXICONS), F.hash("text_hash")))
    fingerprint = F.when(F.size("elements") > 0, F.col("elements")).otherwise(whole)
    return packed.select("doc_id", fingerprint.alias("fingerprint"), *[F.col("kept")[name].alias(name) for name in keep])


def _packed(lexicon: Column, value: Column) -> Column:
    """The lexicon's number in the upper 5 bits, and 27 bits of the hash."""
    return F.shiftleft(lexicon, 27).bitwiseOR(value.bitwiseAND((1 << 27) - 1))


def _lexicon(element: Column) -> Column:
    return F.shiftrightunsigned(element, 27)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal numbers, one per lexicon."""
    return F.array_join(F.transform(fingerprint, lambda x: F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the lexicons in which either document has a term; 1 for equal fingerprints."""
    numbers = lambda fingerprint: F.transform(fingerprint, lambda x: _lexicon(x))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(numbers(a), numbers(b)))
