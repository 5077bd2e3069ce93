"""Mixing sources to target weights: how often each document is taken so that every source fills its share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.llm.storage import stored

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

#: No source is taken more often than this.
MOST_EPOCHS = 3.0

#: Documents of one source are ordered in this many parts, each by its own task.
KEY_PARTS = 1024

WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def length_quality(chars: Column, words: Column) -> Column:
    """A sampling weight between 0.1 and 1: the further the mean word length from that of prose, the lower.

    Tables, code and runs of symbols have much shorter or longer words.
    """
    spaced_length = chars / F.greatest(words, F.lit(1))
    return F.greatest(F.lit(0.1), 1 - F.abs(F.coalesce(spaced_length, F.lit(0.0)) - 6.5) / 10)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per source (``source, source_size``).

    The weights share out the total size.  A target stops at ``most_epochs`` times its source's size and the
    excess goes to the others by weight.  Taken in order of limit per weight, a source stops at its limit
    exactly when the limit is no more than its share of what the sources before it have left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    shares = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most_epochs)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    shares = shares.withColumn(
        "level",  # size per unit of weight for this source and those after it
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after),
    ).withColumn("stops", F.col("limit") <= F.col("weight") * F.col("level"))
    level = F.min(F.when(~F.col("stops"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return shares.select("source", "source_size", F.when(F.col("stops"), F.col("limit")).otherwise(F.col("weight") * level).alias("target"))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    most_epochs: float = MOST_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, epochs, taken``.

    Every source is taken whole as often as its target allows.  For the rest, each document draws an
    exponential key divided by its quality (Efraimidis and Spirakis), and the documents with the smallest keys
    are taken until their sizes, summed in key order, reach the rest.  The last place goes to the document
    whose size comes closest to what is still open, if taking it brings the source closer to its target.

    The keys are hashes of id and seed, so reruns agree.  One row per input row; a null source is a source of
    its own and comes last; a null text has size 0; rows that repeat an id draw the same key.  Documents
    without words are taken whenever their source is taken whole.  An empty table gives an empty result.
    """
    text = F.col(text_column)
    sized = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(text).alias("size"), F.length(text).alias("chars"))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keyed = stored(
        sized.select("doc_id", "source", "size", (-F.log(uniform) / length_quality(F.col("chars"), F.col("size"))).alias("key"))
        # grows with the key; with all qualities at 1, the parts are equally large
        .withColumn("part", F.floor((1 - F.exp(-F.col("key"))) * KEY_PARTS)),
        "mixing",
    )
    sources = stored(_selection(keyed, weights, most_epochs), "mixing")
    reached = (F.col("d.part") < F.col("s.part")) | (
        (F.col("d.part") == F.col("s.part")) & (F.struct("d.key", "d.doc_id") <= F.col("s.last"))
    )
    selected = F.coalesce(reached, F.lit(False)) | F.coalesce(F.col("d.doc_id") == F.col("s.extra"), F.lit(False))
    epochs = F.col("s.whole") + selected.cast("long")
    return keyed.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source")).select(
        "d.doc_id", "d.size", "s.source_size", "s.target", epochs.alias("epochs"), (F.col("d.size") * epochs).alias("taken")
    )


def _selection(keyed: DataFrame, weights: tuple[float, ...], most_epochs: float) -> DataFrame:
    """One row per source: its target, how often it is taken whole, and where the selection of the rest ends.

    ``part`` holds the end, ``last`` is the last key and id taken in it, ``extra`` the id on the last place.
    """
    parts = stored(keyed.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "mixing")
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0).cast("long")
    targets = source_targets(sizes, weights, most_epochs).withColumn("whole", whole)
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    up_to_part = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    ends = parts.withColumn("before", F.sum("part_size").over(up_to_part) - F.col("part_size")).alias("p")
    ends = ends.join(targets.alias("t"), F.expr("p.source <=> t.source AND p.before < t.rest AND t.rest <= p.before + p.part_size"))
    ends = stored(ends.select("p.source", "p.part", "p.before", "t.rest"), "mixing")

    # only the part that holds the end is put in order
    in_order = Window.partitionBy("source").orderBy("key", "doc_id")
    at_end = keyed.alias("d").join(ends.alias("e"), F.expr("d.source <=> e.source AND d.part = e.part"))
    at_end = at_end.select("d.*", "e.before", "e.rest").withColumn("reach", F.col("before") + F.sum("size").over(in_order))
    taken = at_end.where("reach <= rest").groupBy("source").agg(F.max(F.struct("key", "doc_id")).alias("last"), F.max("reach").alias("reach"))
    ends = ends.alias("e").join(taken.alias("k"), F.expr("e.source <=> k.source"), "left")
    ends = stored(
        ends.select("e.source", "e.part", "k.last", (F.col("e.rest") - F.coalesce("k.reach", "e.before")).alias("open")), "mixing"
    )

    later = F.expr("d.source <=> e.source AND (d.part > e.part OR d.part = e.part AND (e.last IS NULL OR struct(d.key, d.doc_id) > e.last))")
    off = F.abs(F.col("d.size") - F.col("e.open"))
    extra = keyed.alias("d").join(ends.alias("e"), later).where(off < F.col("e.open"))
    extra = extra.groupBy("d.source").agg(F.min(F.struct(off.alias("off"), "d.key", "d.doc_id")).alias("best"))
    chosen = ends.alias("e").join(extra.alias("x"), F.expr("e.source <=> x.source"), "left")
    chosen = chosen.select("e.source", "e.part", "e.last", F.col("x.best.doc_id").alias("extra"))
    return targets.alias("t").join(chosen.alias("c"), F.expr("t.source <=> c.source"), "left").select(
        "t.source", "t.source_size", "t.target", "t.whole", "c.part", "c.last", "c.extra"
    )


def repeat_by_epochs(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    times = mix.select(F.col("doc_id").alias("mixed_id"), F.col("epochs").alias("mixed_epochs")).where("mixed_epochs > 0").distinct()
    taken = docs.join(times, docs[id_column].eqNullSafe(times["mixed_id"]))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), times["mixed_epochs"])).alias("mixed_copy")
    return taken.select(*[docs[c] for c in docs.columns], copies).select(*[docs[c] for c in docs.columns])


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents of the folder by the default weights."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).drop("epochs")
