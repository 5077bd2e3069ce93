"""N-gram Jaccard join: documents whose sets of word shingles are nearly equal, and the groups they form."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.llm.storage import stored
from flightmart.llm.words import hashed_words, mixed
from flightmart.operators.graph import connected_components

SKETCH = "doc_id long, n_shingles long, set_hash binary, sample array<long>, spare long"

#: One task joins at most about so many sets and shingles; larger regions are joined by many tasks.
MOST_SETS, MOST_SHINGLES = 256, 1 << 22


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of ``length`` successive words; fewer words make one shingle, none make none."""
    if len(words) == 0:
        return words
    width, total = min(length, len(words)), np.uint64(0)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - width + 1 + i] + np.uint64(1)
    return np.unique(mixed(total + np.uint64(width)))


def spare_shingles(size: int, percent: int) -> int:
    """How many more shingles than it needs a set of this size has in its sample."""
    return max(0, min(size * (100 - percent) // 100, -(-percent * size // 100) - 1))


def sampled(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The smallest shingles of a set, and how many of them may be left out, the most frequent first.

    Two sets with at least ``percent`` % of their union in common share more of their samples than the smaller one
    has to spare.  With shingles in one order of frequency for all, the rarest that both samples hold therefore
    stays in both when each leaves out as many as the smallest set it may be linked to has to spare.
    """
    least = -(-percent * len(shingles) // 100)
    return shingles[: len(shingles) - least + 1 + spare_shingles(len(shingles), percent)], spare_shingles(least, percent)


def parts_with_rare_shingles(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A number for each of some sets; linked sets have the same one.

    With shingles in one order for all, linked sets have one in common among the first of either, where the first
    are as many as a linked set may lack, and one more.  The rarest come first, so a passage that many documents
    share does not hold their sets together.
    """
    sizes = np.array([len(s) for s in sets])
    numbers, n = np.unique(np.concatenate(sets), return_counts=True)
    rank = np.empty(len(n), np.int64)
    rank[np.argsort(n, kind="stable")] = np.arange(len(n))
    first = sizes - -(-percent * sizes // 100) + 1
    rare = np.concatenate([np.partition(rank[np.searchsorted(numbers, s)], k - 1)[:k] for s, k in zip(sets, first)])
    owner = np.repeat(np.arange(len(sets)), first)
    order = np.argsort(rare, kind="stable")
    owner, (_, starts, shingle) = owner[order], np.unique(rare[order], return_index=True, return_inverse=True)
    part, before = np.arange(len(sets)), None
    while before is None or (part != before).any():
        before = part.copy()
        np.minimum.at(part, owner, np.minimum.reduceat(part[owner], starts)[shingle])
        part = part[part]
    return part


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of some sets, the position of the first set it is linked to: a region is divided, then its parts are joined."""
    part, linked = parts_with_rare_shingles(sets, percent), np.arange(len(sets))
    order = np.argsort(part, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(own) > 1:
            linked[own] = own[linked_regions([sets[i] for i in own], percent)]
    return linked


def linked_regions(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of some sets, the position of the first set it is linked to, directly or through others.

    Jaccard distance is a metric.  One set after the other becomes the pivot and is compared with all that are not
    yet in its group; a set whose distance to an earlier pivot differs from this pivot's by more than the threshold
    cannot be linked to it and is left out.  The join ends early when all sets are in one group.
    """
    n, group = len(sets), np.arange(len(sets))
    sizes, starts = np.array([len(s) for s in sets]), np.cumsum([0, *map(len, sets)])[:-1]
    numbers, members = np.unique(np.concatenate(sets), return_inverse=True)
    marked, window = np.zeros(len(numbers), bool), (100 - percent) / 100 + 1e-9
    near, nearest = np.full(n, np.inf), np.full(n, -1)  # the distance to the pivot whose region holds the set
    distances: dict[int, np.ndarray] = {}
    for pivot in np.argsort(-sizes, kind="stable"):
        if (group == group[0]).all():
            break
        others = group != group[pivot]
        if nearest[pivot] >= 0:
            others &= np.abs(distances[nearest[pivot]] - near[pivot]) <= window
        if not others.any():
            continue
        own = members[starts[pivot] : starts[pivot] + sizes[pivot]]
        marked[own] = True
        common = np.add.reduceat(marked[members], starts, dtype=np.int64)
        marked[own] = False
        union = sizes + sizes[pivot] - common
        for g in np.unique(group[others & (100 * common >= percent * union)]):
            a, b = sorted((g, group[pivot]))
            group[group == b] = a
        distance = 1 - common / union
        closer = distance < near
        if closer.sum() > 1 and len(distances) < 64:
            distances[pivot] = distance
            near[closer], nearest[closer] = distance[closer], pivot
    return group


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that each document is linked to, directly or not.

    Two documents are linked when their sets of shingles share at least ``percent`` % of their union.  Documents
    without words are linked to nothing.  Every link counts: documents with equal sets are joined by the set's
    hash, sets that may be linked meet through a rare shingle, and each region that rare shingles connect is
    joined exactly, a large one by many tasks.  Rows that repeat an id have one row each, in one group.  Null texts are empty.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, begins in hashed_words(batch.column(1)):
                sets = [shingle_set(words[a:b], shingle_words) for a, b in zip(begins, begins[1:])]
                hashes = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                samples, spare = zip(*(sampled(s, percent) for s in sets))
                offsets = pa.array(np.cumsum([0, *map(len, samples)]), pa.int32())
                values = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(samples).view(np.int64)))
                sizes = pa.array([len(s) for s in sets], pa.int64())
                columns = [batch.column(0).slice(first, last - first), sizes, pa.array(hashes, pa.binary()), values, pa.array(spare, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_hash", "sample", "spare"])

    # samples take much room, so they are made again where they are needed and not stored
    with_samples, has_words = texts.mapInArrow(sketch, SKETCH), "n_shingles > 0 AND doc_id IS NOT NULL"
    sketches = stored(with_samples.drop("sample", "spare"), "near_duplicates")
    sets = with_samples.where(has_words).groupBy("set_hash").agg(F.min("doc_id").alias("set_id"), F.first("sample").alias("sample"), F.first("spare").alias("spare"))
    # dealt once for both the counts and the join with them
    samples = sets.select("set_id", "spare", F.explode("sample").alias("shingle")).repartition("shingle")
    shared = samples.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    most_frequent = Window.partitionBy("set_id").orderBy(F.desc("n"), "shingle")
    rare = samples.join(shared, "shingle").withColumn("place", F.row_number().over(most_frequent)).where("place > spare")
    rare = stored(rare.select("set_id", "shingle"), "near_duplicates")
    sizes = sketches.where(has_words).groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    small, large = _by_size(_regions(rare).join(sizes, "doc_id"))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, begins in hashed_words(batch.column(1)):
                sets = [shingle_set(words[a:b], shingle_words) for a, b in zip(begins, begins[1:])]
                values = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), values], ["doc_id", "shingles"])

    by_pivots = None
    if not large.isEmpty():
        whole = texts.join(large.select("doc_id"), "doc_id").select("doc_id", "text").mapInArrow(whole_sets, "doc_id long, shingles array<long>")
        whole = stored(whole.dropDuplicates(["doc_id"]), "near_duplicates")
        parts, large = _by_size(_regions(_rarest(whole, percent)).join(sizes, "doc_id"))
        small = small.unionByName(parts)
        by_pivots = _linked_by_pivots(whole, large, percent)

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("doc_id").sort_values("doc_id")
        column = pa.array(frame["text"], pa.string())
        sets = [shingle_set(words[a:b], shingle_words) for _, _, words, begins in hashed_words(column) for a, b in zip(begins, begins[1:])]
        ids = frame["doc_id"].to_numpy()
        return pd.DataFrame({"set_id": ids, "linked_id": ids[linked_sets(sets, percent)]})

    # a merge join at every size: the regions grow with the corpus
    linked = texts.join(small.hint("merge"), "doc_id").groupBy("region").applyInPandas(join, "set_id long, linked_id long")
    linked = linked.unionByName(by_pivots) if by_pivots else linked
    set_ids = sketches.where(has_words).groupBy("set_hash").agg(F.min("doc_id").alias("set_id"))
    groups = set_ids.join(linked, "set_id", "left").select("set_hash", F.coalesce("linked_id", "set_id").alias("group_id"))
    groups = stored(groups, "near_duplicates")
    joined = sketches.select("doc_id", "n_shingles", "set_hash").join(groups, "set_hash", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("group_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _by_size(regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id, region, n_shingles`` of the regions that one task can join, and of the others."""
    regions = stored(regions, "near_duplicates")
    is_large = (F.count("*") > MOST_SETS) | (F.sum("n_shingles") > MOST_SHINGLES)
    large = stored(regions.groupBy("region").agg(is_large.alias("large")).where("large").select("region"), "near_duplicates")
    return regions.join(large, "region", "left_anti"), regions.join(large, "region")


def _rarest(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, shingle``: the rarest shingles of whole sets, as many as a linked set may lack, and one more."""
    size = F.size("shingles")
    held = sets.select(F.col("doc_id").alias("set_id"), (size - F.ceil(size * percent / 100) + 1).alias("first"), F.explode("shingles").alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("set_id").orderBy("n", "shingle")
    rare = held.join(counts, "shingle").withColumn("place", F.row_number().over(rarest)).where("place <= first AND n > 1")
    return stored(rare.select("set_id", "shingle"), "near_duplicates")


def _linked_by_pivots(whole: DataFrame, regions: DataFrame, percent: int) -> DataFrame:
    """``set_id, linked_id``: the smallest set that each set of some large regions is linked to, directly or not.

    In each round some sets of a region become pivots and are compared with all its sets that were none before, in
    blocks that each fit one task.  Pivots come from outside the region's largest group, and the region is done when
    only that group is left.  Four times as many are taken in every round, so most near copies are in one group
    before there are many pivots, and there are few rounds.
    """
    state = regions.select("doc_id", "region", "n_shingles", F.col("doc_id").alias("linked_id"), F.lit(True).alias("is_open"))
    state, most = stored(state, "near_duplicates"), 1

    def compare(block: pa.Table) -> pa.Table:
        edges, is_pivot = np.zeros((0, 2), np.int64), block["is_pivot"]
        sets, pivots = block.filter(pc.invert(is_pivot)), block.filter(is_pivot)
        if len(sets) and len(pivots):
            shingles, others = (pa.concat_arrays(t["shingles"].chunks) for t in (sets, pivots))
            groups, pivot_groups = (t["linked_id"].to_numpy() for t in (sets, pivots))
            sizes = shingles.value_lengths().to_numpy()
            numbers, members = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
            starts, found = np.cumsum([0, *sizes])[:-1], []
            for own, group in zip(others, pivot_groups):
                own = own.values.to_numpy()
                common = np.add.reduceat(np.isin(numbers, own)[members], starts, dtype=np.int64)
                linked = np.unique(groups[(100 * common >= percent * (sizes + len(own) - common)) & (groups != group)])
                found.append(np.stack([np.full(len(linked), group), linked], axis=1))
            edges = np.unique(np.concatenate(found), axis=0)
        return pa.table({"src": edges[:, 0], "dst": edges[:, 1]})

    while True:
        groups = state.where("is_open").groupBy("region", "linked_id").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
        largest = groups.groupBy("region").agg(F.max_by("linked_id", F.struct("n", "linked_id")).alias("largest"), F.sum("n").alias("n"), F.sum("size").alias("size"), F.max("n").alias("most"))
        undone = stored(largest.where("n > most"), "near_duplicates")
        if undone.isEmpty():
            return state.select(F.col("doc_id").alias("set_id"), "linked_id")
        blocks = F.ceil(F.greatest(F.col("n") / MOST_SETS, F.col("size") / MOST_SHINGLES)).cast("int")
        drawn = (F.col("linked_id") != F.col("largest")) & (F.pmod(F.xxhash64("doc_id", F.lit(most)), F.col("n") - F.col("most")) < most)
        share = F.least(F.lit(1.0), most / (F.col("n") - F.col("most")))
        pivot_blocks = F.ceil(blocks * share).cast("int")
        place = lambda count: F.pmod(F.xxhash64("doc_id"), count).cast("int")
        all_of = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
        now = state.where("is_open").join(undone, "region").withColumns({"drawn": drawn, "blocks": blocks, "pivot_blocks": pivot_blocks})
        now = stored(now.select("doc_id", "region", "linked_id", "drawn", "blocks", "pivot_blocks"), "near_duplicates")
        sets = now.join(whole, "doc_id")
        compared = sets.select("region", place(F.col("blocks")).alias("block"), all_of(F.col("pivot_blocks")).alias("pivot_block"), "linked_id", "shingles", F.lit(False).alias("is_pivot"))
        pivots = sets.where("drawn").select("region", all_of(F.col("blocks")).alias("block"), place(F.col("pivot_blocks")).alias("pivot_block"), "linked_id", "shingles", F.lit(True).alias("is_pivot"))
        edges = compared.unionByName(pivots).groupBy("region", "block", "pivot_block").applyInArrow(compare, "src long, dst long")
        merged = connected_components(stored(edges.distinct(), "near_duplicates")).withColumnRenamed("node", "linked_id")
        state = state.join(merged, "linked_id", "left").join(now.where("drawn").select("doc_id", "drawn"), "doc_id", "left")
        is_open = F.col("is_open") & F.col("drawn").isNull()
        state = stored(state.select("doc_id", "region", "n_shingles", F.coalesce("component", "linked_id").alias("linked_id"), is_open.alias("is_open")), "near_duplicates")
        most *= 4


def _regions(rare: DataFrame) -> DataFrame:
    """``doc_id, region``: which sets are connected by the shingles in pairs of ``set_id`` and ``shingle``.

    Every set first moves to its smallest pivot.  That leaves few pairs of a large group for the search for
    components.
    """
    near = rare.join(rare.groupBy("shingle").agg(F.min("set_id").alias("pivot")), "shingle").where("set_id > pivot")
    near = stored(near.select("set_id", "pivot").distinct(), "near_duplicates")
    moved = near.groupBy("set_id").agg(F.min("pivot").alias("place"))
    roots = near.select(F.col("pivot").alias("set_id")).distinct().join(moved, "set_id", "left_anti")
    moved = stored(moved.unionByName(roots.withColumn("place", F.col("set_id"))), "near_duplicates")
    of_pivot = moved.select(F.col("set_id").alias("pivot"), F.col("place").alias("dst"))
    edges = near.join(moved, "set_id").join(of_pivot, "pivot").select(F.col("place").alias("src"), "dst").where("src <> dst").distinct()
    components = connected_components(edges).select(F.col("node").alias("place"), "component")
    return moved.join(components, "place", "left").select(F.col("set_id").alias("doc_id"), F.coalesce("component", "place").alias("region"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups among all documents of the folder that share 90 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=90, shingle_words=3)
