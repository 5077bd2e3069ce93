"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

The rows are dealt to shards by the hash of their ids.  Each shard has an inverted multi-index: a codebook for either
half of the vectors, whose pairs of entries form cells.  An anchor visits cells in the order of the highest score that
any of their rows could reach, and stops when no cell left can change what it looks for, so the search misses nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.storage import stored
from flightmart.llm.vectors import is_finite, matrix, products, whole_numbers

#: Rows of a shard and anchors of a block, about; a task searches one shard for one block.
SHARD_ROWS, BLOCK_ANCHORS = 16_384, 65_536

#: Entries of each half's codebook; they are fitted to so many rows of the shard.
HALF_ENTRIES, FITTED_ROWS = 16, 2048

#: Rows that an anchor compares at once, from as many cells as hold them.
COMPARED = 1024


def fit_codebook(points: np.ndarray, entries: int, rounds: int = 8) -> np.ndarray:
    """Centres of the points by k-means, from points spread over the table."""
    centres = points[np.linspace(0, len(points) - 1, min(entries, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = ((points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)).argmin(axis=1)
        for c in np.unique(nearest):
            centres[c] = points[nearest == c].mean(axis=0)
    return centres


class MultiIndex:
    """Rows in the order of their cells."""

    def __init__(self, vectors: np.ndarray):
        points = vectors.astype(np.float64)
        self.cut = points.shape[1] // 2
        self.codebooks, self.radii, cells = [], [], np.zeros(len(points), np.int64)
        for half in (points[:, : self.cut], points[:, self.cut :]):
            codebook = fit_codebook(half[:: len(half) // FITTED_ROWS + 1], HALF_ENTRIES)
            nearest = (-2 * half @ codebook.T + (codebook**2).sum(axis=1)).argmin(axis=1)
            radii = np.zeros(len(codebook))
            np.maximum.at(radii, nearest, np.sqrt(((half - codebook[nearest]) ** 2).sum(axis=1)))
            cells = cells * HALF_ENTRIES + nearest
            self.codebooks.append(codebook)
            self.radii.append(radii)
        self.order = np.argsort(cells, kind="stable")
        self.begins = np.searchsorted(cells[self.order], np.arange(HALF_ENTRIES**2 + 1))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows from the most promising cells on, with the highest score that any row not yet seen could have."""
        halves = []
        for half, codebook, radii in zip((anchor[: self.cut], anchor[self.cut :]), self.codebooks, self.radii):
            bounds = codebook @ half + np.linalg.norm(half) * radii
            halves.append((order := np.argsort(-bounds), bounds[order]))
        (first, a), (second, b) = halves
        heap, rows, n = [(-a[0] - b[0], 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if not j and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
            cell = first[i] * HALF_ENTRIES + second[j]
            rows.append(self.order[self.begins[cell] : self.begins[cell + 1]])
            n += len(rows[-1])
            if n >= COMPARED or not heap:
                # rounding may take a little off a bound
                yield np.concatenate(rows), -heap[0][0] * (1 + 1e-9 * np.sign(-heap[0][0])) + 1e-3 if heap else -np.inf
                rows, n = [], 0


def search(index: MultiIndex, vectors: np.ndarray, ids: np.ndarray, wanted: np.ndarray, anchor: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores (lowest, highest), the scores and ids of its first ``k`` wanted rows.

    Higher scores come first, then smaller ids.
    """
    scores, found = np.zeros(0, np.int64), np.zeros(0, ids.dtype)
    for rows, bound in index.visit(anchor.astype(np.float64)):
        rows = rows[wanted[rows]]
        new = products(vectors[rows], anchor[None])[:, 0]
        near = (new >= windows[:, 0].min()) & (new <= windows[:, 1].max())
        scores, found = np.concatenate([scores, new[near]]), np.concatenate([found, ids[rows[near]]])
        certain = [low > bound or np.count_nonzero((scores >= low) & (scores <= high) & (scores > bound)) >= k for low, high in windows]
        if all(certain):
            break
    order = np.lexsort([found, -scores])
    scores, found = scores[order], found[order]
    inside = [np.flatnonzero((scores >= low) & (scores <= high))[:k] for low, high in windows]
    return [(scores[own], found[own]) for own in inside]


def _search_all(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, place, score, found_id``: the first ``k`` rows of every shard for each window of each anchor.

    ``anchors`` has ``vec_id, label, vector, windows``; ``place`` numbers the windows from 0.
    """
    n_shards, n_blocks = n_rows // SHARD_ROWS + 1, n_anchors // BLOCK_ANCHORS + 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["shard", "block"]
    rows = rows.withColumn("shard", dealt(n_shards)).withColumn("block", all_of(n_blocks)).repartition(n_shards * n_blocks, *keys)
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])  # columns of their own, not those of the rows
    anchors = anchors.withColumn("block", dealt(n_blocks)).withColumn("shard", all_of(n_shards)).repartition(n_shards * n_blocks, *keys)

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        column = lambda table, name: table[name].combine_chunks()
        found = []
        if len(rows) and len(anchors):
            ids, labels, vectors = column(rows, "vec_id").to_numpy(), column(rows, "label").to_numpy(), matrix(column(rows, "vector"))
            index = MultiIndex(vectors)
            own = zip(column(anchors, "vec_id").to_numpy(), column(anchors, "label").to_numpy(), matrix(column(anchors, "vector")), column(anchors, "windows"))
            for anchor_id, label, anchor, windows in own:
                wanted = (labels == label) & (ids != anchor_id) if same_label else labels != label
                for place, (scores, hits) in enumerate(search(index, vectors, ids, wanted, anchor, np.array(windows.as_py()), k)):
                    found += [(anchor_id, place, score, hit) for score, hit in zip(scores.tolist(), hits.tolist())]
        names = ["anchor_id", "place", "score", "found_id"]
        return pa.table([pa.array([f[i] for f in found], pa.int64()) for i in range(4)], names)

    return rows.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInArrow(find, "anchor_id long, place long, score long, found_id long")


def mine_negatives(
    vectors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    share: tuple[int, int] = (30, 90),
    every: int = 100,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose id ``every`` divides.  Scores are inner products of vectors in whole numbers, after
    multiplication by ``scale``.  An anchor's positives are the ``n_positives`` rows of its label that score highest, and
    the negatives of a positive the ``n_negatives`` rows of other labels that score highest among those with a score
    between the two percentages in ``share`` of the positive's.  Smaller ids win ties.

    Rows without an id, a label or a finite vector take no part.  A repeated id counts once, with its smallest label
    and vector.  An empty table, or one without anchors, gives an empty result.  All vectors have the same length.
    """
    whole = F.struct(F.col(label_column).cast("long").alias("label"), whole_numbers(F.col(vector_column), scale).alias("vector"))
    there = is_finite(F.col(vector_column)) & F.col(label_column).isNotNull() & F.col(id_column).isNotNull()
    rows = vectors.where(there).select(F.col(id_column).cast("long").alias("vec_id"), whole.alias("row"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "hard_negatives")
    anchors = rows.where(F.col("vec_id") % every == 0)
    n_rows, n_anchors = rows.count(), anchors.count()
    first = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id"))

    everything = F.array(F.array(F.lit(-(1 << 62)), F.lit(1 << 62)))
    positives = _search_all(rows, anchors.withColumn("windows", everything), n_rows, n_anchors, n_positives, same_label=True)
    positives = positives.withColumn("place", first("anchor_id") - 1).where(F.col("place") < n_positives)
    positives = stored(positives.select("anchor_id", "place", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "hard_negatives")

    # the lowest and the highest score of a positive's negatives, in whole numbers
    part = lambda percent: f"positive_score * {percent}"
    low, high = F.expr(f"({part(share[0])} + pmod(-{part(share[0])}, 100)) div 100"), F.expr(f"({part(share[1])} - pmod({part(share[1])}, 100)) div 100")
    windows = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", F.array(low, high).alias("window")))).alias("windows"))
    windows = windows.select(F.col("anchor_id").alias("vec_id"), F.col("windows.window").alias("windows"))
    negatives = _search_all(rows, anchors.join(windows, "vec_id"), n_rows, n_anchors, n_negatives, same_label=False)
    negatives = negatives.withColumn("rank", first("anchor_id", "place")).where(F.col("rank") <= n_negatives)
    return negatives.join(positives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
