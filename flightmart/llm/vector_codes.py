"""Product quantisation: vectors as short codes, with codebooks learnt by an exact k-means over cover trees.

Every task keeps the vectors of a batch in one cover tree per part of the vector.  A tree's node is a ball around one
of its members, and knows the sum of them all.  Where the nearest codebook entry of the centre is nearer than any other
by more than the ball's width, it is the nearest of every member, and the node is assigned whole.  Only other nodes are
opened, down to single vectors, which are compared exactly.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.storage import stored
from flightmart.llm.vectors import is_finite, matrix, squared_distances, whole_numbers

PARTS, ENTRIES, ROUNDS = 4, 256, 4

#: Balls of children are smaller than their parent's by this factor.
SHRINK = 0.75

#: Balls with fewer members are not kept; after so many such balls, a node's other members are compared one by one.
LEAST_MEMBERS, MOST_FAILURES = 8, 16


def cover_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """The points in the order of a cover tree, and its nodes from the root down.

    A node has the points from ``first`` to ``last``, those up to ``loose`` in none of its children, which are the nodes
    from ``child`` to ``children_end``.
    """
    order = np.arange(len(points))
    nodes, centres = [[0, len(points), 0, 0, 0]], [0]
    radii: list[float] = []
    for node in nodes:
        first, last = node[:2]
        members, centre = order[first:last], centres[len(radii)]
        away = np.sqrt(((points[members] - points[centre]) ** 2).sum(axis=1))
        radii.append(away.max(initial=0))
        node[2:] = last, len(nodes), len(nodes)
        if len(members) < 2 * LEAST_MEMBERS or not radii[-1]:
            continue
        balls, loose, failures, from_centre = [], [], 0, away
        while len(members) and failures < MOST_FAILURES:
            near = away <= radii[-1] * SHRINK
            if near.sum() >= LEAST_MEMBERS:
                balls.append((centre, members[near]))
            else:
                loose.append(members[near])
                failures += 1
            members, from_centre = members[~near], from_centre[~near]
            if len(members):
                centre = members[from_centre.argmax()]
                away = np.sqrt(((points[members] - points[centre]) ** 2).sum(axis=1))
        loose.append(members)
        order[first:last] = np.concatenate([*loose, *(own for _, own in balls)])
        node[2] = begin = first + sum(map(len, loose))
        for centre, own in balls:
            nodes.append([begin, begin + len(own), 0, 0, 0])
            centres.append(centre)
            begin += len(own)
        node[4] = len(nodes)
    totals = np.concatenate([np.zeros((1, points.shape[1]), np.int64), points[order].cumsum(axis=0)])
    nodes = np.array(nodes)
    return {"order": order, "points": points[order], "nodes": nodes, "centres": points[centres] if len(points) else points, "radii": np.array(radii), "sums": totals[nodes[:, 1]] - totals[nodes[:, 0]]}


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``last``."""
    sizes = last - first
    return np.repeat(last - sizes.cumsum(), sizes) + np.arange(sizes.sum())


def assign(tree: dict[str, np.ndarray], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every point of the tree, and the sum and number of each entry's points.

    Of entries at the same distance, the first is the nearest.
    """
    nodes, chosen = tree["nodes"], np.zeros(len(tree["points"]), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    single, level = [], np.zeros(min(len(chosen), 1), np.int64)
    while len(level):
        distances = squared_distances(tree["centres"][level], entries)
        nearest, radii = distances.argmin(axis=1), tree["radii"][level]
        two = np.sqrt(np.partition(distances, 1, axis=1)[:, :2]) if len(entries) > 1 else np.array([[0, np.inf]])
        whole = (radii == 0) | (two[:, 0] + 2 * radii < two[:, 1] * (1 - 1e-9))
        sure, to = level[whole], nearest[whole]
        chosen[_ranges(nodes[sure, 0], nodes[sure, 1])] = np.repeat(to, nodes[sure, 1] - nodes[sure, 0])
        np.add.at(sums, to, tree["sums"][sure])
        np.add.at(counts, to, nodes[sure, 1] - nodes[sure, 0])
        level = level[~whole]
        single.append(_ranges(nodes[level, 0], nodes[level, 2]))
        level = _ranges(nodes[level, 3], nodes[level, 4])
    for some in np.array_split(rest := np.concatenate([*single, np.zeros(0, np.int64)]).astype(np.int64), len(rest) // 4096 + 1):
        chosen[some] = squared_distances(tree["points"][some], entries).argmin(axis=1)
    np.add.at(sums, chosen[rest], tree["points"][rest])
    return chosen, sums, counts + np.bincount(chosen[rest], minlength=len(entries))


def _packed(tree: dict[str, np.ndarray]) -> bytes:
    np.savez(file := io.BytesIO(), **tree)
    return file.getvalue()


def _unpacked(content: pa.Scalar) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(content.as_py())))


def encode_vectors(
    vectors: DataFrame, scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id, label, code, error`` for every vector, and the codebook of each part.

    Components become whole numbers after multiplication by ``scale``.  Vectors are cut into ``PARTS`` equal parts;
    all have the same length, which that number divides.  Rows without a finite vector are left out.  A part's codebook
    starts with the vectors of the ``ENTRIES`` smallest ids, or as many as there are, and is refined in ``ROUNDS``
    rounds.  ``error`` sums the squared distances of a vector's parts to their entries; it must fit 64 bits.  Every other
    row gives one, also where ids repeat or are null (these come last); an empty table gives an empty one without entries.
    """
    kept = vectors.where(is_finite(F.col(vector_column))).select(
        F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"), whole_numbers(F.col(vector_column), scale).alias("vector")
    )
    seeds = np.array([r.vector for r in kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()], np.int64)
    if seeds.ndim == 2 and seeds.shape[1] % PARTS:
        raise ValueError(f"{seeds.shape[1]} components can't be cut into {PARTS} equal parts")
    codebooks = np.split(seeds, PARTS, axis=1) if len(seeds) else [np.zeros((0, 0), np.int64)] * PARTS
    row = kept.select(F.struct("vec_id", "label")).schema[0].dataType.simpleString()

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                trees = [_packed(cover_tree(part)) for part in np.split(matrix(batch.column(1)), PARTS, axis=1)]
                rows = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_arrays([rows, pa.array([trees], pa.list_(pa.binary()))], ["rows", "trees"])

    forests = stored(kept.select(F.struct("vec_id", "label").alias("row"), "vector").mapInArrow(plant, f"rows array<{row}>, trees array<binary>"), "vector_codes")

    for _ in range(ROUNDS if len(seeds) else 0):

        def gather(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray] = codebooks) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]
            for batch in batches:
                for trees in batch.column(0):
                    for total, codebook, tree in zip(totals, codebooks, trees):
                        _, sums, counts = assign(_unpacked(tree), codebook)
                        total += np.column_stack([sums, counts])
            values = np.concatenate([total.ravel() for total in totals])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

        found = forests.select("trees").mapInArrow(gather, "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))
        values = found.orderBy("place").toPandas()["value"].to_numpy()
        totals = np.split(values.reshape(-1, codebooks[0].shape[1] + 1), PARTS)
        codebooks = [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), c) for t, c in zip(totals, codebooks)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(batch.column(0), batch.column(1)):
                codes, error = np.zeros((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
                for i, (codebook, tree) in enumerate(zip(codebooks, map(_unpacked, trees))):
                    chosen = assign(tree, codebook)[0]
                    codes[tree["order"], i] = chosen
                    error[tree["order"]] += ((tree["points"] - codebook[chosen]) ** 2).sum(axis=1)
                columns = [*rows.values.flatten(), pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    return forests.mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long"), codebooks


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The codes of all embeddings of the folder, with the error of each and of all that share its label."""
    coded, codebooks = encode_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    coded = stored(coded, "vector_codes")
    of_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
