"""Vector codes and hard negatives equal those of plain searches over all rows."""

import numpy as np
import pytest

from flightmart.llm import vector_codes
from flightmart.llm.hard_negatives import mine_negatives
from flightmart.llm.vector_codes import assign, cover_tree, encode_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, score double"
NAN, INFINITE = float("nan"), float("inf")


def table(spark, vectors, ids=None, labels=None):
    ids = range(len(vectors)) if ids is None else ids
    labels = [i % 3 for i in range(len(vectors))] if labels is None else labels
    return spark.createDataFrame([(i, v, label, "other", 0.5) for i, v, label in zip(ids, vectors, labels)], SCHEMA)


def clustered(n, width, seed=0, spread=0.02):
    """Vectors near a few centres, many of them copies."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.3, (12, width))[rng.integers(0, 12, n)] + rng.normal(0, spread, (n, width))
    vectors[n // 2 :] = vectors[rng.integers(0, min(7, n), n - n // 2)]
    return vectors.astype(np.float32)


def nearest(points, entries):
    return ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)


@pytest.mark.parametrize("n, spread", [(1, 0.1), (7, 0.1), (900, 0.001), (900, 0.02), (900, 0.5)])
def test_trees_assign_every_point_to_its_nearest_entry(n, spread):
    points = np.floor(clustered(n, 4, n, spread) * 1024).astype(np.int64)
    tree = cover_tree(points)
    assert sorted(tree["order"]) == list(range(n))
    for entries in (points[:1], np.unique(points, axis=0)[:50], np.repeat(points[:3], 2, axis=0)):
        chosen, sums, counts = assign(tree, entries)
        want = nearest(points, entries)
        assert (chosen == want[tree["order"]]).all() and (counts == np.bincount(want, minlength=len(entries))).all()
        assert (sums == [points[want == e].sum(axis=0) for e in range(len(entries))]).all()


def test_whole_balls_are_assigned_without_comparing_their_members(monkeypatch):
    points = np.floor(clustered(3000, 4, spread=0.001) * 1024).astype(np.int64)
    tree, compared = cover_tree(points), []
    plain = vector_codes.squared_distances
    monkeypatch.setattr(vector_codes, "squared_distances", lambda a, b: compared.append(len(a)) or plain(a, b))
    assign(tree, np.unique(points // 256 * 256, axis=0))
    assert sum(compared) < len(points) / 4


def plain_codes(ids, vectors):
    """Four rounds of k-means over whole numbers, part by part."""
    points = np.floor(np.asarray(vectors, float) * 1024).astype(np.int64)
    codes, errors = [], 0
    for part in np.split(points, 4, axis=1):
        entries = part[np.argsort(ids, kind="stable")][:256].copy()
        for _ in range(4):
            chosen = nearest(part, entries)
            for e in np.unique(chosen):
                entries[e] = part[chosen == e].sum(axis=0) // (chosen == e).sum()
        chosen = nearest(part, entries)
        codes.append(chosen)
        errors = errors + ((part - entries[chosen]) ** 2).sum(axis=1)
    return [bytes(code) for code in np.array(codes).T.tolist()], errors.tolist()


def test_codes_equal_plain_k_means(spark):
    vectors = clustered(700, 8)
    odd = [None, [], [None] * 8, [NAN] + [0.0] * 7, [INFINITE] + [0.0] * 7]
    ids = np.random.default_rng(1).permutation(700).tolist()
    labels = [None if i % 5 == 0 else i % 3 for i in range(700)]
    rows = table(spark, [*vectors.tolist(), *odd[:1], *odd[2:]], [*ids, -4, -3, -2, -1], labels + [1] * 4)
    coded, codebooks = encode_vectors(rows.repartition(3))
    found = {r.vec_id: (bytes(r.code), r.error, r.label) for r in coded.collect()}
    codes, errors = plain_codes(ids, vectors)
    assert found == {i: (code, error, label) for i, code, error, label in zip(ids, codes, errors, labels)}
    assert [c.shape for c in codebooks] == [(256, 2)] * 4


def test_codes_of_few_repeated_and_no_rows(spark):
    rows = table(spark, [[1.0] * 4, [1.0] * 4, [3.0] * 4], [5, 5, None])
    assert [(r.vec_id, bytes(r.code), r.error) for r in encode_vectors(rows)[0].orderBy("vec_id").collect()] == [(None, bytes([2] * 4), 0), (5, bytes(4), 0), (5, bytes(4), 0)]
    assert encode_vectors(rows.limit(0))[0].count() == 0


def plain_negatives(ids, vectors, labels, every):
    points = np.floor(np.asarray(vectors, float) * 256).astype(np.int64)
    ids, labels, found = np.array(ids), np.array(labels), set()
    for anchor in np.flatnonzero(ids % every == 0):
        scores = points @ points[anchor]
        order = np.lexsort([ids, -scores])
        positives = [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]
        for p in positives:
            fits = [i for i in order if labels[i] != labels[anchor] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            found |= {(ids[anchor], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("shard_rows", [100, 16_384])
def test_negatives_equal_a_search_of_all_rows(spark, monkeypatch, shard_rows):
    """Copies give ties, and some anchors have few rows of their label."""
    monkeypatch.setattr("flightmart.llm.hard_negatives.SHARD_ROWS", shard_rows)
    monkeypatch.setattr("flightmart.llm.hard_negatives.COMPARED", 32)
    vectors, ids = clustered(800, 6, 2), list(range(800))
    labels = [7 if i < 3 else i % 3 for i in ids]
    found = mine_negatives(table(spark, vectors.tolist(), ids, labels), every=20).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_negatives(ids, vectors, labels, 20)


def test_negatives_of_odd_rows(spark):
    vectors = [[1.0, 0.0], [0.9, 0.0], [0.5, 0.0], [0.5, 0.0], None, [NAN, 0.0], [0.5, 0.0], [0.5, 0.0]]
    rows = table(spark, vectors, [0, 1, 2, 2, 3, 4, None, 5], [1, 1, 2, 2, 2, 2, 2, None])
    assert [tuple(r) for r in mine_negatives(rows).collect()] == [(0, 1, 1, 2, 256 * 230, 256 * 128)]
    assert mine_negatives(rows.limit(0)).count() == 0
    assert mine_negatives(rows.where("vec_id = 1")).count() == 0
