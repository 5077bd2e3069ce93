"""Party classes are exact: forced fingerprint collisions still separate different parties."""

import random

from pyspark.sql import functions as F

from flightmart.operators.parties import party_classes, party_counts


def _members(spark):
    rng = random.Random(7)
    rows = []
    people = [f"P{i}" for i in range(6)]
    for b in range(60):
        size = rng.randint(1, 4)
        rows += [(f"B{b:03d}", rng.choice(people)) for _ in range(size)]
    return spark.createDataFrame(rows, "book_ref string, pid string"), rows


def _expected(rows):
    parties = {}
    for b, p in rows:
        parties.setdefault(b, []).append(p)
    groups = {}
    for b, ps in parties.items():
        groups.setdefault(tuple(sorted(ps)), set()).add(b)
    return sorted(sorted(g) for g in groups.values())


def _classes(df):
    got = {}
    for r in df.collect():
        got.setdefault(r.party_class, set()).add(r.book_ref)
    return sorted(sorted(g) for g in got.values())


def test_default_fingerprint_groups_exactly(spark):
    members, rows = _members(spark)
    assert _classes(party_classes(members)) == _expected(rows)


def test_colliding_fingerprint_still_exact(spark):
    members, rows = _members(spark)

    def constant():
        return F.lit(0).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)")

    assert _classes(party_classes(members, fingerprint=constant)) == _expected(rows)


def test_counts_of_parties_match_lists(spark):
    members, rows = _members(spark)
    size = {}
    for booking, _ in rows:
        size[booking] = size.get(booking, 0) + 1
    expected = sorted((size[group[0]], len(group)) for group in _expected(rows))
    assert sorted(map(tuple, party_counts(members).collect())) == expected
