"""Iterative graph algorithms over an edge DataFrame (src, dst).

Each algorithm runs as repeated joins and aggregations until a fixed
point, the way graph libraries on Spark do it.  Per iteration only one
small scalar (whether anything changed) reaches the driver.  Lineage is
cut with ``DataFrame.checkpoint()`` into the session's checkpoint folder,
which must be shared storage on a cluster, so a lost executor only
recomputes the last few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.session import cut_lineage


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df)


def city_edges(routes: DataFrame) -> DataFrame:
    """Distinct directed city pairs (src, dst), both non-null and different."""
    return (
        routes.select(F.col("departure_city").alias("src"), F.col("arrival_city").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )


def shortest_hops(edges: DataFrame) -> DataFrame:
    """(src, dst, hops): length of the shortest directed path for every reachable pair.

    Breadth-first expansion from all sources at once: the frontier of the
    previous round is joined to the edges, pairs already reached are
    removed with an anti-join, and the loop stops when a round adds
    nothing (at most the diameter of the graph).
    """
    edges = _cut(edges.select("src", "dst"))
    reached = _cut(edges.select("src", "dst", F.lit(1).alias("hops")))
    frontier = reached
    hops = 1
    while True:
        step = (
            frontier.select("src", F.col("dst").alias("via"))
            .join(edges.select(F.col("src").alias("via"), F.col("dst")), "via")
            .where(F.col("src") != F.col("dst"))
            .select("src", "dst")
            .distinct()
            .join(reached.select("src", "dst"), ["src", "dst"], "left_anti")
        )
        hops += 1
        frontier = _cut(step.select("src", "dst", F.lit(hops).alias("hops")))
        if frontier.isEmpty():
            break
        reached = _cut(reached.unionByName(frontier))
    return reached


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node name of each weakly connected component.

    Min-label propagation: every node starts with its own name and takes
    the smallest label among itself and its neighbours until no label
    changes.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = _cut(both.distinct())
    labels = _cut(both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        offered = both.join(labels.select(F.col("node").alias("src"), F.col("label").alias("offer")), "src").select(
            F.col("dst").alias("node"), "offer"
        )
        best = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        updated = labels.join(best, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), (F.col("offer") < F.col("label")).alias("changed")
        )
        updated = _cut(updated)
        if updated.where("changed").isEmpty():
            return updated.select("node", F.col("label").alias("component"))
        labels = updated.select("node", "label")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, check_every: int = 10
) -> DataFrame:
    """(node, rank): stationary random-walk score with uniform teleport and dangling mass spread evenly.

    With teleport and dangling mass both spread uniformly, the solution of
    r = (1-d)/N + d * (sum of in-neighbour shares + dangling mass / N)
    is proportional to z = (I - d M)^-1 1, where M holds only the real
    edges (column u scaled by 1/outdeg(u)).  z is found by the iteration
    z <- 1 + d M z, which needs one join and one aggregation per round and
    no global sum, and the ranks are z divided by its total.  Convergence
    (largest relative change below ``tolerance``) is checked every
    ``check_every`` rounds, where lineage is also cut.

    When the changes of two checks shrink by a steady factor r, the error
    is dominated by one geometric component and z is moved ahead by
    (z - z_before) * r / (1 - r) (Aitken extrapolation).  This only
    changes where the iteration continues from; convergence is still
    judged on plain rounds, and the fixed point is the same.
    """
    edges = _cut(edges.select("src", "dst").distinct())
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_deg"))
    weighted = _cut(edges.join(out_deg, "src").select("src", "dst", (F.lit(damping) / F.col("out_deg")).alias("w")))
    nodes = _cut(nodes)
    z = nodes.select("node", F.lit(1.0).alias("z"))
    last_change = last_ratio = None
    while True:
        previous = z
        for _ in range(check_every):
            # Contributions along edges plus a zero for every node, summed in
            # one aggregation: nodes without incoming edges keep z = 1.
            shares = weighted.join(z.select(F.col("node").alias("src"), "z"), "src").select(
                F.col("dst").alias("node"), (F.col("w") * F.col("z")).alias("share")
            )
            z = (
                shares.unionByName(nodes.select("node", F.lit(0.0).alias("share")))
                .groupBy("node")
                .agg((F.lit(1.0) + F.sum("share")).alias("z"))
            )
        z = _cut(z)
        change = (
            z.join(previous.select("node", F.col("z").alias("before")), "node")
            .agg(F.max(F.abs(F.col("z") - F.col("before")) / F.col("z")))
            .first()[0]
        )
        if change is None or change < tolerance:
            break
        ratio = change / last_change if last_change else None
        if ratio is not None and last_ratio is not None and 0 < ratio < 0.9 and abs(ratio - last_ratio) < 0.05 * ratio:
            step = ratio / (1 - ratio)
            z = _cut(
                z.join(previous.select("node", F.col("z").alias("before")), "node").select(
                    "node", (F.col("z") + (F.col("z") - F.col("before")) * F.lit(step)).alias("z")
                )
            )
            last_change, last_ratio = None, None
        else:
            last_change, last_ratio = change, ratio
    total = z.agg(F.sum("z")).scalar()
    return z.select("node", (F.col("z") / total).alias("rank"))
