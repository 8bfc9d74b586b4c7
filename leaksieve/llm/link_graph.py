"""Trust and distrust scores for web hosts, propagated over the link graph.

Trust propagates forward from trusted seeds (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004).
Distrust propagates backward from blocked seeds, because a good host rarely links to a bad one (Krishnan
and Raj, "Web Spam Detection with Anti-Trust Rank", 2006). Both are personalised PageRank.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaksieve.llm.frames import stored, workspace
from leaksieve.operators.skew import broadcast_or_salted_join

# Hosts with more links than this are salted across several tasks to limit skew.
LINKS_PER_PART = 256


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``host, trust, distrust`` for every host reachable from a seed, including the seeds.

    ``links`` has columns ``src, dst``; duplicates, self-loops and null endpoints are ignored. ``seeds``
    has columns ``host, trusted``. Each seed starts with mass 1, and each host splits its incoming mass,
    scaled by ``damping``, evenly among its neighbours. This is personalised PageRank with unit mass per
    seed, so thresholds are independent of graph size. Each iteration propagates only the newly received
    mass, stopping once its total falls below ``tolerance`` times the initial seed mass.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance must be positive"
        )
    node_keys = ["host", "trusted"]
    with workspace(links.sparkSession) as store:
        distinct_links = store(
            links.select("src", "dst").where("src != dst").distinct()
        )
        edges = distinct_links.selectExpr(
            "stack(2, src, true, dst, dst, false, src) AS (host, trusted, next)"
        )
        edge_counts = edges.groupBy(*node_keys).agg(F.count("*").alias("degree"))
        degrees = store(
            edge_counts.withColumn("parts", F.ceil(F.col("degree") / LINKS_PER_PART))
        )
        with_degrees = broadcast_or_salted_join(edges, degrees, node_keys, ["next"])
        salted_edges = store(
            with_degrees.selectExpr(
                *node_keys, "pmod(xxhash64(next), parts) AS part", "next"
            )
        )

        deltas = [
            store(
                seeds.select(*node_keys)
                .dropna()
                .distinct()
                .withColumn("mass", F.lit(1.0))
            )
        ]
        initial_mass = _sum_mass_by_trust(deltas[0])
        while any(
            mass > tolerance * initial_mass[trusted]
            for trusted, mass in _sum_mass_by_trust(deltas[-1]).items()
        ):
            outgoing = (
                deltas[-1]
                .join(degrees, node_keys)
                .selectExpr(
                    *node_keys,
                    f"mass * {damping}D / degree AS mass",
                    "explode(sequence(0, parts - 1)) AS part",
                )
            )
            incoming = outgoing.join(salted_edges, [*node_keys, "part"]).groupBy(
                F.col("next").alias("host"), "trusted"
            )
            deltas.append(store(incoming.agg(F.sum("mass").alias("mass"))))
        totals = [
            F.expr("sum(if(trusted, mass, 0)) AS trust"),
            F.expr("sum(if(trusted, 0, mass)) AS distrust"),
        ]
        return stored(
            reduce(DataFrame.unionByName, deltas).groupBy("host").agg(*totals)
        )


def _sum_mass_by_trust(delta: DataFrame) -> dict[bool, float]:
    return dict(delta.groupBy("trusted").sum("mass").collect())
