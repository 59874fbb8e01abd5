"""PageRank on the payment graph.

In each iteration every node gets the same restart score, from teleportation and dangling nodes,
plus the contributions of its incoming edges. The scores after T iterations are therefore
a weighted sum of the walks of length 0 to T that start with mass 1 on every node. Computing those
walks needs no global aggregation between steps, so several steps run as one Spark job, and each
step processes only the nodes that a walk of its length can reach.
"""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.amounts import total
from chainloom.graph.payments import PaymentGraph
from chainloom.marts.flows import read_transfers
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import find_hot_keys, salted_join
from chainloom.sources.inputs import Data

STEPS_PER_JOB = 5


def restart_scores(walk_masses: list[float], node_count: int) -> list[float]:
    """Compute the per-node restart score that makes each iteration's scores sum to 1."""
    restarts: list[float] = []
    for _ in walk_masses:
        propagated_mass = sum(
            score * mass for score, mass in zip(reversed(restarts), walk_masses[1:])
        )
        restarts.append((1 - propagated_mass) / node_count)
    return restarts


def pagerank(
    graph: PaymentGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each address's `out_degree` and `score` after `iterations`, from a uniform start."""
    nodes = graph.nodes.rows
    hot_keys = find_hot_keys(graph.edges, "src")
    shares = nodes.where("out_degree > 0").select("node", damping / F.col("out_degree"))
    joined = salted_join(
        graph.edges.rows, shares.toDF("src", "share"), ["src"], hot_keys
    )
    weighted_edges = Saved(joined.select("src", "dst", "share"))
    # Catalyst infers this filter when a walk feeds a join. Applying it everywhere gives both uses
    # of a walk the same plan, so it is computed only once.
    non_null_edges = weighted_edges.rows.where(F.col("dst").isNotNull())

    def extend_walk(walk: DataFrame) -> DataFrame:
        contributions = salted_join(
            non_null_edges, walk.toDF("src", "mass"), ["src"], hot_keys
        )
        return (
            contributions.groupBy("dst")
            .agg(F.sum(F.col("mass") * F.col("share")))
            .toDF("node", "mass")
        )

    walk = nodes.select("node", F.lit(1.0).alias("mass"))
    walks = [walk.withColumn("length", F.lit(0))]
    masses = [float(graph.nodes.count)]
    for lengths in batched(range(1, iterations + 1), STEPS_PER_JOB):
        steps, mass_sums = [], {}
        for length in lengths:
            walk = extend_walk(walk)
            steps.append(walk.withColumn("length", F.lit(length)))
            mass_sums[f"mass_{length}"] = total(
                F.when(F.col("length") == length, F.col("mass"))
            )
        saved = Saved(reduce(DataFrame.union, steps), **mass_sums)
        walks.append(saved.rows)
        masses += [saved.measures[name] for name in mass_sums]
        walk = saved.rows.where(F.col("length") == lengths[-1]).drop("length")
    weighted_edges.discard()

    weights = F.lit(restart_scores(masses, max(graph.nodes.count, 1))[::-1])
    score = F.sum(F.col("mass") * weights[F.col("length")]).alias("score")
    scores = reduce(DataFrame.union, walks).groupBy("node").agg(score)
    return nodes.join(scores, "node").select("address", "out_degree", "score")


def address_pagerank(spark: SparkSession, data: Data) -> DataFrame:
    """Rank addresses by their importance in the payment graph. The scores sum to 1."""
    return pagerank(PaymentGraph.of(read_transfers(spark, data)))
