"""Connected components, using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and each pair of steps roughly halves the length of a payment path.
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.graph.payments import PaymentGraph
from chainloom.marts.flows import read_transfers
from chainloom.operators.iterate import iterate_until_converged
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import skew_aware_join
from chainloom.sources.inputs import Data


def _min_neighbours(edges: Saved, join_key: str) -> DataFrame:
    return edges.rows.groupBy("high").agg(F.min("low")).toDF(join_key, "least")


def _large_star(edges: Saved) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return skew_aware_join(
        edges, _min_neighbours(edges, "low"), "low", how="left"
    ).select("high", F.coalesce("least", "low"), F.col("least").isNotNull(), "moved")


def _small_star(edges: Saved) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_rewired = F.col("low") != F.col("least")
    return skew_aware_join(edges, _min_neighbours(edges, "high"), "high").select(
        F.when(is_rewired, F.col("low")).otherwise(F.col("high")),
        "least",
        is_rewired,
        "moved",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its component `label`. `src` and `dst` must differ."""
    steps = cycle([_large_star, _small_star])

    def run_step(current_edges: Saved) -> DataFrame:
        rewired = next(steps)(current_edges).toDF(
            "high", "low", "moved", "moved_before"
        )
        # The algorithm has converged once neither large-star nor small-star changes any edge.
        return rewired.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved"),
            F.bool_or(F.col("moved") | F.col("moved_before")).alias("active"),
        )

    initial = edges.select(
        F.greatest("src", "dst"), F.least("src", "dst"), F.lit(True), F.lit(True)
    )
    stars = iterate_until_converged(
        initial.toDF("high", "low", "moved", "active"), run_step
    ).rows
    roots = stars.select("low").distinct().select("low", "low")
    return stars.select("high", "low").union(roots).toDF("node", "label")


def address_components(spark: SparkSession, data: Data) -> DataFrame:
    """Group addresses into the weakly connected components of the ether payment graph."""
    graph = PaymentGraph.of(read_transfers(spark, data))
    return graph.name_groups(
        connected_components(graph.edges.rows), "component", "component_size"
    )
