"""Strongly connected components: groups of addresses in which ether can flow back to its sender.

Each node is labelled with the lowest-ranked node that reaches it and the lowest-ranked node that
it reaches. If the two labels match, it belongs to that node's component. All members of a
component get the same label pair, so edges between different pairs cannot be on a cycle. Those
edges are removed, and the search is repeated on all remaining subgraphs in parallel.

The forward and backward searches run together on two copies of the graph: node n is vertex 2n in
the forward graph and vertex 2n + 1 in the reversed graph.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.graph.payments import PaymentGraph
from chainloom.marts.flows import read_transfers
from chainloom.operators.iterate import join_active, iterate_until_converged
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import find_hot_keys, salted_join
from chainloom.sources.inputs import Data

# A rank is a vertex ID minus a multiple of this value, which is larger than any vertex ID.
RANK_STEP = 2**57


def _vertex_from_rank() -> Column:
    """Return the vertex ID encoded in `rank`."""
    return F.pmod("rank", F.lit(RANK_STEP))


def _trim(arcs: DataFrame) -> Saved:
    """Return each `vertex` with its in-`degree`, dropping dead-end predecessor chains.

    A vertex with in-degree 1 follows its predecessors by pointer jumping. It is kept if it reaches
    a vertex with several incoming arcs or a cycle, and dropped if it runs out of predecessors.
    """

    def step(state: Saved) -> DataFrame:
        rows = state.rows
        predecessors = rows.select(
            F.col("vertex").alias("before"), F.struct(*rows.columns).alias("far")
        )
        joined = salted_join(
            rows.where("active"),
            predecessors,
            ["before"],
            find_hot_keys(state, "before"),
        )
        # Two adjacent path segments share a minimum vertex only if they wrap around a cycle.
        still_active = F.col("far.active") & (F.col("least") != F.col("far.least"))
        min_vertex = F.least("least", "far.least")
        updated = joined.select(
            "vertex", "degree", "far.before", min_vertex, still_active
        )
        return rows.where("NOT active").union(updated)

    in_degrees = arcs.groupBy("next").agg(F.count("*"), F.min("vertex"))
    initial = in_degrees.toDF("vertex", "degree", "before").withColumns(
        {"least": F.col("vertex"), "active": F.col("degree") == 1}
    )
    return iterate_until_converged(initial, step)


def _propagate_min_ranks(edges: Saved) -> Saved:
    """Return the minimum `rank` that reaches each `vertex` that could be on a cycle."""
    src, dst = F.col("src") * 2, F.col("dst") * 2
    forward = edges.rows.select(src, dst)
    backward = edges.rows.select(dst + 1, src + 1)
    arcs = forward.union(backward).toDF("vertex", "next")
    get_hot_keys = cache(
        lambda: find_hot_keys(edges, src) | find_hot_keys(edges, dst + 1)
    )

    def step(state: Saved) -> DataFrame:
        # Reachability is transitive, so add a shortcut to each vertex from its leader (the vertex
        # whose rank it holds). The shortcuts lengthen each step, which speeds up long cycles.
        routes = arcs.union(state.rows.select(_vertex_from_rank(), "vertex"))
        candidates = join_active(
            routes,
            state,
            "vertex",
            lambda: get_hot_keys() | find_hot_keys(state, _vertex_from_rank()),
        )
        current = state.rows.select("vertex", "rank", F.col("rank").alias("held"))
        # An updated vertex reactivates its leader, whose own rank may already have decreased.
        activations = state.rows.where("active").select(
            _vertex_from_rank(), F.lit(None), F.lit(None)
        )
        messages = current.union(candidates.select("next", "rank", F.lit(None))).union(
            activations
        )
        merged = messages.groupBy("vertex").agg(
            F.min("rank").alias("rank"),
            F.min("held").alias("held"),
            F.bool_or(F.col("rank").isNull()).alias("woken"),
        )
        is_active = (F.col("rank") < F.col("held")) | F.col("woken") & (
            _vertex_from_rank() != F.col("vertex")
        )
        return merged.where("held IS NOT NULL").select(
            "vertex", "rank", is_active.alias("active")
        )

    # A node on a cycle survives trimming in both directions. The highest-degree survivors get the
    # lowest ranks, so a giant component is resolved in the first pass.
    trimmed = _trim(arcs)
    nodes = trimmed.rows.groupBy(F.shiftright("vertex", 1).alias("node")).agg(
        F.count("*").alias("directions"), F.min("degree").alias("degree")
    )
    vertex_ids = F.explode(F.array(F.col("node") * 2, F.col("node") * 2 + 1))
    rank = F.col("vertex") - F.floor(F.log2("degree")) * RANK_STEP
    vertices = nodes.where("directions = 2").withColumn("vertex", vertex_ids)
    initial = vertices.select("vertex", rank.alias("rank"), F.lit(True).alias("active"))
    converged = iterate_until_converged(initial, step)
    trimmed.discard()
    return converged


def strong_components(edges: Saved) -> DataFrame:
    """Return `node` and component `label` for every node on a cycle, plus some singletons."""
    components = edges.rows.select("src", "dst").toDF("node", "label").limit(0)
    is_forward = F.col("vertex") % 2 == 0
    leader_node = F.shiftright(_vertex_from_rank(), 1)
    is_assigned = F.col("upstream") == F.col("downstream")
    while edges.count:
        ranks = _propagate_min_ranks(edges)
        label_pairs = Saved(
            ranks.rows.groupBy(F.shiftright("vertex", 1).alias("node")).agg(
                F.max(F.when(is_forward, leader_node)).alias("upstream"),
                F.max(F.when(~is_forward, leader_node)).alias("downstream"),
            )
        ).rows
        ranks.discard()
        components = components.union(
            label_pairs.where(is_assigned).select("node", "upstream")
        )
        subgraphs = label_pairs.where(~is_assigned).select(
            "node", F.struct("upstream", "downstream")
        )
        remaining = edges.rows
        for endpoint in ("src", "dst"):
            subgraph_lookup = subgraphs.toDF(endpoint, f"{endpoint}_part")
            remaining = salted_join(
                remaining, subgraph_lookup, [endpoint], find_hot_keys(edges, endpoint)
            )
        edges = Saved(remaining.where("src_part = dst_part").select("src", "dst"))
    return components


def circular_flow_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Find candidate wash-trading rings: strongly connected components of the payment graph."""
    graph = PaymentGraph.of(read_transfers(spark, data))
    groups = graph.name_groups(
        strong_components(graph.edges), "group_address", "group_size"
    )
    return groups.where(F.col("group_size") > 1)
