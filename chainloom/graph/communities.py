"""Community detection on the address graph, using a parallel Louvain method.

See Blondel et al., "Fast unfolding of communities in large networks" (2008). Nodes move to the
neighbouring community with the highest modularity gain; each community is then contracted into one
node and the process repeats. Unlike label propagation, modularity discounts edges to large
communities, which prevents an exchange from pulling the whole graph into one community.

Larger graphs need more sweeps, and most sweeps move few nodes. Arcs (directed edges) therefore stay
partitioned by node across sweeps, and only the recent moves are broadcast.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.amounts import total
from chainloom.graph.payments import PaymentGraph
from chainloom.marts.flows import read_transfers
from chainloom.operators.scratch import Saved, scratch_scope
from chainloom.operators.skew import (
    find_hot_keys,
    skew_aware_join,
    can_broadcast,
    salted_join,
    with_group_totals,
)
from chainloom.sources.inputs import Data

log = logging.getLogger(__name__)

# Modularity differences up to this value are treated as rounding error.
ROUNDING_TOLERANCE = 1e-12
# Above one move per this many arcs, relabelling all arcs is cheaper than incremental updates.
ARCS_PER_MOVE = 16
# Fewer arcs do not justify the task overhead, and more cannot be aggregated in a task's memory.
MIN_TASK_ARCS, MAX_TASK_ARCS = 20_000, 1_000_000


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each node's community, stored as a `members` snapshot plus the `moves` made since.

    A move records its `sweep`, the `node` and its `degree`, and the source (`left`) and target
    (`joined`) communities, each with its `label` and its `volume` before that sweep.
    """

    members: Saved
    moves: Saved | None = None

    def _latest_labels(self) -> DataFrame:
        return self.moves.rows.groupBy("node").agg(
            F.max_by("joined.label", "sweep").alias("now")
        )

    def rows(self) -> DataFrame:
        """Return each `node` with its `degree` and current `label`."""
        if not self.moves:
            return self.members.rows
        joined = self.members.rows.join(self._latest_labels(), "node", "left")
        return joined.select(
            "node", "degree", F.coalesce("now", "label").alias("label")
        )

    def update(self, candidates: DataFrame) -> DataFrame:
        """Apply `moves` to candidates built from `members`, without shuffling the candidates."""
        if not self.moves:
            return candidates
        removals = self.moves.rows.select(
            "sweep", "left.*", (-F.col("degree")).alias("change")
        )
        deltas = removals.union(self.moves.rows.select("sweep", "joined.*", "degree"))
        volumes = deltas.groupBy("label").agg(
            F.min_by("volume", "sweep") + F.sum("change")
        )
        updates = ("other", "label", self._latest_labels()), (
            "label",
            "volume",
            volumes,
        )
        for key, column, new_values in updates:
            candidates = candidates.join(
                F.broadcast(new_values.toDF(key, "now")), key, "left"
            )
            candidates = candidates.withColumn(column, F.coalesce("now", column)).drop(
                "now"
            )
        return candidates


class _Level:
    """One Louvain level, aggregated from arcs of `node`, `other` and `weight`.

    The input lists each edge in both directions. `modularity` is computed with every node in
    its own singleton community.
    """

    def __init__(self, arcs: DataFrame):
        pairs = arcs.toDF("node", "other", "weight").groupBy("node", "other")
        self.links = Saved(
            pairs.agg(F.sum("weight").alias("weight")),
            whole=total("weight"),
            inside=total(F.when(F.col("node") == F.col("other"), F.col("weight"))),
        )
        self._whole = self.links.measures["whole"]
        degrees = self.links.rows.groupBy("node").agg(F.sum("weight").alias("degree"))
        self.nodes = Saved(
            degrees, expected=F.sum((F.col("degree") / self._whole) ** 2)
        )
        internal_fraction = self.links.measures["inside"] / self._whole
        self.modularity = internal_fraction - self.nodes.measures["expected"]
        self._hubs = find_hot_keys(self.links, "node")

    def regroup(self, sweep_numbers: Iterator[int]) -> Saved:
        """Sweep until modularity stops improving and return each `node` with its community `label`.

        Consecutive sweeps allow complementary halves of the moves, so the search stops after two
        in a row without improvement. Simultaneous moves can lower modularity, so the best
        assignment is kept.
        """
        non_loop_arcs = self.links.rows.where("node != other")
        with scratch_scope() as retained:
            arcs = Saved(
                salted_join(non_loop_arcs, self.nodes.rows, ["node"], self._hubs)
            )
            members = self.nodes.rows.withColumn("label", F.col("node"))
            best_score, stalled_sweeps = -math.inf, 0
            while stalled_sweeps < 2:
                assignment, incremental = _CommunityAssignment(Saved(members)), True
                with self._offers(arcs, assignment.members) as candidate_dfs:
                    while stalled_sweeps < 2 and incremental:
                        score, moves = self._sweep(
                            candidate_dfs, assignment, next(sweep_numbers)
                        )
                        stalled_sweeps += 1
                        if score > best_score + ROUNDING_TOLERANCE:
                            best_assignment, best_score, stalled_sweeps = (
                                assignment,
                                score,
                                0,
                            )
                        assignment, num_moves = (
                            _CommunityAssignment(assignment.members, moves),
                            moves.count,
                        )
                        incremental = (
                            can_broadcast(num_moves)
                            and num_moves * ARCS_PER_MOVE <= arcs.count
                        )
                members = assignment.rows()
            retained.append(result := Saved(best_assignment.rows()))
        return result

    def contract(self, members: Saved) -> "_Level":
        """Build the next level, with one node per community. This level is unusable afterwards."""
        arcs = self.links.rows
        for endpoint in ("node", "other"):
            labels = members.rows.select("node", "label").toDF(
                endpoint, f"{endpoint}_label"
            )
            arcs = salted_join(arcs, labels, [endpoint], self._hubs)
        next_level = _Level(arcs.select("node_label", "other_label", "weight"))
        self.links.discard()
        self.nodes.discard()
        return next_level

    @contextmanager
    def _offers(self, arcs: Saved, members: Saved) -> Iterator[list[DataFrame]]:
        """Cache the arcs with the `label` and `volume` (total degree) of their target community.

        Every node also gets a zero-weight self-loop. Arcs are partitioned by node, except for
        those of hubs (hot keys), which go into a separate DataFrame partitioned by `other`.
        """
        with_volume = with_group_totals(members, "label", volume=F.sum("degree"))
        neighbours = with_volume.select(F.col("node").alias("other"), "label", "volume")
        self_loops = with_volume.withColumns(
            {"other": F.col("node"), "weight": F.lit(0.0)}
        )
        candidates = Saved(
            salted_join(arcs.rows, neighbours, ["other"], self._hubs).unionByName(
                self_loops
            )
        )
        shuffle_partitions = int(
            self_loops.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = min(shuffle_partitions, candidates.count // MIN_TASK_ARCS)
        num_partitions = max(num_partitions, candidates.count // MAX_TASK_ARCS + 1)
        is_hub = F.xxhash64("node").isin(list(self._hubs))
        candidate_dfs = [
            candidates.rows.where(~is_hub).repartition(num_partitions, "node")
        ]
        if self._hubs:
            candidate_dfs.append(
                candidates.rows.where(is_hub).repartition(num_partitions, "other")
            )
        try:
            for df in candidate_dfs:
                # Spark only uses a cached DataFrame's partitioning once it is materialized.
                df.persist().count()
            yield candidate_dfs
        finally:
            for df in candidate_dfs:
                df.unpersist()
            candidates.discard()

    def _choices(self, candidates: DataFrame) -> DataFrame:
        """Return each node's current community as `left` and its best candidate as `joined`.

        `merit` is the node's modularity contribution in its current community, up to a constant.
        """
        community_weights = candidates.groupBy("node", "degree", "label", "volume").agg(
            F.sum("weight").alias("pull"),
            F.expr("bool_or(node = other)").alias("is_own"),
        )
        is_own = F.col("is_own")
        volume_without_node = F.col("volume") - F.when(
            is_own, F.col("degree")
        ).otherwise(0)
        gain = F.col("pull") - F.col("degree") * volume_without_node / self._whole
        fields = "label", "volume"
        best = F.max(F.struct(gain, is_own, *fields))
        return community_weights.groupBy("node", "degree").agg(
            F.max(F.when(is_own, F.struct(*fields))).alias("left"),
            F.struct(*(best[name].alias(name) for name in fields)).alias("joined"),
            (F.max(F.when(is_own, gain)) / self._whole).alias("merit"),
        )

    def _sweep(
        self,
        candidate_dfs: list[DataFrame],
        assignment: _CommunityAssignment,
        number: int,
    ) -> tuple[float, Saved]:
        """Select the best community for all nodes in parallel.

        Return the score of `assignment` and the union of its existing moves and the new ones.
        """
        choices = reduce(
            DataFrame.union,
            (self._choices(assignment.update(df)) for df in candidate_dfs),
        )
        choices = choices.observe(
            observation := Observation(), F.sum("merit").alias("merit")
        )
        best = F.col("joined.label")
        current = F.col("left.label")
        # Order the communities randomly and alternate the allowed move direction between sweeps,
        # so that two neighbours cannot swap communities.
        is_ascending = F.xxhash64(best, F.lit(number // 2)) > F.xxhash64(
            current, F.lit(number // 2)
        )
        allowed_moves = choices.where(
            (best != current) & (is_ascending == bool(number % 2))
        )
        new_moves = allowed_moves.drop("merit").withColumn("sweep", F.lit(number))
        moves = Saved(
            new_moves.union(assignment.moves.rows) if assignment.moves else new_moves
        )
        return observation.get["merit"], moves


def louvain(graph: PaymentGraph) -> DataFrame:
    """Return each `node` with its community `label`, weighting edges by transfer count.

    The algorithm stops at the first level that does not improve modularity.
    """
    labels = graph.nodes.rows.select("node", F.col("node").alias("label"))
    if not graph.edges.count:
        return labels
    edges = graph.edges.rows
    weight = F.col("transfers").cast("double")
    level = _Level(
        edges.select("src", "dst", weight).union(edges.select("dst", "src", weight))
    )
    for depth in count():
        members = level.regroup(count(depth << 16))
        prev_modularity = level.modularity
        level = level.contract(members)
        log.info("%d communities, modularity %.4f", level.nodes.count, level.modularity)
        level_labels = members.rows.select("node", "label")
        if level.modularity > prev_modularity and depth:
            merged = skew_aware_join(
                Saved(labels), level_labels.toDF("label", "merged"), "label"
            )
            labels = merged.select("node", F.col("merged").alias("label"))
        elif level.modularity > prev_modularity:
            labels = level_labels
        if level.modularity <= prev_modularity + ROUNDING_TOLERANCE:
            return labels


def address_communities(spark: SparkSession, data: Data) -> DataFrame:
    """Assign each sender and recipient to a `community`, identified by its smallest address."""
    graph = PaymentGraph.of(read_transfers(spark, data))
    return graph.name_groups(louvain(graph), "community", "community_size")
