"""The payment graph, with addresses mapped to numeric IDs so that iterations shuffle 8-byte keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.functions.transactions import explode_sides
from chainloom.operators.scratch import Saved
from chainloom.operators.skew import find_hot_keys, salted_join, with_group_totals


@dataclass(frozen=True)
class PaymentGraph:
    """A graph of `nodes` (`node`, `address`, `out_degree`) and `edges` (`src`, `dst`, `transfers`).

    An edge aggregates all transfers from one address to another, across all chains. Node IDs are
    assigned in hash order, which the graph algorithms rely on as a pseudorandom ordering.
    """

    nodes: Saved
    edges: Saved

    @classmethod
    def of(cls, transfers: DataFrame) -> "PaymentGraph":
        pair_counts = transfers.groupBy("from_address", "to_address").count()
        pairs = Saved(pair_counts.withColumnRenamed("count", "transfers"))
        nodes = Saved(
            pairs.rows.select(explode_sides())
            .groupBy("address")
            .agg(F.count_if(F.col("side") == "sender").alias("out_degree"))
            .sortWithinPartitions(F.xxhash64("address"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        with_ids = pairs.rows
        for address_col, endpoint in (("from_address", "src"), ("to_address", "dst")):
            node_ids = nodes.rows.select("address", "node").toDF(address_col, endpoint)
            with_ids = salted_join(
                with_ids, node_ids, [address_col], find_hot_keys(pairs, address_col)
            )
        edges = Saved(with_ids.select("src", "dst", "transfers"))
        pairs.discard()
        return cls(nodes, edges)

    def name_groups(
        self, members: DataFrame, name_col: str, size_col: str
    ) -> DataFrame:
        """Map `node` and `label` rows to `address`, with the group's minimum address and size."""
        addresses = Saved(
            members.join(self.nodes.rows, "node").select("address", "label")
        )
        aggregations = {name_col: F.min("address"), size_col: F.count("*")}
        return with_group_totals(addresses, "label", **aggregations).drop("label")
