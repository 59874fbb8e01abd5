"""Library objects built lazily from a command's options."""

from argparse import Namespace
from functools import cached_property

from pyspark.sql import SparkSession

from chainloom.plans.backfill import responses_table
from chainloom.schemas import CHAIN_TOPICS
from chainloom.session import open_session
from chainloom.sources.inputs import Dataset
from chainloom.sources.node import http_node
from chainloom.sources.sinks import ConnectorSink, Sink
from chainloom.sources.topics import KafkaTopics, LandedTopics, TopicFolders, Topics
from chainloom.sources.transaction_table import (
    RAW_TABLE,
    STAGED_TABLE,
    TransactionTable,
)
from chainloom.sources.warehouse import Warehouse
from chainloom.streaming.block_feeds import LandedFeed, NodeFeed
from chainloom.streaming.deduplicate import StagedUpsert
from chainloom.streaming.producer import Producer

# Inputs that the library's own jobs can write to a warehouse.
STORED_INPUTS = {
    RAW_TABLE: lambda settings: settings.raw,
    STAGED_TABLE: lambda settings: TransactionTable(settings.warehouse, STAGED_TABLE),
    # Alternative source for `staged_transactions`.
    "staged_upsert": lambda settings: StagedUpsert(
        settings.warehouse, LandedTopics(Dataset())
    ),
    "topic_messages": lambda settings: TopicFolders(settings.warehouse).table,
    "block_responses": lambda settings: responses_table(settings.warehouse),
}


class Settings:
    """The Spark session, storage locations, sources and sinks for one command."""

    def __init__(self, args: Namespace):
        self._args = args

    @cached_property
    def spark(self) -> SparkSession:
        return open_session(f"chainloom {self._args.command}", dict(self._args.conf))

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self._args.warehouse, self._args.database)

    @cached_property
    def raw(self) -> TransactionTable:
        options = dict(self._args.raw_option)
        return TransactionTable(
            self.warehouse, RAW_TABLE, self._args.raw_format, options
        )

    @cached_property
    def data(self) -> Dataset:
        relations = {
            name: STORED_INPUTS[name](self).relation() for name in self._args.stored
        }
        if "staged_upsert" in relations:
            relations[STAGED_TABLE] = relations.pop("staged_upsert")
        return Dataset(self._args.data, relations | dict(self._args.relation))

    @cached_property
    def routes(self) -> dict[str, str]:
        """The mapping from chain to topic."""
        return dict(self._args.topic) or CHAIN_TOPICS

    @cached_property
    def kafka(self) -> KafkaTopics | None:
        if not self._args.kafka:
            return None
        topics = sorted(set(self.routes.values()))
        return KafkaTopics(self._args.kafka, topics, dict(self._args.topic_option))

    @cached_property
    def topics(self) -> Topics:
        """The source that messages are read from."""
        return self.kafka or LandedTopics(self.data, dict(self._args.topic_option))

    @cached_property
    def topic_sink(self) -> KafkaTopics | TopicFolders:
        """The sink that messages are published to."""
        return self.kafka or TopicFolders(self.warehouse)

    @cached_property
    def raw_sink(self) -> Sink:
        """The sink that the load job appends rows to."""
        if not self._args.connector:
            return self.raw
        return ConnectorSink(self._args.connector, dict(self._args.connector_option))

    @cached_property
    def producer(self) -> Producer:
        """The producer, reading from the configured nodes or, if there are none, landed frames."""
        urls = dict(self._args.node)
        if not urls:
            return Producer(
                self.warehouse, LandedFeed(self.data), self.topic_sink, self.routes
            )
        if unrouted_chains := urls.keys() - self.routes.keys():
            raise ValueError(
                f"no topic was given for {', '.join(sorted(unrouted_chains))}"
            )
        routes = {chain: self.routes[chain] for chain in urls}
        header_client = http_node(urls, transactions=False)
        feed = NodeFeed(
            http_node(urls),
            self._args.confirmations,
            self._args.connections,
            header_client,
        )
        return Producer(
            self.warehouse, feed, self.topic_sink, routes, name="node_producer"
        )
