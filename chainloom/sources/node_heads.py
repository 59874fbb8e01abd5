"""A streaming source of new block numbers that handles chain reorganisations (reorgs).

An offset lists the numbers and hashes of each chain's latest blocks. Spark saves it in the
checkpoint, so a restarted query catches up on blocks mined or replaced while it was stopped.
"""

import json
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from chainloom.sources import files
from chainloom.sources.node import Node, hash_reader, height_reader

BLOCKS_PER_PARTITION = 100_000
# Blocks at this depth are considered final, so their hashes are no longer tracked.
FINALITY_DEPTH = 128

# Maps block number to hash, or to None if the node did not return one.
Hashes = dict[int, str | None]


def _last_offset(spark: SparkSession, checkpoint: str) -> dict:
    """Read the last offset from the checkpoint.

    On restart, Spark requests the latest offset before passing the saved one to the source.
    """
    file_names = (
        path.rpartition("/")[2] for path in files.glob(spark, f"{checkpoint}/offsets/*")
    )
    if not (batch_ids := [int(name) for name in file_names if name.isdigit()]):
        return {}
    return json.loads(
        spark.read.text(f"{checkpoint}/offsets/{max(batch_ids)}").tail(1)[0].value
    )


def stream_heads(
    spark: SparkSession,
    node: Node,
    chains: Sequence[str],
    checkpoint: str,
    confirmations: int = 0,
) -> DataFrame:
    """Stream (`chain`, `block_number`) rows, starting from the chain tip on the first run.

    A block is emitted once `confirmations` blocks follow it, and its number is emitted again if a
    reorg replaces it. `checkpoint` is the query's checkpoint location. An unresponsive node fails
    the initial startup. After that, an unresponsive or lagging node only delays its own chain.
    """
    fetch_height = height_reader(node)
    fetch_hash = hash_reader(node)
    restored_offset = _last_offset(spark, checkpoint)

    def refresh_hashes(chain: str, known_hashes: Hashes, tip: int) -> Hashes:
        """Fetch new hashes up to `tip` and update known ones back to the common ancestor."""
        previous_tip = max(known_hashes, default=tip - 1)
        fetched_hashes = {
            n: fetch_hash(chain, n)
            for n in range(tip, max(previous_tip, tip - FINALITY_DEPTH), -1)
        }
        recent_hashes = {
            n: known_hashes[n]
            for n in sorted(known_hashes, reverse=True)
            if n > previous_tip - FINALITY_DEPTH
        }
        for number, previous_hash in recent_hashes.items():
            if previous_hash is not None:
                fetched_hashes[number] = fetch_hash(chain, number)
                if fetched_hashes[number] is None:
                    return known_hashes
                if fetched_hashes[number] == previous_hash:
                    break
        return recent_hashes | fetched_hashes

    def find_start_block(old_hashes: Hashes, new_hashes: Hashes) -> int:
        """Return the lowest block number that is new or may have been replaced by a reorg."""
        if not old_hashes:
            return max(new_hashes)
        shared_numbers = sorted(old_hashes.keys() & new_hashes.keys())
        if all(old_hashes[number] == new_hashes[number] for number in shared_numbers):
            return max(old_hashes) + 1
        fork_block = next(
            number
            for number in shared_numbers
            if old_hashes[number] != new_hashes[number]
        )
        return max(
            (
                n + 1
                for n in shared_numbers
                if n < fork_block and old_hashes[n] is not None
            ),
            default=shared_numbers[0],
        )

    class HeadsStreamReader(DataSourceStreamReader):
        def __init__(self):
            self._hashes = {
                chain: dict(restored_offset.get(chain, [])) for chain in chains
            }

        def initialOffset(self) -> dict:
            return {}

        def latestOffset(self) -> dict:
            for chain, known_hashes in self._hashes.items():
                if (height := fetch_height(chain)) is None:
                    if not known_hashes:
                        raise ConnectionError(
                            f"the node of {chain} does not tell its newest block"
                        )
                elif (tip := max(height - confirmations, 0)) >= max(
                    known_hashes, default=0
                ):
                    self._hashes[chain] = refresh_hashes(chain, known_hashes, tip)
            return {
                chain: sorted(known_hashes.items())
                for chain, known_hashes in self._hashes.items()
            }

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            block_ranges = {
                chain: range(
                    find_start_block(dict(start.get(chain, [])), dict(blocks)),
                    blocks[-1][0] + 1,
                )
                for chain, blocks in end.items()
            }
            return [
                InputPartition((chain, numbers[i : i + BLOCKS_PER_PARTITION]))
                for chain, numbers in block_ranges.items()
                for i in range(0, max(len(numbers), 1), BLOCKS_PER_PARTITION)
            ]

        def read(self, partition: InputPartition) -> Iterator[tuple]:
            chain, numbers = partition.value
            return ((chain, number) for number in numbers)

    source_name = f"node_heads_{uuid.uuid4().hex[:12]}"

    class HeadsDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return "chain string, block_number bigint"

        def streamReader(self, schema) -> HeadsStreamReader:
            return HeadsStreamReader()

    spark.dataSource.register(HeadsDataSource)
    return spark.readStream.format(source_name).load()
