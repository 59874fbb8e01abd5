"""Tests that compare sketch estimates and similarity search with exact results."""

from itertools import combinations, pairwise
from random import Random

import pytest

from chainloom.definitions import get_sql_definition
from chainloom.sketches import estimates, similarity
from chainloom.sketches.similarity import approx_similar_contracts, find_similar_pairs
from tests.compare import run_sql
from tests.rows import values


def query_exact_values(query: str, input_dir: str) -> dict[tuple, object]:
    """Run a query over `staged` and return its last column, keyed by the other columns."""
    rows = run_sql(
        f"WITH staged AS ({get_sql_definition('staged')}) {query}", input_dir
    ).to_pylist()
    return {tuple(key): value for *key, value in (row.values() for row in rows)}


def similar_by_brute_force(
    callers: dict[str, set], threshold: float = 0.4
) -> list[tuple]:
    eligible = sorted(
        contract for contract, caller_set in callers.items() if len(caller_set) >= 5
    )
    pairs = [
        (a, b, len(callers[a] & callers[b]) / len(callers[a] | callers[b]))
        for a, b in combinations(eligible, 2)
    ]
    return [pair for pair in pairs if pair[2] >= threshold]


def test_active_address_estimates_are_within_five_percent(spark, mixed, warehouse):
    query = """
        , active AS (
            SELECT chain, block_timestamp::DATE AS day, unnest([from_address, to_address]) AS party
            FROM staged
        )
        SELECT chain, grain, min(if(grain = 'week', date_trunc('week', day)::DATE, day)) AS start,
            count(DISTINCT party)
        FROM active, (VALUES ('day'), ('week'), ('all')) AS grains(grain)
        WHERE party <> ''
        GROUP BY chain, grain,
            CASE grain WHEN 'day' THEN day WHEN 'week' THEN date_trunc('week', day) END
    """
    actual = estimates.approx_active_addresses(spark, mixed, warehouse).collect()
    expected = pytest.approx(query_exact_values(query, mixed), rel=0.05, abs=2)
    assert {row[:3]: row.address_estimate for row in actual} == expected
    sketches = spark.table(warehouse.name("daily_address_sketches"))
    assert sketches.count() == sum(row.grain == "day" for row in actual)


def test_price_quantile_rank_error_is_within_one_percent(spark, mixed):
    query = """
        SELECT chain, block_timestamp::DATE, list(gas_price_gwei)
        FROM staged WHERE gas_price_gwei IS NOT NULL GROUP BY ALL
    """
    daily_prices = query_exact_values(query, mixed)
    actual = sorted(estimates.approx_gas_quantiles(spark, mixed).collect())
    assert len(actual) == 5 * len(daily_prices)
    assert all(
        a.price_gwei <= b.price_gwei for a, b in pairwise(actual) if a[:2] == b[:2]
    )
    for chain, day, percentile, count, estimate in actual:
        prices = daily_prices[chain, day]
        assert count == len(prices)
        assert (
            sum(price < estimate for price in prices)
            <= (percentile + 1) / 100 * count + 1
        )
        assert (
            sum(price <= estimate for price in prices)
            >= (percentile - 1) / 100 * count - 1
        )


def test_finds_heavy_hitters_when_sketch_capacity_is_exceeded(spark):
    counts = {f"heavy{count}": count for count in (30_000, 1000, 499, 100)}
    recipients = [address for address, count in counts.items() for _ in range(count)]
    recipients += map(str, range(100_000 - len(recipients)))
    Random(0).shuffle(recipients)
    rows = [("base", address) for address in recipients + ["", None] * 2000]
    staged = spark.createDataFrame(rows, "chain string, to_address string")
    actual = estimates.estimate_heavy_recipients(staged).collect()
    assert {row.to_address for row in actual} == {"heavy30000", "heavy1000"}
    assert all(
        abs(row.count_estimate - counts[row.to_address]) <= 500 for row in actual
    )
    assert {row.chain_total for row in actual} == {100_000}


def test_similar_contracts_match_brute_force(spark, mixed):
    query = """
        SELECT to_address, list(from_address) FROM staged
        WHERE from_address <> '' AND to_address <> '' AND length(input_data) > 2 GROUP BY ALL
    """
    callers = {
        contract: set(senders)
        for (contract,), senders in query_exact_values(query, mixed).items()
    }
    actual = approx_similar_contracts(spark, mixed)
    assert values(actual, *actual.columns) == similar_by_brute_force(callers) != []


@pytest.mark.parametrize("threshold", [0.2, 0.4])
def test_finds_all_pairs_with_hot_callers_duplicate_sets_and_varied_sizes(
    spark, as_if_large, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "TILE_CONTRACTS", 4)
    rng = Random(5)
    callers = {}
    for i in range(150):
        pool_size = rng.choice([8, 20, 90, 400])
        caller_ids = rng.sample(range(pool_size), rng.randrange(2, pool_size))
        callers[f"contract{i}"] = {"bot", f"owner{i}", *map(str, caller_ids)}
    callers |= {f"twin{i}": callers[f"contract{i % 7}"] for i in range(80)}
    calls = [
        (contract, caller)
        for contract, caller_set in callers.items()
        for caller in caller_set
    ]
    actual = find_similar_pairs(
        spark.createDataFrame(calls * 2, ["contract", "caller"]), threshold
    )
    assert (
        values(actual, *actual.columns)
        == similar_by_brute_force(callers, threshold)
        != []
    )
