"""Test graph jobs against brute force on a graph with a hub, long paths, cycles and edge cases."""

from collections import Counter, defaultdict
from itertools import combinations, count, pairwise
from random import Random
from unittest.mock import Mock

import pytest

from chainloom.definitions import get_sql_definition
from chainloom.graph import communities
from chainloom.graph.communities import address_communities
from chainloom.graph.components import address_components
from chainloom.graph.cycles import circular_flow_groups
from chainloom.graph.forks import orphaned_transactions, resolve_forks
from chainloom.graph.funding import funding_roots
from chainloom.graph.pagerank import address_pagerank
from chainloom.graph.tracing import trace_flagged_funds
from chainloom.operators import scratch, skew
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    address,
    block,
    entry,
    frame,
    write_inputs,
    response,
    transaction,
    values,
)

Edge = tuple[str, str]

# None of these rows counts as a transfer. The last is dropped by deduplication on tx_hash.
NO_EDGES = [
    transaction("to itself", from_address="x", to_address="x"),
    transaction("creation", from_address="x", to_address=""),
    transaction("no sender", from_address=None, to_address="x"),
    transaction("no value", from_address="x", to_address="y", value_eth=None),
    transaction("no value", 9, from_address="x", to_address="y"),
]


def make_mixed_graph() -> list[Edge]:
    """Build a graph with random edges, a hub, a long cycle, a path and a chain of 2-cycles."""
    rng = Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(70)]
    edges += [(0, n) if n % 4 else (n, 0) for n in range(20, 90)]
    edges += [
        *pairwise([*range(100, 130), 100]),
        *pairwise(range(200, 220)),
        (219, 100),
    ]
    edges += [*pairwise(range(300, 312)), *((n + 1, n) for n in range(300, 312, 2))]
    addresses = [address(number) for number in rng.sample(range(400), 400)]
    return [(addresses[a], addresses[b]) for a, b in edges + edges[:20] if a != b]


def make_disjoint_graphs() -> list[Edge]:
    """Build many small disjoint random graphs, from sparse to dense, to cover most topologies."""
    rng = Random(4)
    edges = [
        (f"{graph_id}-{rng.randrange(9)}", f"{graph_id}-{rng.randrange(9)}")
        for graph_id in range(120)
        for _ in range(6 + graph_id // 5)
    ]
    return [(a, b) for a, b in edges if a != b]


def write_transfers(folder: str, edges: list[Edge]) -> str:
    """Write one transfer per edge in time order. Every seventh reuses the previous timestamp."""
    transfers = [
        transaction(str(n), n - n // 7, from_address=src, to_address=dst)
        for n, (src, dst) in enumerate(edges)
    ]
    return write_inputs(folder, raw_transactions=transfers + NO_EDGES)


def build_adjacency(edges: list[Edge]) -> dict[str, set[str]]:
    adjacency = {node: set() for edge in edges for node in edge}
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


@pytest.mark.parametrize(
    "job", [address_components, funding_roots, trace_flagged_funds]
)
def test_salted_iterative_jobs_match_sql_definition(spark, inbox, as_if_large, job):
    edges = make_mixed_graph() + make_disjoint_graphs()
    flagged = sorted({src for src, _ in edges[::20]})
    write_inputs(
        inbox, address_labels=[dict(address=src, label="flagged") for src in flagged]
    )
    write_transfers(inbox, edges)
    assert_same_rows(
        job(spark, inbox), run_sql(get_sql_definition(job.__name__), inbox)
    )


@pytest.mark.parametrize(
    "job, payments, column, greatest",
    [
        (address_components, 1, "component_size", 1001),
        (circular_flow_groups, 1, "group_size", 101),
        (funding_roots, 1, "depth", 1000),
        (trace_flagged_funds, 1, "min_hops", 1000),
        (trace_flagged_funds, 2, "min_hops", 1000),
    ],
)
def test_long_path_into_cycle_converges_in_few_iterations(
    spark, inbox, monkeypatch, job, payments, column, greatest
):
    edges = pairwise(map(address, [*range(1001), 900]))
    hops = enumerate(edge for edge in edges for _ in range(payments))
    transfers = [
        transaction(str(n), n, from_address=a, to_address=b) for n, (a, b) in hops
    ]
    write_inputs(
        inbox,
        raw_transactions=transfers,
        address_labels=[dict(address=address(0), label="flagged")],
    )
    monkeypatch.setattr(scratch, "new_folder", Mock(wraps=scratch.new_folder))
    assert max(values(job(spark, inbox), column)) == greatest
    assert scratch.new_folder.call_count < 50


def test_pagerank_matches_power_iteration(spark, inbox, as_if_large):
    adjacency = build_adjacency(make_mixed_graph())
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        contributions = Counter()
        for node, score in scores.items():
            targets = adjacency[node] or adjacency
            contributions.update(dict.fromkeys(targets, score / len(targets)))
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * contributions[node]
            for node in adjacency
        }
    ranked = address_pagerank(
        spark, write_transfers(inbox, make_mixed_graph())
    ).collect()
    assert {row.address: row.score for row in ranked} == pytest.approx(
        scores, rel=1e-10
    )
    assert all(row.out_degree == len(adjacency[row.address]) for row in ranked)


def test_circular_flow_groups_match_strongly_connected_components(
    spark, inbox, as_if_large
):
    edges = make_mixed_graph() + make_disjoint_graphs()
    closure = build_adjacency(edges)
    for intermediate in closure:
        for reachable in closure.values():
            if intermediate in reachable:
                reachable |= closure[intermediate]
    groups = {
        src: {dst for dst in closure[src] if src in closure[dst]} for src in closure
    }
    expected = sorted(
        (node, min(group), len(group)) for node, group in groups.items() if group
    )
    result_df = circular_flow_groups(spark, write_transfers(inbox, edges))
    assert values(result_df, *result_df.columns) == expected


def test_communities_recover_planted_cliques_despite_hub(spark, inbox, as_if_large):
    cliques = [[address(100 * clique + n) for n in range(7)] for clique in range(1, 7)]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [("hub", member) for clique in cliques for member in clique]
    edges += [(left[0], right[1]) for left, right in pairwise(cliques)]
    rows = address_communities(spark, write_transfers(inbox, edges)).collect()
    community_members = defaultdict(set)
    for row in rows:
        community_members[row.community].add(row.address)
    groups = [
        sorted(group - {"hub"})
        for group in community_members.values()
        if group != {"hub"}
    ]
    assert sorted(groups) == cliques
    assert all(
        row.community_size == len(community_members[row.community]) for row in rows
    )
    assert all(label == min(members) for label, members in community_members.items())


def modularity(edges: list[Edge], membership: dict[str, str]) -> float:
    internal = sum(membership[a] == membership[b] for a, b in edges)
    volumes = Counter(membership[node] for edge in edges for node in edge)
    return internal / len(edges) - sum(
        (vol / len(edges) / 2) ** 2 for vol in volumes.values()
    )


def test_community_modularity_is_close_to_greedy_baseline(spark, inbox):
    edges = make_mixed_graph()
    greedy = {node: node for node in build_adjacency(edges)}
    while True:
        merges = [
            {node: a if label == b else label for node, label in greedy.items()}
            for a, b in sorted({(greedy[a], greedy[b]) for a, b in edges})
        ]
        best = max(
            [greedy, *merges], key=lambda membership: modularity(edges, membership)
        )
        if best is greedy:
            break
        greedy = best
    result_df = address_communities(spark, write_transfers(inbox, edges))
    actual_modularity = modularity(
        edges, dict(values(result_df, "address", "community"))
    )
    assert actual_modularity >= 0.95 * modularity(edges, greedy)


def test_community_detection_runs_until_no_merge_improves_modularity(spark, inbox):
    edges = list(pairwise(map(address, [*range(400), 0])))
    result_df = address_communities(spark, write_transfers(inbox, edges))
    membership = dict(values(result_df, "address", "community"))
    for a, b in {(membership[a], membership[b]) for a, b in edges}:
        merged = {
            node: a if label == b else label for node, label in membership.items()
        }
        assert modularity(edges, merged) <= modularity(edges, membership) + 1e-12


def test_sweeps_that_move_few_nodes_avoid_shuffling_edges(spark, monkeypatch):
    edges = [
        pair for n in range(0, 30, 10) for pair in combinations(range(n, n + 10), 2)
    ]
    edges += [*pairwise(range(29, 36)), *((36, n) for n in range(36))]
    directed_edges = [(*edge, 1.0) for a, b in edges for edge in ((a, b), (b, a))]
    join_keys = []

    def salted_join_spy(left, right, keys, hot):
        join_keys.append(keys)
        return skew.salted_join(left, right, keys, hot)

    monkeypatch.setattr(communities, "salted_join", salted_join_spy)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    level = communities._Level(spark.createDataFrame(directed_edges))
    sweep_counter = count()
    labels = values(level.regroup(sweep_counter).rows, "node", "label")
    assert join_keys.count(["other"]) < next(sweep_counter) - 2
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    assert values(level.regroup(count()).rows, "node", "label") == labels


def test_forks_are_resolved_by_highest_descendant(spark, inbox, as_if_large):
    blocks = [(n, f"main{n}", f"main{n - 1}") for n in range(1, 71)]
    blocks += [(5, "side5", "main4"), (6, "side6", "side5"), (70, "rival", "main69")]
    heads = [
        dict(number=hex(n), hash=child, parentHash=parent)
        for n, child, parent in blocks
    ]
    result_df = resolve_forks(
        spark,
        write_inputs(inbox, head_frames=[frame(*row) for row in enumerate(heads)]),
    )
    orphans = values(result_df.where("orphaned"), "block_hash", "tip_number")
    assert orphans == [("side5", 6), ("side6", 6)]
    assert values(result_df.where("NOT orphaned"), "tip_number") == [70] * 71


def test_reinclusion_requires_canonical_block(spark, inbox):
    blocks = [(5, "orphan", "b4"), (5, "b5", "b4"), (6, "b6", "b5")]
    heads = [
        dict(number=hex(n), hash=child, parentHash=parent)
        for n, child, parent in blocks
    ]
    block_contents = [
        (5, "orphan", ["mined again", "lost", "hashless", "unannounced"]),
        (5, "b5", []),
        (5, None, ["hashless"]),
        (6, "b6", ["mined again"]),
        (7, "b7", ["unannounced"]),
    ]
    responses = [
        response(response_id, number, block(*map(entry, tx_hashes), hash=block_hash))
        for response_id, (number, block_hash, tx_hashes) in enumerate(block_contents)
    ]
    write_inputs(
        inbox,
        head_frames=[frame(*row) for row in enumerate(heads)],
        block_responses=responses,
    )
    result_df = orphaned_transactions(spark, inbox)
    assert values(result_df, "tx_hash", "reincluded_in", "unverified_in") == [
        ("hashless", None, 5),
        ("lost", None, None),
        ("mined again", 6, None),
        ("unannounced", None, 7),
    ]
