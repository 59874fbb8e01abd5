"""Registry of the jobs that can be run by name from the command line."""

from collections.abc import Callable

from chainloom.graph import (
    communities,
    components,
    cycles,
    forks,
    funding,
    pagerank,
    tracing,
)
from chainloom.ingest import blocks, heads, messages
from chainloom.learning import anomalies, gas_models, sender_models
from chainloom.marts import activity, addresses, contracts, flows, gas, senders
from chainloom.plans import backfill, gap_repair, merge, models, staging
from chainloom.quality import checks, completeness, repairs, topic_audits
from chainloom.sketches import estimates, similarity
from chainloom.streaming import alerts, deduplicate, metrics, monitors, reorgs, sessions


def _index_by_name(*jobs: Callable) -> dict[str, Callable]:
    return {job.__name__: job for job in jobs}


# Each job takes (spark, data) and returns its result without writing it.
REPORTS = _index_by_name(
    heads.extract_heads,
    heads.head_block_lookup,
    blocks.unwrap_block_responses,
    blocks.normalise_transactions,
    blocks.exact_block_amounts,
    messages.parse_messages,
    staging.stage_latest_inclusion,
    checks.check_unique_hashes,
    checks.check_not_null,
    checks.check_value_rules,
    checks.duplicate_causes,
    completeness.block_gap_report,
    completeness.reconcile_blocks_to_raw,
    completeness.ingestion_lag,
    topic_audits.topic_routing_audit,
    topic_audits.message_schema_drift,
    repairs.repair_dead_letters,
    activity.largest_transfers,
    addresses.value_concentration,
    contracts.contract_clones,
    flows.round_trip_transfers,
    gas.gas_price_trend,
    gas.chain_fee_comparison,
    senders.cross_chain_senders,
    forks.resolve_forks,
    forks.orphaned_transactions,
    components.address_components,
    pagerank.address_pagerank,
    tracing.trace_flagged_funds,
    funding.funding_roots,
    cycles.circular_flow_groups,
    communities.address_communities,
    estimates.approx_gas_quantiles,
    estimates.approx_heavy_recipients,
    similarity.approx_similar_contracts,
    gas_models.forecast_gas_price,
    gas_models.predict_gas_limit,
    sender_models.classify_addresses,
    sender_models.cluster_senders,
    anomalies.score_unusual_transactions,
)

# Each job takes (spark, data, warehouse) and rebuilds one dashboard table in the warehouse.
MARTS = _index_by_name(
    activity.daily_chain_summary,
    activity.transaction_kinds_cube,
    activity.block_summary,
    addresses.address_profiles,
    addresses.top_addresses,
    addresses.address_running_flow,
    contracts.method_usage,
    contracts.token_transfers,
    contracts.token_holdings,
    flows.pair_flows,
    flows.label_flows,
    gas.hourly_gas_percentiles,
    senders.active_senders_daily,
    senders.weekly_retention,
    estimates.approx_active_addresses,
)

# All jobs that take (spark, data, warehouse) and write a table or view to the warehouse.
BUILDS = MARTS | _index_by_name(
    models.stage_transactions,
    models.single_chain_model,
    staging.rebuild_staged_table,
    merge.merge_staged_increment,
    merge.refresh_daily_summary,
    backfill.fetch_missing_blocks,
    gap_repair.close_block_gaps,
    topic_audits.dead_letter_messages,
)

# Each factory takes (warehouse, topics, data) and creates the stream that maintains the named table.
LIVE_TABLES = {
    "staged_upsert": lambda warehouse, topics, _: deduplicate.StagedUpsert(
        warehouse, topics
    ),
    "unique_inclusions": lambda warehouse, topics, _: deduplicate.UniqueInclusions(
        warehouse, topics
    ),
    "load_throughput": lambda warehouse, topics, _: metrics.LoadThroughput(
        warehouse, topics
    ),
    "minute_volume": lambda warehouse, topics, _: metrics.MinuteVolume(
        warehouse, topics
    ),
    "sliding_gas_price": lambda warehouse, topics, _: metrics.SlidingGasPrice(
        warehouse, topics
    ),
    "address_totals": lambda warehouse, topics, _: metrics.AddressTotals(
        warehouse, topics
    ),
    "sender_sessions": lambda warehouse, topics, _: sessions.SenderSessions(
        warehouse, topics
    ),
    "flagged_alerts": alerts.FlaggedAlerts,
    "head_monitor": lambda warehouse, _, data: monitors.HeadMonitor(warehouse, data),
    "fetch_health": lambda warehouse, _, data: monitors.FetchHealth(warehouse, data),
    "current_transactions": lambda warehouse, _, data: reorgs.ReorgFollower(
        warehouse, data
    ),
}
