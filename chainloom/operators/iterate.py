"""Fixed-point iteration over a materialized table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators.scratch import Saved, scratch_scope
from chainloom.operators.skew import HotKeys, can_broadcast, salted_join


def iterate_until_converged(
    initial_df: DataFrame, step: Callable[[Saved], DataFrame]
) -> Saved:
    """Apply `step` until no row's `active` column is true. There is no iteration limit.

    Each state is written to the shared checkpoint directory, then the previous state and the
    step's scratch tables are deleted. This keeps query plans short, and losing an executor only
    requires recomputing part of one iteration.
    """
    state = Saved(initial_df, active=F.count_if("active"))
    while state.measures["active"]:
        with scratch_scope() as retained_tables:
            previous_state, state = state, Saved(
                step(state), active=F.count_if("active")
            )
            retained_tables.append(state)
        previous_state.discard()
    return state


def join_active(
    edges_df: DataFrame, state: Saved, key: str, get_hot_keys: Callable[[], HotKeys]
) -> DataFrame:
    """Join `edges_df` to the active rows of an `iterate_until_converged` state.

    Most search iterations have few enough active rows to broadcast, which avoids shuffling
    `edges_df`. Otherwise the join is salted on the keys that `get_hot_keys` returns.
    """
    active_df = state.rows.where("active")
    if can_broadcast(state.measures["active"]):
        return edges_df.join(F.broadcast(active_df), key)
    return salted_join(edges_df, active_df, [key], get_hot_keys())
