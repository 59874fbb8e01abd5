"""Check that every job with an SQL definition returns the same rows as that SQL."""

import importlib
import pkgutil
from collections.abc import Callable

import pytest

from chainloom.definitions import SQL_FILES, get_sql_definition
from tests.compare import assert_same_rows, run_sql

# Definitions used only as dependencies of other definitions.
SHARED_DEFINITIONS = {
    "block_entries",
    "decoded_messages",
    "judged_responses",
    "matched_heads",
    "parties",
    "staged",
    "transfers",
}


def resolve_job(name: str) -> Callable:
    """Look up the job function `name` in the package containing its SQL definition."""
    package_dir = SQL_FILES[name].parent
    for module in pkgutil.iter_modules(
        [str(package_dir)], f"chainloom.{package_dir.name}."
    ):
        if job := getattr(importlib.import_module(module.name), name, None):
            return job
    raise LookupError(f"no job beside {SQL_FILES[name]}")


@pytest.mark.parametrize("name", sorted(SQL_FILES.keys() - SHARED_DEFINITIONS))
def test_job_matches_sql_definition(spark, mixed, name):
    assert_same_rows(
        resolve_job(name)(spark, mixed), run_sql(get_sql_definition(name), mixed)
    )
