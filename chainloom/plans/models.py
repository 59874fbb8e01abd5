"""SQL models, published as named views and tables, and their data quality checks."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from graphlib import TopologicalSorter
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.plans.staging import EARLIEST_FIRST
from chainloom.quality.checks import COLUMN_CHECKS, run_column_checks
from chainloom.schemas import TRANSACTION_COLUMNS
from chainloom.sources import files
from chainloom.sources.inputs import Data, Dataset
from chainloom.sources.transaction_table import RAW_TABLE
from chainloom.sources.warehouse import Warehouse, quoted, rebuild_table

COLUMN_LIST = ", ".join(TRANSACTION_COLUMNS)
# Maps each source name to its input table.
SOURCES = {"raw": RAW_TABLE, "labels": "address_labels"}

# Maps each column of a relation to the names of its checks.
ColumnChecks = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Model:
    """A named SQL query. `$name` references a source or another model, and `$$` escapes `$`.

    A model is materialized as a table if `stored` is set, and as a view otherwise. Its `key` gets
    the `unique` and `not_null` checks, and `checks` can declare either on any other column.
    """

    name: str
    query: str
    stored: bool = False
    key: str | None = None
    checks: ColumnChecks = field(default_factory=dict)


STAGED = Model(
    "staged",
    f"""
    SELECT {COLUMN_LIST}
    FROM (
        SELECT *, row_number() OVER copies AS copy_no
        FROM $raw
        WINDOW copies AS (PARTITION BY tx_hash ORDER BY {", ".join(EARLIEST_FIRST)})
    )
    WHERE copy_no = 1
    """,
    key="tx_hash",
)

# The null in `first` deliberately fails a check on every run, to show that failures are detected.
CANARY_MODELS = (
    Model(
        "first", "SELECT id FROM VALUES (1L), (NULL) AS ids(id)", stored=True, key="id"
    ),
    Model("second", "SELECT id FROM $first WHERE id = 1", key="id"),
)

PROJECT = (STAGED, *CANARY_MODELS)
SOURCE_KEYS = {"raw": "tx_hash"}
DECLARED_CHECKS: Mapping[str, ColumnChecks] = {
    "raw": {"tx_hash": ["unique"], "ingested_at": ["not_null"]},
    "labels": {"address": COLUMN_CHECKS, "label": ["not_null"]},
    "staged": {
        "tx_hash": COLUMN_CHECKS,
        "from_address": COLUMN_CHECKS,
        "to_address": ["not_null"],
        "value_eth": ["not_null"],
    },
}


def chain_model(chain: str) -> Model:
    """Return a model of one chain's staged rows. Filtering before deduplication would differ."""
    return Model(
        f"{chain}_transactions", f"SELECT * FROM $staged WHERE chain = {quoted(chain)}"
    )


def read_models(models_dir: str) -> list[Model]:
    """Load one model per `.sql` file under a local directory, named after the file.

    A `-- stored` line materializes the model as a table, and `-- key: COLUMN` declares its key.
    `-- unique: A, B` and `-- not_null: A, B` declare one check on each of the listed columns.
    """
    models = []
    for path in sorted(Path(models_dir).rglob("*.sql")):
        query = path.read_text(encoding="utf-8")
        key_match = re.search(r"^-- key: (\w+)$", query, re.MULTILINE)
        checks: dict[str, list[str]] = {}
        for check, columns in re.findall(
            r"^-- (unique|not_null): (.+)$", query, re.MULTILINE
        ):
            for column in columns.split(","):
                checks.setdefault(column.strip(), []).append(check)
        is_stored = "-- stored" in query.splitlines()
        models.append(
            Model(path.stem, query, is_stored, key_match and key_match[1], checks)
        )
    if not models:
        raise ValueError(f"there is no .sql file under {models_dir}")
    return models


def resolve_sources(
    spark: SparkSession, data: Data, names: Iterable[str] = ("raw",)
) -> dict[str, str]:
    """Map each source in `names` to its SQL relation, ignoring names that are not sources."""
    dataset = Dataset.of(data)

    def resolve_relation(table: str) -> str:
        if table in dataset.relations:
            return dataset.relations[table]
        # Every query lists the path's files again, so views over it see appends immediately.
        path = files.qualify_path(spark, dataset.path(table)).replace("`", "``")
        return f"parquet.`{path}`"

    return {name: resolve_relation(SOURCES[name]) for name in names if name in SOURCES}


def build_models(
    warehouse: Warehouse, sources: Mapping[str, str], models: Sequence[Model]
) -> dict[str, DataFrame]:
    """Create or replace the models in dependency order, and read each back from the catalog."""
    by_name = {model.name: model for model in models}
    relations = {**sources, **{name: warehouse.name(name) for name in by_name}}
    upstream = {
        name: Template(model.query).get_identifiers() for name, model in by_name.items()
    }
    build_order = list(TopologicalSorter(upstream).static_order())
    if unknown := set(build_order) - set(relations):
        raise ValueError(f"no source or model is named {', '.join(sorted(unknown))}")
    model_dfs = {}
    for model in (by_name[name] for name in build_order if name in by_name):
        query = Template(model.query).substitute(relations)
        if model.stored:
            model_dfs[model.name] = rebuild_table(
                warehouse, model.name, warehouse.spark.sql(query)
            )
        else:
            model_dfs[model.name] = warehouse.create_view(model.name, query)
    return model_dfs


def stage_transactions(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish and read the `staged` view, which has the earliest raw row per transaction hash."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return build_models(warehouse, resolve_sources(spark, data), [STAGED])[STAGED.name]


def single_chain_model(
    spark: SparkSession,
    data: Data,
    warehouse: Warehouse | None = None,
    chain: str = "ethereum",
) -> DataFrame:
    """Publish and read a view of one chain's staged transactions."""
    warehouse = warehouse or Warehouse.scratch(spark)
    model = chain_model(chain)
    return build_models(warehouse, resolve_sources(spark, data), [model, STAGED])[
        model.name
    ]


def _build_relations(
    warehouse: Warehouse,
    data: Data,
    models: Sequence[Model],
    checked_names: Iterable[str],
) -> dict[str, DataFrame]:
    """Build and return the models, plus the sources they reference and those in `checked_names`."""
    referenced = (
        name for model in models for name in Template(model.query).get_identifiers()
    )
    sources = resolve_sources(warehouse.spark, data, {*referenced, *checked_names})
    inputs = {
        name: warehouse.spark.sql(f"SELECT * FROM {sql}")
        for name, sql in sources.items()
    }
    return inputs | build_models(warehouse, sources, models)


def build_models_and_checks(
    spark: SparkSession,
    data: Data,
    warehouse: Warehouse | None = None,
    models: Sequence[Model] = PROJECT,
) -> DataFrame:
    """Build the models, then check the model and source keys for duplicates and nulls.

    Returns one row per relation and check. Checks on non-key columns are reported under the
    relation name `model.column`. A failed check does not stop the others.
    """
    relations = _build_relations(
        warehouse or Warehouse.scratch(spark), data, models, SOURCE_KEYS
    )
    keys = SOURCE_KEYS | {model.name: model.key for model in models if model.key}
    results = {
        name: run_column_checks(relations[name], key) for name, key in keys.items()
    }
    for model in models:
        for column, check_names in model.checks.items():
            results[f"{model.name}.{column}"] = run_column_checks(
                relations[model.name], column, check_names
            )
    output_columns = "check_name", "row_count", "failures", "passed"
    named_results = (
        df.select(F.lit(name), *output_columns) for name, df in results.items()
    )
    return reduce(DataFrame.union, named_results).toDF("relation_name", *output_columns)


def declared_column_checks(
    spark: SparkSession,
    data: Data,
    warehouse: Warehouse | None = None,
    checks: Mapping[str, ColumnChecks] = DECLARED_CHECKS,
    models: Sequence[Model] = (STAGED,),
) -> DataFrame:
    """Run the `unique` and `not_null` checks declared on source and model columns.

    Returns one row per declared check. A failed check does not stop the others.
    """
    relations = _build_relations(
        warehouse or Warehouse.scratch(spark), data, models, checks
    )
    if unknown := checks.keys() - relations.keys():
        raise ValueError(f"no source or model is named {', '.join(sorted(unknown))}")
    output_columns = "check_name", "failures", "failing_rows", "passed"
    results = (
        run_column_checks(relations[name], column, check_names).select(
            F.lit(name), F.lit(column), *output_columns
        )
        for name, column_checks in checks.items()
        for column, check_names in column_checks.items()
    )
    return reduce(DataFrame.union, results).toDF(
        "relation_name", "column_name", *output_columns
    )
