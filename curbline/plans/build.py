"""Build the warehouse: publish each model as a view or table, then run the data tests."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error

from curbline.operators.joins import union_all
from curbline.plans.data_tests import run_model_tests, log_test_results
from curbline.plans.facts import (
    for_hire_facts,
    build_taxi_facts,
    typed_zone_lookup,
    zone_dimension,
)
from curbline.plans.marts import REVENUE_MART, zone_revenue_by_month
from curbline.plans.staging import stage_for_hire_trips, stage_taxi_trips
from curbline.schemas import FHV, GREEN, YELLOW
from curbline.session import run_concurrently
from curbline.sinks.warehouse import Warehouse
from curbline.sources.tables import normalize_trips
from curbline.storage import materialize

log = logging.getLogger(__name__)

VIEW, TABLE = "view", "table"
TEST_RESULTS = "test_results"

RawTableReader = Callable[[str], DataFrame]
"""A callable that reads a raw table by name, such as ``spark.table``."""


@dataclass(frozen=True)
class Model:
    """A named query over raw tables and upstream models. ``row_cap`` applies in test runs only."""

    name: str
    materialized: str
    inputs: tuple[str, ...]
    define: Callable[..., DataFrame]
    row_cap: int | None = None


def _stage_green_trips(raw: DataFrame) -> DataFrame:
    return stage_taxi_trips(normalize_trips(raw, GREEN)).drop("service_type")


def _stage_yellow_trips(raw: DataFrame) -> DataFrame:
    return stage_taxi_trips(normalize_trips(raw, YELLOW)).drop("service_type")


def _build_trip_facts(
    green: DataFrame, yellow: DataFrame, zones: DataFrame
) -> DataFrame:
    return build_taxi_facts(
        normalize_trips(green, GREEN).union(normalize_trips(yellow, YELLOW)), zones
    )


STAGED_GREEN = Model(
    "stg_green_tripdata", VIEW, (GREEN.table,), _stage_green_trips, row_cap=100
)
STAGED_YELLOW = Model(
    "stg_yellow_tripdata", VIEW, (YELLOW.table,), _stage_yellow_trips, row_cap=100
)
STAGED_FHV = Model(
    "stg_fhv_tripdata", VIEW, (FHV.table,), stage_for_hire_trips, row_cap=10_000
)
_DEDUPLICATED_MODELS = (STAGED_GREEN, STAGED_YELLOW)
STAGING_MODELS = (*_DEDUPLICATED_MODELS, STAGED_FHV)

# Listed in topological order: every model comes after its dependencies.
MODELS = (
    Model("taxi_zone_lookup", TABLE, ("zone_lookup",), typed_zone_lookup),
    *STAGING_MODELS,
    Model("dim_zones", TABLE, ("taxi_zone_lookup",), zone_dimension),
    Model(
        "fact_trips",
        TABLE,
        (STAGED_GREEN.name, STAGED_YELLOW.name, "dim_zones"),
        _build_trip_facts,
    ),
    Model("fact_fhv_trips", TABLE, (STAGED_FHV.name, "dim_zones"), for_hire_facts),
    Model(REVENUE_MART, TABLE, ("fact_trips",), zone_revenue_by_month),
)


@dataclass(frozen=True)
class BuildResult:
    """Published models by name and their test results. ``passed`` is false on any error status."""

    models: dict[str, DataFrame]
    test_results: DataFrame | None
    passed: bool

    def summary(self) -> DataFrame:
        """Return one row per built ``model``, with its ``materialized`` type and ``row_count``."""
        return union_all(
            self._row_count(model).select(
                lit(model.name).alias("model"),
                lit(model.materialized).alias("materialized"),
                "row_count",
            )
            for model in MODELS
            if model.name in self.models
        )

    def _row_count(self, model: Model) -> DataFrame:
        if model.materialized == TABLE:
            return self.models[model.name].agg(count("*").alias("row_count"))
        # Reuse the row count from the tests; recounting a view would rerun the deduplication.
        model_results = self.test_results.filter(col("model") == model.name)
        return model_results.agg(F.max("rows_checked").alias("row_count"))


def publish_view(
    model: Model, raw: RawTableReader, test_run: bool = False
) -> DataFrame:
    """Publish a staging model as a temporary view; ``test_run`` limits it to ``row_cap`` rows."""
    return _as_view(model, model.define(*map(raw, model.inputs)), test_run)


def define_models(
    raw: RawTableReader, required_cols: Collection[str] | None = None
) -> dict[str, DataFrame]:
    """Return all models by name without publishing them.

    Each taxi service is deduplicated once and materialized for downstream models. If
    ``required_cols`` is given, only those staging columns are materialized, and evaluating any
    other raises an error.
    """

    def materialize_model(model: Model) -> DataFrame:
        df = model.define(*map(raw, model.inputs))
        pruned_cols = {
            name: raise_error(f"{name} was not stored.").cast(dtype)
            for name, dtype in df.dtypes
            if required_cols is not None and name not in required_cols
        }
        return materialize(df.drop(*pruned_cols)).withColumns(pruned_cols)

    spark = raw(GREEN.table).sparkSession
    staged_dfs = run_concurrently(
        spark, *(partial(materialize_model, model) for model in _DEDUPLICATED_MODELS)
    )
    staged_models = {
        model.name: df
        for model, df in zip(_DEDUPLICATED_MODELS, staged_dfs, strict=True)
    }
    return _resolve_models(raw, None, lambda _model, df: df, staged_models)


def build_models(
    warehouse: Warehouse,
    raw: RawTableReader,
    select: Collection[str] | None = None,
    test_run: bool = False,
) -> BuildResult:
    """Build all models, or the selected ones and their dependencies, then run their tests.

    Test results are logged and written to ``test_results``. Test failures do not abort the build.
    """

    def publish(model: Model, df: DataFrame) -> DataFrame:
        log.info("Building %s %s.", model.materialized, model.name)
        if model.materialized == VIEW:
            return _as_view(model, df, test_run)
        return warehouse.replace_table(model.name, df)

    models = _resolve_models(raw, select, publish)
    report = run_model_tests(models, raw("zone_lookup"))
    if report is None:
        return BuildResult(models, test_results=None, passed=True)
    results = warehouse.replace_table(TEST_RESULTS, report)
    return BuildResult(models, results, passed=log_test_results(results))


def _as_view(model: Model, df: DataFrame, test_run: bool) -> DataFrame:
    if test_run:
        df = df.limit(model.row_cap)
    df.createOrReplaceTempView(model.name)
    return df


def _resolve_models(
    raw: RawTableReader,
    select: Collection[str] | None,
    publish: Callable[[Model, DataFrame], DataFrame],
    prebuilt_models: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    resolved = dict(prebuilt_models or {})
    for model in _select_with_dependencies(select):
        if model.name not in resolved:
            inputs = [
                resolved[name] if name in resolved else raw(name)
                for name in model.inputs
            ]
            resolved[model.name] = publish(model, model.define(*inputs))
    return resolved


def _select_with_dependencies(select: Collection[str] | None) -> list[Model]:
    model_names = {model.name for model in MODELS}
    selected_names = set(select or model_names)
    if unknown := sorted(selected_names - model_names):
        raise ValueError(f"Unknown models: {unknown}.")
    for model in reversed(MODELS):
        if model.name in selected_names:
            selected_names.update(model.inputs)
    return [model for model in MODELS if model.name in selected_names]
