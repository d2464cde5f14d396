"""Build the analytics models, materialized as tables or as views over other models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.jobs.outcome import JobResult
from vacancylake.operators.ranking import descending_order, sort_globally
from vacancylake.plans import dashboard, marts
from vacancylake.session import run_concurrently
from vacancylake.sources.warehouse import Warehouse

Materialization = Literal["table", "view"]


@dataclass(frozen=True)
class Model:
    """An analytics model, defined by a ``plan`` over the base tables or models listed in ``inputs``.

    ``plan`` is a DataFrame transformation or a SQL template with a ``{placeholder}`` per input. ``order`` is the
    sort order used when serving: descending by the first column, with the remaining columns as tiebreakers.
    """

    name: str
    plan: Callable[..., DataFrame] | str
    inputs: Sequence[str]
    materialized: Materialization | None = None
    order: Sequence[str] = ()


MODELS = (
    Model("jobs", marts.JOBS_SQL, ["raw_jobs", "processed_jobs"], "view"),
    Model("flat_jobs", marts.flat_jobs, ["jobs"]),
    Model(
        "skill_demand",
        marts.skill_demand,
        ["processed_jobs"],
        order=["job_count", "skill"],
    ),
    Model(
        "salary_bands",
        marts.salary_bands,
        ["jobs"],
        order=["avg_salary", *marts.BAND_KEYS],
    ),
    Model("sponsor_jobs", marts.sponsor_jobs, ["jobs"], order=["date_posted", "url"]),
    Model("job_volume", marts.job_volume, ["raw_jobs"], order=["date"]),
    Model("sponsor_evidence", marts.sponsor_evidence, ["jobs"]),
    Model(
        "remote_sponsor_evidence",
        marts.REMOTE_EVIDENCE_SQL,
        ["sponsor_evidence"],
        "view",
    ),
)

# Models rebuilt by every daily run, mapped to the control total used to verify them.
DAILY_MODELS = {
    "skill_demand": "sum(job_count)",
    "salary_bands": "sum(job_count)",
    "sponsor_jobs": "count(DISTINCT url)",
    "job_volume": "sum(jobs_posted)",
}


class Analytics:
    """The analytics layer of a warehouse. A model's own materialization overrides ``default``."""

    def __init__(
        self,
        warehouse: Warehouse,
        models: Sequence[Model] = MODELS,
        default: Materialization = "table",
    ) -> None:
        self._warehouse = warehouse
        self._models = {model.name: model for model in models}
        self._tables = {
            model.name for model in models if (model.materialized or default) == "table"
        }

    def read(self, name: str) -> DataFrame:
        """Read a base table or model. Views store no data and are computed from their current inputs."""
        if name not in self._models:
            return self._warehouse.base_table(name).read()
        return (
            self._warehouse.analytics(name).read()
            if name in self._tables
            else self._plan(name)
        )

    def is_current(self, name: str) -> bool:
        """Return whether a model was materialized from the current postings and extractions."""
        built_from = self._warehouse.analytics(name).notes.get("built_from")
        return built_from is not None and built_from == base_versions(self._warehouse)

    def serve(self, name: str) -> DataFrame:
        """Return a model in its serving order, sorting on read because files do not preserve row order."""
        df = self.read(name)
        sort_columns = self._models[name].order
        return (
            sort_globally(df, descending_order(*sort_columns)) if sort_columns else df
        )

    def build(self, *names: str) -> list[JobResult]:
        """Rebuild the materialized tables among the named models and their upstream dependencies.

        Independent tables are written concurrently. A failed write raises and leaves its table
        unchanged.
        """
        self._warehouse.create_analytics_area()
        upstream = {
            source for name in names for source in self._models[name].inputs
        } & self._models.keys()
        results = self.build(*sorted(upstream)) if upstream else []
        pending = self._tables.intersection(names) - {result.job for result in results}
        results += run_concurrently(
            self._warehouse.spark,
            [partial(self._store, name) for name in sorted(pending)],
        )
        return results

    def expose(self, *names: str) -> None:
        """Register base tables or models as Spark SQL temp views that reference the stored tables by name.

        The views reflect all later writes in this session. The exception is a view model defined by a function:
        SQL cannot reference the function, so the view stays pinned to the current snapshot of its inputs.
        """
        for name in names:
            self._warehouse.spark.sql(
                f"CREATE OR REPLACE TEMP VIEW `{name}` AS SELECT * FROM {self._in_sql(name)}"
            )

    def _in_sql(self, name: str) -> str:
        """Return the identifier or subquery that references a base table or model in a FROM clause."""
        if name not in self._models:
            return self._warehouse.base_table(name).sql_name()
        if name in self._tables:
            return self._warehouse.analytics(name).sql_name()
        model = self._models[name]
        if isinstance(model.plan, str):
            return f"({model.plan.format(**{source: self._in_sql(source) for source in model.inputs})})"
        self._plan(name).createOrReplaceTempView(f"{name}_plan")
        return f"{name}_plan"

    def _plan(self, name: str) -> DataFrame:
        model = self._models[name]
        inputs = {source: self.read(source) for source in model.inputs}
        if isinstance(model.plan, str):
            return self._warehouse.spark.sql(model.plan, **inputs)
        return model.plan(*inputs.values())

    def _store(self, name: str) -> JobResult:
        built_from = base_versions(self._warehouse)
        written = self._warehouse.analytics(name).replace(
            self._plan(name), built_from=built_from
        )
        return JobResult(name, written.rows, written.count, written.count).reported()


def base_versions(warehouse: Warehouse) -> list[int]:
    """Return the postings and extractions table versions, which materialized models record as ``built_from``."""
    return [warehouse.raw_jobs.version, warehouse.processed_jobs.version]


def build_daily_models(warehouse: Warehouse) -> list[JobResult]:
    """Rebuild the four daily analytics tables."""
    return Analytics(warehouse).build(*DAILY_MODELS)


def verify_daily_models(warehouse: Warehouse) -> DataFrame:
    """Return each daily model's ``row_count`` and control ``total``, computed from its stored table."""
    metrics_dfs = [
        warehouse.analytics(name)
        .read()
        .agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.expr(total)).alias("total"),
        )
        for name, total in DAILY_MODELS.items()
    ]
    return reduce(DataFrame.unionByName, metrics_dfs)


def dashboard_panels(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the dashboard DataFrames by panel name. List panels read the latest build of the daily models."""
    read = Analytics(warehouse).read
    return {
        "headline_kpis": dashboard.headline_kpis(
            read("raw_jobs"), read("processed_jobs")
        ),
        "top_skills": dashboard.top_skills(read("skill_demand")),
        "top_salary_bands": dashboard.top_salary_bands(read("salary_bands")),
        "salary_by_seniority": dashboard.salary_by_seniority(read("salary_bands")),
        "sponsor_listing": dashboard.sponsor_listing(read("sponsor_jobs")),
    }
