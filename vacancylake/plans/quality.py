"""Data quality checks. Parquet does not enforce constraints, so each check queries for violations."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.operators.staging import materialize_with_metrics
from vacancylake.schemas import CATEGORIES, UNKNOWN

log = logging.getLogger(__name__)

ColumnsByTable = Mapping[str, Sequence[str]]

# Each table's unique keys, and the non-null columns that the data marts depend on.
UNIQUE_COLUMNS: ColumnsByTable = {
    "raw_jobs": ("id", "url"),
    "processed_jobs": ("id", "raw_job_id"),
    "sponsor_register": ("id", "organisation"),
}
REQUIRED_COLUMNS: ColumnsByTable = {
    "raw_jobs": (
        "title",
        "company",
        "location",
        "url",
        "date_posted",
        "on_sponsor_register",
    ),
    "processed_jobs": ("raw_job_id", "skills", "seniority", "sponsors_visa"),
    "sponsor_register": ("organisation",),
}


@dataclass(frozen=True)
class CheckResult:
    """The violations found by a check, with a count for each checked column."""

    violations: DataFrame
    counts: Mapping[str, int]

    @property
    def passed(self) -> bool:
        return not any(self.counts.values())


def check_unique(
    tables: Mapping[str, DataFrame], columns: ColumnsByTable = UNIQUE_COLUMNS
) -> CheckResult:
    """Find duplicate non-null values in each checked column."""
    duplicate_dfs = [
        tables[table]
        .filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("repeated_value"),
            "row_count",
        )
        for table, column_names in columns.items()
        for column in column_names
    ]
    return _count_violations_per_column("unique", duplicate_dfs, columns)


def check_not_null(
    tables: Mapping[str, DataFrame], columns: ColumnsByTable = REQUIRED_COLUMNS
) -> CheckResult:
    """Find nulls in the checked columns, reporting one violation per row ``id`` and column."""
    violation_dfs = []
    for table, column_names in columns.items():
        null_cols = F.array_compact(
            F.array(*(F.when(F.col(name).isNull(), name) for name in column_names))
        )
        violation_dfs.append(
            tables[table]
            .filter(reduce(or_, (F.col(name).isNull() for name in column_names)))
            .select(
                F.lit(table).alias("table_name"),
                F.explode(null_cols).alias("column_name"),
                F.col("id").alias("row_id"),
            )
        )
    return _count_violations_per_column("not null", violation_dfs, columns)


def check_references(
    child: DataFrame, foreign_key: str, parent: DataFrame, primary_key: str
) -> CheckResult:
    """Check referential integrity by finding child rows whose non-null foreign key matches no parent."""
    parent_keys = parent.select(F.col(primary_key).alias(foreign_key))
    child_rows = child.filter(F.col(foreign_key).isNotNull())
    orphans = materialize_with_metrics(
        child_rows.join(parent_keys, foreign_key, "left_anti").select(*child.columns)
    )
    return _report_result(
        "has parent", CheckResult(orphans.rows, {foreign_key: orphans.count})
    )


def check_categories(
    extractions: DataFrame, categories: ColumnsByTable = CATEGORIES
) -> CheckResult:
    """Find values outside a category's allowed list, such as 'Senior' or 'on-site', which match no search facet."""
    unpivoted = extractions.unpivot(
        [], list(categories), "column_name", "unlisted_value"
    )
    column = F.col("column_name")
    value = F.col("unlisted_value")
    invalid = reduce(
        or_,
        (
            (column == name) & ~value.isin(*allowed, UNKNOWN)
            for name, allowed in categories.items()
        ),
    )
    violations = materialize_with_metrics(
        unpivoted.filter(invalid)
        .groupBy(column, value)
        .agg(F.count("*").alias("row_count")),
        **{name: F.count_if(column == name) for name in categories},
    )
    return _report_result(
        "listed value", CheckResult(violations.rows, violations.metrics)
    )


def check_all(tables: Mapping[str, DataFrame]) -> list[CheckResult]:
    """Run all checks on the base tables using the default columns."""
    return [
        check_unique(tables),
        check_not_null(tables),
        check_references(
            tables["processed_jobs"].select("id", "raw_job_id"),
            "raw_job_id",
            tables["raw_jobs"],
            "id",
        ),
        check_categories(tables["processed_jobs"]),
    ]


def _count_violations_per_column(
    check_name: str, dfs: Sequence[DataFrame], columns: ColumnsByTable
) -> CheckResult:
    counts = {
        f"{table}.{column}": F.count_if(
            (F.col("table_name") == table) & (F.col("column_name") == column)
        )
        for table, column_names in columns.items()
        for column in column_names
    }
    violations = materialize_with_metrics(reduce(DataFrame.unionByName, dfs), **counts)
    return _report_result(
        check_name,
        CheckResult(
            violations.rows, {name: violations.metrics[name] for name in counts}
        ),
    )


def _report_result(check_name: str, result: CheckResult) -> CheckResult:
    for column, count in result.counts.items():
        log.info(
            "%s, %s: %s", check_name, column, f"FAIL ({count:,})" if count else "pass"
        )
    return result
