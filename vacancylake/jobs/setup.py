"""Initialize the warehouse and migrate tables from older releases to the current schema."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from vacancylake import schemas
from vacancylake.session import run_concurrently
from vacancylake.sources.table import enforce_schema
from vacancylake.sources.warehouse import BASE_TABLES, Warehouse, get_parquet_path

# Columns missing from older schemas, with the default value for existing rows.
MIGRATION_COLUMNS = {
    "raw_jobs": [("on_sponsor_register", BooleanType(), "false")],
    "processed_jobs": [
        ("sponsors_visa", BooleanType(), "false"),
        ("contract_type", StringType(), "NULL"),
    ],
}


def init_warehouse(warehouse: Warehouse, load_from: str | None = None) -> None:
    """Create missing tables, either empty or seeded from a Parquet directory. Existing tables are unchanged.

    Input that does not match the declared schema is rejected before anything is written.
    """
    spark = warehouse.spark
    missing_tables = [
        name for name in BASE_TABLES if not warehouse.base_table(name).exists()
    ]
    if load_from is None:
        tasks = [warehouse.base_table(name).create for name in missing_tables]
    else:
        tasks = []
        for name in missing_tables:
            source_df = spark.read.parquet(get_parquet_path(load_from, name))
            validated_df = enforce_schema(
                source_df, StructType.fromDDL(schemas.TABLE_SCHEMAS[name]), name
            )
            tasks.append(partial(warehouse.base_table(name).replace, validated_df))
    run_concurrently(spark, tasks)
    warehouse.create_analytics_area()


def add_missing_columns(warehouse: Warehouse, table_name: str) -> list[str]:
    """Add missing migration columns to a base table without rewriting it, and return their names."""
    table = warehouse.base_table(table_name)
    return [
        name
        for name, data_type, default in MIGRATION_COLUMNS[table_name]
        if table.add_column(name, data_type, default)
    ]


def profile_columns(warehouse: Warehouse) -> DataFrame:
    """Return one row per base table column with its position, table row count and null count."""
    profiles = []
    for table_name in BASE_TABLES:
        df = warehouse.base_table(table_name).read()
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(name).isNull()).alias("null_count"),
            )
            for position, name in enumerate(df.columns, start=1)
        ]
        profiles.append(
            df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
        )
    return reduce(DataFrame.unionByName, profiles)
