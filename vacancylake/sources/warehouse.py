"""The warehouse layout: three base tables, job-specific tables and an analytics layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vacancylake import files, schemas
from vacancylake.session import make_temp_path
from vacancylake.sources.table import Table

BASE_TABLES = ("raw_jobs", "processed_jobs", "sponsor_register")


class Warehouse:
    """A collection of tables under one directory. All state is kept in storage, not in this object."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @classmethod
    def empty_trial(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's temporary directory."""
        return cls(spark, make_temp_path(spark, "warehouse"))

    @classmethod
    def trial(
        cls, spark: SparkSession, data_dir: str, tables: Sequence[str] = BASE_TABLES
    ) -> Warehouse:
        """Shallow-clone tables from ``data_dir`` into a temporary warehouse. The source is never modified."""
        warehouse = cls.empty_trial(spark)
        source_warehouse = cls(spark, data_dir)
        for name in tables:
            source_table = source_warehouse.base_table(name)
            source = (
                source_table
                if source_table.exists()
                else get_parquet_path(data_dir, name)
            )
            warehouse.base_table(name).start_from(source)
        return warehouse

    @property
    def raw_jobs(self) -> Table:
        return self.base_table("raw_jobs")

    @property
    def processed_jobs(self) -> Table:
        return self.base_table("processed_jobs")

    @property
    def sponsor_register(self) -> Table:
        return self.base_table("sponsor_register")

    def base_table(self, name: str) -> Table:
        return self.table(name, schemas.TABLE_SCHEMAS[name], key=["id"])

    def table(
        self, name: str, schema: str | None = None, key: Sequence[str] = ()
    ) -> Table:
        """Return a handle to a warehouse table. The table is created on first write."""
        return Table(self.spark, f"{self.folder}/{name}", schema, key)

    def progress(self, job_name: str) -> Table:
        """Return a metadata-only table whose ``notes`` track a job's progress."""
        return self.table(f"progress/{job_name}")

    def analytics(self, name: str) -> Table:
        """Return an analytics model's table, which takes its schema from the model's output."""
        return self.table(f"analytics/{name}")

    def create_analytics_area(self) -> None:
        files.make_folder(self.spark, f"{self.folder}/analytics")


def get_parquet_path(data_dir: str, name: str) -> str:
    """Return the path of a plain Parquet table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema from a warehouse or a plain Parquet directory."""
    if files.exists(spark, f"{data_dir}/{name}/_versions"):
        return Warehouse(spark, data_dir).table(name).read()
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        get_parquet_path(data_dir, name)
    )
