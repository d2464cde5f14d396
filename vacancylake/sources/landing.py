"""The landing zone, which stores raw responses from external services before they are loaded."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vacancylake import files, schemas
from vacancylake.session import create_literal_df, get_shuffle_partitions
from vacancylake.sources.table import enforce_schema
from vacancylake.sources.warehouse import get_parquet_path


class LandingZone:
    """Append-only Parquet datasets, each stored as ``NAME.parquet``, that any producer can write to.

    ``path_overrides`` maps datasets stored outside ``folder`` to their paths. ``batch_bytes`` sets the
    approximate micro-batch size for streams processing a large backlog.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_bytes: int | None = None,
        **path_overrides: str,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._batch_bytes = batch_bytes
        self._elsewhere = path_overrides

    def path(self, name: str) -> str:
        return self._elsewhere.get(name, get_parquet_path(self.folder, name))

    def create(self) -> None:
        files.make_folder(self.spark, self.folder)

    def schema(self, name: str) -> str:
        return schemas.TABLE_SCHEMAS[name]

    def read(self, name: str) -> DataFrame:
        """Read a dataset, returning an empty DataFrame if none of its data has landed yet."""
        if files.exists(self.spark, self.path(name)):
            return self.read_files(name, [self.path(name)])
        if not files.exists(self.spark, self.folder):
            raise FileNotFoundError(f"there is no landing folder at {self.folder}")
        return self.read_files(name, [])

    def files(self, name: str) -> list[str]:
        """List a dataset's file paths. Landed files are immutable."""
        return sorted(map(unquote, self.read(name).inputFiles()))

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self.schema(name))
        return self.spark.read.schema(self.schema(name)).parquet(*paths)

    def stream(
        self, name: str, max_partitions: int | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read a dataset as a file stream, using its declared schema unless a wider one is given.

        A stateful query keeps one state store per shuffle partition for its lifetime. Queries with little state
        can set ``max_partitions`` to run in a copy of this session with a capped shuffle partition count.
        """
        path, session = self.path(name), self.spark
        files.make_folder(session, path)
        if max_partitions and max_partitions < get_shuffle_partitions(session):
            session = session.newSession()
            for setting, value in (
                self.spark.conf.getAll.items() - session.conf.getAll.items()
            ):
                session.conf.set(setting, value)
            session.conf.set("spark.sql.shuffle.partitions", max_partitions)
        options = {"maxBytesPerTrigger": self._batch_bytes} if self._batch_bytes else {}
        return (
            session.readStream.schema(schema or self.schema(name))
            .options(**options)
            .parquet(path)
        )

    def add(self, name: str, rows: DataFrame) -> None:
        """Validate rows against the dataset's declared schema and append them."""
        validated_df = enforce_schema(rows, StructType.fromDDL(self.schema(name)), name)
        validated_df.write.mode("append").parquet(self.path(name))
