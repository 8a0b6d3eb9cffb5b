"""Batch and streaming readers for the raw timing feeds in a source folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laplake.functions.columns import named
from laplake.sources.schemas import FEEDS, required_columns, table_name
from laplake.storage import files


class MissingColumnError(ValueError):
    """Raised when a feed is missing a required column."""


class Feeds:
    """Reader for the feeds in ``folder``, each a file or folder named ``<table name>.parquet``.

    Feeds are loaded lazily through ``feeds.laps`` or ``feeds["laps"]``, with the declared columns
    first and any extra columns after them. A DataFrame passed as a keyword argument overrides the
    stored feed of that name. ``attributes`` lists the ``driver_info`` attributes to include as
    columns of the drivers table, in addition to the default five.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        attributes: Sequence[str] = (),
        **overrides: DataFrame,
    ):
        unknown = sorted(overrides.keys() - FEEDS.keys())
        if unknown:
            raise ValueError(f"unknown feeds: {', '.join(unknown)}")
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.attributes = tuple(attributes)
        self._given = overrides
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, feed: str) -> DataFrame:
        if feed in self._given:
            return self._given[feed]
        if feed not in self._opened:
            schema = self.schema(feed)
            df = self.spark.read.schema(schema).parquet(self._path(feed))
            # Restore the column order, since Spark moves partition columns to the end.
            self._opened[feed] = df.select(*map(named, schema.names))
        return self._opened[feed]

    def __getattr__(self, feed: str) -> DataFrame:
        if feed not in FEEDS:
            raise AttributeError(feed)
        return self[feed]

    def replace(self, **overrides: DataFrame) -> Feeds:
        """Return a refreshed reader with the given DataFrames overriding the named feeds."""
        return Feeds(
            self.spark, self.folder, self.attributes, **{**self._given, **overrides}
        )

    def reopen(self) -> Feeds:
        """Return a refreshed reader that includes files added since the feeds were loaded."""
        return self.replace()

    def schema(self, feed: str) -> StructType:
        """Return a stored feed's schema: the declared columns followed by any extra columns.

        Raises :class:`MissingColumnError` if a declared column is missing, because Spark would
        otherwise fill it with nulls.
        """
        declared = StructType.fromDDL(required_columns(feed))
        stored_fields = {
            field.name.lower(): field
            for field in self.spark.read.parquet(self._path(feed)).schema
        }
        missing = [name for name in declared.names if name not in stored_fields]
        if missing:
            raise MissingColumnError(f"{table_name(feed)} lacks {', '.join(missing)}")
        extra = [
            field for name, field in stored_fields.items() if name not in declared.names
        ]
        return StructType([*declared, *extra])

    def stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed as a streaming DataFrame using the file source."""
        schema = self.schema(feed)
        reader = self.spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if files.is_folder(self.spark, self._path(feed)):
            return reader.parquet(self._path(feed)).select(*map(named, schema.names))
        # The streaming file source only accepts a single file if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{table_name(feed)}.parquet}}")

    def _path(self, feed: str) -> str:
        return f"{self.folder}/{table_name(feed)}.parquet"
