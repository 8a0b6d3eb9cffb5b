"""A merge-on-read table with one current row per key. Upserts write only the changed rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from laplake.operators.frames import union_by_name, with_constants
from laplake.operators.latest import get_latest_records
from laplake.operators.sizing import prune_scan
from laplake.storage.loads import LoadTable


class KeyedTable:
    """A table in ``folder`` that stores each upsert as a load and reads the latest row per key."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.changes = LoadTable(
            spark, folder, lambda df: self._newest(df).orderBy(*keys)
        )
        self.keys = list(keys)

    def upsert(
        self, df: DataFrame, number: int | None = None, removed: DataFrame | None = None
    ) -> None:
        """Atomically upsert ``df`` and delete the keys in ``removed``. Keys must be unique.

        Retrying the last upsert with the same load ``number`` is a no-op.
        """
        changes = [with_constants(df, is_removed=False)]
        if removed is not None:
            changes.append(with_constants(removed.select(*self.keys), is_removed=True))
        self.changes.add(
            union_by_name(changes).sortWithinPartitions(*self.keys), number
        )

    def exists(self, before: float = math.inf) -> bool:
        """Check whether any upsert has been committed with a load number below ``before``."""
        return bool(self.changes.loads(before))

    def read(
        self, like: DataFrame | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding upsert number ``before``.

        ``like`` holds a subset of the key columns and is used to prune the scan. Pruning is best
        effort, so rows that do not match it may still be returned.
        """
        loads = self.changes.loads(before)
        df = self.changes.read(loads)
        if like is not None:
            df = prune_scan(df, like, *like.columns)
        if len(loads) > 1:
            df = self._newest(df)
        return df.where(~col("is_removed")).drop("is_removed", "load_id")

    def _newest(self, changes: DataFrame) -> DataFrame:
        columns = changes.drop("load_id").columns
        value_columns = [name for name in columns if name not in self.keys]
        return get_latest_records(
            changes, self.keys, value_columns, by="load_id"
        ).select(*columns)
