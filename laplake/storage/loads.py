"""An append-only Parquet table made up of numbered, atomically committed loads.

Each load is written to its own folder, ``load_id=<number>-<attempt>``, and becomes visible once an
empty marker file named after its load ID exists in ``_commits``. Readers ignore uncommitted folders
left by failed jobs. Only one writer at a time is supported.

A load can also cover a range of load numbers, superseding the loads in that range. Compaction uses
this to keep many small loads from slowing down reads. Obsolete data is archived under
``_replaced`` and never deleted.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laplake.storage import files

# Number of loads merged into one at each level of tiered compaction.
MERGE_FACTOR = 16
ROWS_PER_FILE = 5_000_000

# Precedes the start of the range in a load ID. It also makes that load sort after the regular
# load with the same end number.
_SINCE_SEPARATOR = "-since-"


def load_number(load: str) -> int:
    """Parse the number from a load ID. For a load that covers a range, return the last number."""
    return int(load.partition("-")[0])


def _first_load_number(load: str) -> int:
    return load_number(load.rpartition(_SINCE_SEPARATOR)[2])


def _sort_by_first_column(rows: DataFrame) -> DataFrame:
    return rows.orderBy(rows.columns[0])


class LoadTable:
    """An append-only table in ``folder``. Reads include ``load_id``, which sorts by load number.

    ``merge`` is applied during compaction to combine the rows of several loads into a single load.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge: Callable[[DataFrame], DataFrame] = _sort_by_first_column,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._merge = merge

    def loads(self, before: float = math.inf) -> list[str]:
        """List the load IDs active now, or just prior to load number ``before``, oldest first."""
        loads = []
        for load in reversed(files.list_names(self.spark, f"{self.folder}/_commits")):
            if load_number(load) < before:
                loads.append(load)
                before = _first_load_number(load)
        return loads[::-1]

    def next_number(self) -> int:
        """Return the number that follows the last committed load."""
        return max(map(load_number, self.loads()), default=0) + 1

    def stage(
        self,
        rows: DataFrame | None,
        number: int,
        partition_by: Sequence[str] = (),
        since: int | None = None,
    ) -> str:
        """Write a possibly empty load and return its ID. It is not visible until committed."""
        range_suffix = "" if since is None else f"{_SINCE_SEPARATOR}{since}"
        load = f"{number:012d}{range_suffix}-{uuid.uuid4().hex[:12]}"
        schema = self._schema(self.loads())
        if rows is not None:
            schema = _merge_schemas(schema, rows.schema)
            writer = rows.write.option("maxRecordsPerFile", ROWS_PER_FILE)
            writer.partitionBy(*partition_by).parquet(f"{self.folder}/load_id={load}")
        files.create_file(
            self.spark, f"{self.folder}/_schemas/{load}.json", schema.json()
        )
        return load

    def commit(self, load: str) -> None:
        """Make a staged load visible."""
        files.create_file(self.spark, f"{self.folder}/_commits/{load}")

    def add(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Write and commit a load, then read it back.

        Load numbers must not decrease. Retrying with the last number writes nothing.
        """
        load = max(self.loads(), default=None)
        number = self.next_number() if number is None else number
        if load is None or number > load_number(load):
            self._merge_before(number)
            load = self.stage(rows, number)
            self.commit(load)
        elif number < load_number(load):
            raise ValueError(f"{self.folder} is already past load {number}")
        return self.read([load]).drop("load_id")

    def read(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads (default: all active loads), skipping data missing from storage."""
        loads = self.loads() if loads is None else loads
        if not loads:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        return self.read_files(self.stored_folders(loads), loads)

    def stored_folders(self, loads: Sequence[str]) -> list[str]:
        """Return the existing data folders of the given loads, relative to the table root."""
        existing = set(files.list_names(self.spark, self.folder))
        return [name for load in loads if (name := f"load_id={load}") in existing]

    def read_files(
        self, rel_paths: Sequence[str], loads: Sequence[str] | None = None
    ) -> DataFrame:
        """Read files or folders under the table root, using the schema as of ``loads``."""
        schema = self._schema(loads or self.loads())
        columns = [f"`{name}`" for name in schema.names]
        reader = self.spark.read.schema(schema.add("load_id", "string"))
        if rel_paths:
            reader = reader.option("basePath", self.folder)
        paths = [f"{self.folder}/{path}" for path in rel_paths]
        return reader.parquet(*paths).select(*columns, "load_id")

    def read_before(self, number: int) -> DataFrame | None:
        """Return the snapshot preceding load ``number``, or None if there are no earlier loads."""
        loads = self.loads(before=number)
        return self.read(loads) if loads else None

    def set_aside(self, rel_paths: Iterable[str]) -> None:
        """Archive the given files or folders to ``_replaced``, skipping any that do not exist."""
        archive_folder = f"{self.folder}/_replaced/{uuid.uuid4().hex}"
        for path in rel_paths:
            if files.exists(self.spark, f"{self.folder}/{path}"):
                files.rename(
                    self.spark, f"{self.folder}/{path}", f"{archive_folder}/{path}"
                )

    def sweep(self) -> None:
        """Archive superseded and uncommitted loads to keep file listings short."""
        schema_files = files.list_names(self.spark, f"{self.folder}/_schemas")
        folders = files.find(self.spark, f"{self.folder}/load_id=*")
        staged = {name.removesuffix(".json") for name in schema_files}
        staged |= {folder.rpartition("load_id=")[2] for folder in folders}
        self.set_aside(
            path
            for load in sorted(staged - set(self.loads()))
            for path in (f"_commits/{load}", f"load_id={load}", f"_schemas/{load}.json")
        )

    def _merge_before(self, number: int) -> None:
        """Compact the largest tier ending just before ``number``. Rows are copied once per tier."""
        tier_size = 1
        while number and number % (tier_size * MERGE_FACTOR) == 0:
            tier_size *= MERGE_FACTOR
        loads = [
            load
            for load in self.loads(number)
            if load_number(load) >= number - tier_size
        ]
        if len(loads) > 1:
            # Loads superseded by the previous compaction were kept until now for in-flight readers.
            self.sweep()
            compacted_df = self._merge(self.read(loads)).drop("load_id")
            self.commit(
                self.stage(compacted_df, number - 1, since=_first_load_number(loads[0]))
            )

    def _schema(self, loads: Sequence[str]) -> StructType:
        """Return the table schema as of the latest of the given loads."""
        if not loads:
            return StructType()
        schema_json = files.read_text(
            self.spark, f"{self.folder}/_schemas/{max(loads)}.json"
        )
        return StructType.fromJson(json.loads(schema_json))


def _merge_schemas(table_schema: StructType, load: StructType) -> StructType:
    """Add a load's new columns to the table schema. They are read as null for older loads."""
    fields = {field.name.lower(): field for field in table_schema}
    for field in load:
        stored_type = fields.setdefault(
            field.name.lower(), field
        ).dataType.simpleString()
        new_type = field.dataType.simpleString()
        if stored_type != new_type:
            raise ValueError(
                f"column {field.name} is stored as {stored_type}, not as {new_type}"
            )
    return StructType(list(fields.values()))
