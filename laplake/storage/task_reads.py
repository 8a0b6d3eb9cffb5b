"""Read many small Parquet files whose paths are listed in a DataFrame.

Spark's reader first collects the file list on the driver, then adds milliseconds of overhead per
file. Here each task reads its own partition of the list with Arrow.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laplake.storage.visits import TaskFolder

ROW_IN_FILE = "_row_in_file"

_ROWS_PER_BATCH = 20_000
_TEXT_TYPES = (
    *(pa.string(), pa.large_string(), pa.string_view()),
    *(pa.binary(), pa.large_binary(), pa.binary_view()),
)


def _type_category(data_type: pa.DataType) -> tuple[bool, bool]:
    is_text = data_type in _TEXT_TYPES or pa.types.is_fixed_size_binary(data_type)
    return is_text, pa.types.is_temporal(data_type)


def _cast_to_field(values: pa.Array, field: pa.Field) -> pa.Array:
    """Cast to the field's type. Casts across type categories fail, except temporal to integer."""
    if values.type == field.type:
        return values
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if pa.types.is_temporal(values.type) and pa.types.is_integer(field.type):
        values = values.view(f"int{values.type.bit_width}")
    if not pa.types.is_null(values.type) and _type_category(
        values.type
    ) != _type_category(field.type):
        raise TypeError(f"{field.name} is stored as {values.type}, not as {field.type}")
    return values.cast(field.type)


def read_batches(
    folder: TaskFolder, path: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield a file's record batches. Columns match case-insensitively; missing ones are null."""
    with folder.open(path) as source:
        file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
        file_columns = {column.lower(): column for column in file.schema_arrow.names}
        resolved_names = [file_columns.get(column.lower()) for column in schema.names]
        read_columns = [column for column in resolved_names if column is not None]
        for batch in file.iter_batches(
            _ROWS_PER_BATCH, columns=read_columns, use_threads=False
        ):
            if not batch.schema.equals(schema):
                columns = [
                    _cast_to_field(
                        pa.nulls(len(batch)) if column is None else batch[column], field
                    )
                    for column, field in zip(resolved_names, schema, strict=True)
                ]
                batch = pa.record_batch(columns, schema=schema)
            yield batch


def read_listed_files(listing: DataFrame, root: str, schema: StructType) -> DataFrame:
    """Read the files whose paths, relative to ``root``, are in the first column of ``listing``.

    Each row has the columns of ``schema``, the remaining listing columns for its source file, and
    its ``ROW_IN_FILE`` index. The partitioning and order of the listing are preserved.
    """
    _, *metadata_fields = listing.schema
    output_schema = (
        StructType([*schema, *metadata_fields]).add(ROW_IN_FILE, "long").toNullable()
    )
    arrow_read_schema = to_arrow_schema(schema.toNullable())
    arrow_output_schema = to_arrow_schema(output_schema)

    def build_output_batch(
        listing_batch: pa.RecordBatch, chunks: list[tuple]
    ) -> pa.RecordBatch:
        file_indices, row_indices, batches = zip(*chunks, strict=True)
        file_index_per_row = pa.array(
            np.repeat(file_indices, [len(batch) for batch in batches])
        )
        metadata_columns = [
            column.take(file_index_per_row) for column in listing_batch.columns[1:]
        ]
        arrays = [
            *pa.concat_batches(batches).columns,
            *metadata_columns,
            np.concatenate(row_indices),
        ]
        return pa.record_batch(arrays, schema=arrow_output_schema)

    def read_partition(
        listing_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(root)
        for listing_batch in listing_batches:
            chunks, buffered_rows = [], 0
            for file_index, path in enumerate(listing_batch.column(0).to_pylist()):
                offset = 0
                for batch in read_batches(folder, path, arrow_read_schema):
                    chunks.append(
                        (file_index, np.arange(offset, offset + len(batch)), batch)
                    )
                    offset = offset + len(batch)
                    buffered_rows = buffered_rows + len(batch)
                    if buffered_rows >= _ROWS_PER_BATCH:
                        yield build_output_batch(listing_batch, chunks)
                        chunks, buffered_rows = [], 0
            if chunks:
                yield build_output_batch(listing_batch, chunks)

    return listing.mapInArrow(read_partition, output_schema)
