"""Compact a table written by multiple runs into a single load."""

from pyspark.sql.functions import array, coalesce, col, concat

from laplake.datasets.stamping import SESSION_ORDER
from laplake.keys import SCHEDULE, SEASON_KEY
from laplake.operators.frames import with_constants
from laplake.storage.lake import ARTIFACT, Lake


def compact(lake: Lake, dataset: str) -> None:
    """Rewrite a dataset's current rows as one sorted load that supersedes the earlier loads.

    Row order is preserved within each artifact. Missing files remain listed in the artifact's
    record, so the next run still detects the data loss.
    """
    lake.tidy(dataset)
    if len(lake.table(dataset).loads()) > 1:
        position_columns = {
            "_file": col("_metadata.file_name"),
            "_row": col("_metadata.row_index"),
        }
        sort_keys = SEASON_KEY if dataset == SCHEDULE else SESSION_ORDER
        sorted_df = (
            lake.read(dataset)
            .withColumns(position_columns)
            .orderBy(*sort_keys, *position_columns)
            .drop(*position_columns)
        )
        load = lake.stage(dataset, sorted_df, lake.next_run(), is_whole=True)
        compacted_files = lake.contents(dataset, load).select(
            *ARTIFACT, col("files").alias("moved")
        )
        records = lake.losses([dataset]).join(compacted_files, ARTIFACT, "left")
        files = concat(coalesce("moved", array()), "lost")
        lake.record(
            dataset, load, with_constants(records, message="Compacted", files=files)
        )
