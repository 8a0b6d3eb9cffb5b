"""Run a single ingestion: write a plan's pending artifacts and record every outcome."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when, zeroifnull

from laplake.datasets.builders import NON_EMPTY_DATASETS, build_dataset
from laplake.keys import ALL_DATASETS, SCHEDULE, SESSION_DATASETS
from laplake.plans.artifacts import get_pending_artifacts, skip_stored
from laplake.sources.feeds import Feeds
from laplake.storage.lake import ARTIFACT, NO_DATA, WRITTEN, Lake
from laplake.storage.scratch import materialize


def run_plan(
    feeds: Feeds,
    lake: Lake,
    plan: DataFrame,
    datasets: Sequence[str],
    in_parallel: bool = True,
) -> DataFrame:
    """Execute a plan for the given datasets and return the manifest rows for this run.

    Each dataset is written once, regardless of how many sessions are pending, and is recorded in
    the manifest immediately afterwards. Schedules are written first. The session datasets are
    independent, so their jobs run concurrently by default. Exceptions propagate unchanged; loads
    already recorded are kept, and the next run processes the remainder.
    """
    for dataset in datasets:
        lake.tidy(dataset)
    run_id = lake.next_run()
    if run_id > 1:
        plan = skip_stored(plan, lake.losses(datasets, seasons_of=plan))
    plan = materialize(plan, "plan")
    pending_datasets = list_datasets(get_pending_artifacts(plan))
    loads = {}

    def write_dataset(dataset: str) -> None:
        dataset_plan = plan.where(col("dataset") == dataset)
        # Write a table's first load even if it is empty, to establish the schema.
        if dataset in pending_datasets or not lake.table(dataset).loads():
            load = lake.stage(
                dataset,
                build_dataset(feeds, dataset, get_pending_artifacts(dataset_plan)),
                run_id,
            )
            artifact_stats = dataset_plan.join(
                lake.contents(dataset, load), ARTIFACT, "left"
            )
        else:
            load = lake.stage(dataset, None, run_id)
            artifact_stats = dataset_plan.selectExpr(
                "*", "bigint(NULL) AS row_count", "cast(NULL AS array<string>) AS files"
            )
        lake.record(dataset, load, _resolve_pending_status(artifact_stats, dataset))
        loads[dataset] = [load]

    for_each_dataset(feeds.spark, datasets, write_dataset, in_parallel)
    return lake.outcomes(loads)


def list_datasets(artifacts: DataFrame) -> list[str]:
    """Return the distinct dataset names in ``artifacts``, in write order."""
    dataset_names = {
        row.dataset for row in artifacts.select("dataset").distinct().collect()
    }
    return [dataset for dataset in ALL_DATASETS if dataset in dataset_names]


def for_each_dataset(
    spark: SparkSession,
    datasets: Sequence[str],
    func: Callable,
    in_parallel: bool = True,
) -> list:
    """Call ``func`` on the schedule, then on the other datasets, and return the results."""
    sequential_datasets = [
        dataset for dataset in datasets if dataset == SCHEDULE or not in_parallel
    ]
    results = [func(dataset) for dataset in sequential_datasets]
    with ThreadPoolExecutor(len(SESSION_DATASETS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), dataset)
            for dataset in datasets
            if dataset not in sequential_datasets
        ]
    return results + [future.result() for future in futures]


def _resolve_pending_status(artifact_stats: DataFrame, dataset: str) -> DataFrame:
    """Set the status of pending artifacts from the row counts read back from storage."""
    empty_status = NO_DATA if dataset in NON_EMPTY_DATASETS else WRITTEN
    status = coalesce(
        "status", when(col("row_count") > 0, WRITTEN).otherwise(empty_status)
    )
    return artifact_stats.withColumns(
        {
            "status": status,
            "row_count": when(status == WRITTEN, zeroifnull("row_count")),
        }
    )
