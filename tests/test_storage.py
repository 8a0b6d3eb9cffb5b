from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from laplake.storage import loads
from laplake.storage.keyed import KeyedTable
from laplake.storage.loads import LoadTable
from laplake.storage.scratch import materialize, scratch_folder, short_lived_scratch
from laplake.storage.visits import run_folder_action
from tests.support import values


def test_only_committed_loads_are_visible(spark, tmp_path):
    table = LoadTable(spark, tmp_path / "a table")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(spark.range(2))
    uncommitted_load_id = table.stage(spark.range(5, 9), 2)
    assert values(table.read(), "id") == [(0,), (1,)]
    table.sweep()
    assert values(spark.read.parquet(table.folder), "id") == [(0,), (1,)]
    assert (
        len(list(Path(table.folder).glob(f"_replaced/*/load_id={uncommitted_load_id}")))
        == 1
    )


def test_add_is_idempotent_per_load_number(spark, tmp_path):
    table = LoadTable(spark, tmp_path)
    table.add(spark.range(1), 7)
    assert values(table.add(spark.range(5), 7), "id") == [(0,)]
    assert table.read_before(7) is None and table.read_before(8).count() == 1
    with pytest.raises(ValueError, match="already past load 0"):
        table.add(spark.range(1), 0)


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = LoadTable(spark, tmp_path)
    table.add(spark.sql("SELECT 1 AS a"))
    table.add(spark.sql("SELECT 'x' AS b, 2 AS a"))
    assert values(table.read(), "a", "b") == [(1, None), (2, "x")]
    with pytest.raises(ValueError, match="stored as int"):
        table.add(spark.sql("SELECT 'x' AS a"))


def test_load_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "MERGE_FACTOR", 2)
    table = LoadTable(spark, tmp_path)
    for load_number in [*range(11), 10]:
        table.add(spark.range(load_number, load_number + 1), load_number)
    assert [loads.load_number(load) for load in table.loads()] == [7, 9, 10]
    assert values(table.read(), "id") == [(load_number,) for load_number in range(11)]
    assert table.read_before(10).count() == 10
    # Only the active loads and the two superseded by the last compaction are still listed.
    assert (
        len(list(tmp_path.glob("_commits/[!.]*")))
        == len(list(tmp_path.glob("load_id=*")))
        == 5
    )


def test_upserts_and_deletes_are_preserved_after_compaction(
    spark, tmp_path, monkeypatch
):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, "key int, value string")

    monkeypatch.setattr(loads, "MERGE_FACTOR", 2)
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(make_df((1, "a"), (2, "b"), (3, "c")), 3)
    table.upsert(make_df((1, "x")), removed=make_df((2, None)))
    table.upsert(make_df((1, None)))
    table.upsert(make_df((3, "d")))
    assert len(table.changes.loads()) == 3
    assert values(table.read(), "*") == [(1, None), (3, "d")]
    assert values(table.read(before=6), "*") == [(1, None), (3, "c")]


def test_scratch_folders_are_unique_and_in_shared_storage(spark):
    shared_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path).parent
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(shared_dir) in file for file in files)
    assert scratch_folder(spark, "numbers") != scratch_folder(spark, "numbers")


def test_short_lived_scratch_deletes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3), "numbers")
    with short_lived_scratch(spark):
        temp_file, *_ = materialize(spark.range(3), "numbers").inputFiles()
    assert not Path(urlparse(temp_file).path).parents[1].exists()
    assert existing_df.count() == materialize(spark.range(3), "numbers").count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "numbers")


@pytest.mark.parametrize("count", [0, 25_000])
def test_driver_side_folder_action_writes_results_incrementally(spark, tmp_path, count):
    with short_lived_scratch(spark):
        scratch_root = Path(urlparse(scratch_folder(spark, "any")).path).parent

        def check_results_written(folder, row_id):
            yield row_id, row_id == count - 1 and any(scratch_root.glob("*/*.parquet"))

        schema = "id bigint, found_stored boolean"
        result_df = run_folder_action(
            spark.range(count),
            str(tmp_path),
            check_results_written,
            schema,
            in_tasks=False,
        )
        assert values(result_df, *result_df.columns) == [
            (n, n == count - 1) for n in range(count)
        ]
