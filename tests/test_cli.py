import re
from pathlib import Path

import pandas as pd
import pytest
from laplake.cli import main
from laplake.storage.lake import Lake
from tests.support import values, write_feeds


@pytest.fixture
def source(spark, tmp_path):
    return write_feeds(
        tmp_path / "feeds",
        requests=[{"kind": "download"}],
        schedule=[{"event_name": "Harbour Prix"}],
        sessions=[{}],
        entrants=[{}],
        driver_info=[{"attr_name": "helmet", "attr_value": "teal"}],
        laps=[
            {"driver_code": "ABA", "lap_time": 90},
            {"driver_number": "2", "lap_time": 93},
        ],
    )


def test_ingest_attempts_full_season_and_prints_written_artifacts(
    spark, source, tmp_path, capsys
):
    main(["ingest", source, f"{tmp_path}/lake", "--series", "1", "--years", "2023"])
    assert "202301R_laps.parquet" in capsys.readouterr().out
    assert Lake(spark, f"{tmp_path}/lake").manifest().count() == 30 * 8 * 8 + 1
    main(["ingest", source, f"{tmp_path}/lake", "--schedule-only", "--force"])
    main(["compact", f"{tmp_path}/lake", "--datasets", "schedule"])
    assert len(list(tmp_path.glob("lake/schedule/load_id=*"))) == 1


def test_reports_are_not_truncated_on_stdout_or_disk(spark, tmp_path, capsys):
    races = [{"session_ref": n, "round_number": n} for n in range(1, 30)]
    source = write_feeds(tmp_path, sessions=races)
    season_args = [source, f"{tmp_path}/lake", "--series", "1", "--years", "2023"]
    main(["ingest", *season_args, "--dry-run"])
    assert capsys.readouterr().out.count(".parquet") == 29 * 8
    main(["ingest", *season_args, "--output", f"{tmp_path}/report"])
    report = pd.read_parquet(tmp_path / "report")
    assert len(report) == 29 * 5 and report["artifact"].is_monotonic_increasing


def test_dry_run_writes_nothing(source, tmp_path, capsys):
    main(["ingest", source, f"{tmp_path}/lake", "--dry-run"])
    assert "202301R_telemetry.parquet" in capsys.readouterr().out
    assert not (tmp_path / "lake").exists()


def test_compare_writes_result_to_output_path(spark, source, tmp_path):
    compare_args = ["1", "2023", "harbour prix", "R", "ABA", "2"]
    main(["compare", source, *compare_args, "--output", f"{tmp_path}/out"])
    assert values(spark.read.parquet(f"{tmp_path}/out"), "difference") == [(-3,)]


def test_compare_suggests_closest_event_name(source):
    with pytest.raises(SystemExit, match="did you mean 'Harbour Prix'"):
        main(["compare", source, "1", "2023", "Harbor Prix", "R", "ABA", "2"])


def test_query_export_and_follow(source, tmp_path, capsys):
    main(["query", "fastest_laps", source])
    assert "gap_to_best" in capsys.readouterr().out
    main(["export", source, f"{tmp_path}/flat", "--datasets", "laps"])
    assert (tmp_path / "flat" / "1" / "202301R_laps.parquet").exists()
    options = [
        "--partitioned",
        "--requested",
        "--datasets",
        "drivers",
        "--attributes",
        "helmet",
    ]
    main(["export", source, f"{tmp_path}/tables", *options])
    assert pd.read_parquet(tmp_path / "tables" / "drivers")["helmet"].tolist() == [
        "teal"
    ]
    main(["follow", "leaderboard", source, f"{tmp_path}/live"])
    assert (tmp_path / "live" / "board").exists()


def test_flat_backfill_can_be_imported(spark, source, tmp_path, capsys):
    main(["ingest", source, f"{tmp_path}/flat", "--flat"])
    assert "202301R_weather.parquet" in capsys.readouterr().out
    main(["export", source, f"{tmp_path}/flat", "--records"])
    (attributes,) = pd.read_parquet(tmp_path / "flat/1/202301R_driver_records.parquet")[
        "attributes"
    ]
    assert list(attributes) == [{"attr_name": "helmet", "attr_value": "teal"}]
    main(["import", f"{tmp_path}/flat/1", f"{tmp_path}/lake", "--series", "7"])
    assert "7\t202301R_laps.parquet\timported\t2" in capsys.readouterr().out
    laps_df = Lake(spark, f"{tmp_path}/lake").read("laps")
    assert values(laps_df, "series_id", "lap_time") == [(7, 90), (7, 93)]


def test_years_option_requires_series(capsys):
    with pytest.raises(SystemExit):
        main(["ingest", "feeds", "lake", "--years", "2023"])
    assert "--series and --years" in capsys.readouterr().err
