from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from laplake.analysis.championship import get_official_results
from laplake.keys import CAR, LAP_KEY
from laplake.models import (
    degradation,
    forecast,
    network,
    ratings,
    similarity,
    styles,
    wet_laps,
)
from laplake.sources.feeds import Feeds
from laplake.statements import load_sql
from tests.brute_force import elo_history
from tests.support import (
    assert_same_rows,
    at,
    parametrize_queries,
    run_sql,
    run_named_query,
    values,
    write_feeds,
)


@parametrize_queries(
    ratings.driver_strength, network.teammate_network, degradation.tyre_degradation
)
def test_query_matches_reference_sql(query, setting, assert_matches_statement):
    assert_matches_statement(query, setting)


def _assert_elo_matches_reference(history_df, source):
    expected = elo_history(run_named_query(source, "race_finishers"))
    for row in history_df.collect():
        expected_ratings = expected.pop((row.session_ref, row.driver_id))
        assert (row.rating_before, row.rating_after) == pytest.approx(
            expected_ratings, 1e-12
        )
    assert not expected


def test_rating_history_matches_pairwise_elo(setting):
    _assert_elo_matches_reference(ratings.driver_rating_history(*setting), setting[1])


def test_ratings_match_reference_across_batches_and_large_fields(spark, odd_source):
    finishers_df = ratings.list_finishers(
        get_official_results(Feeds(spark, odd_source), "R")
    )
    assert finishers_df.agg(F.max("field")).first()[0] > 20
    _assert_elo_matches_reference(
        ratings.compute_elo_ratings(finishers_df, leg_results=4, large_field=20),
        odd_source,
    )


def test_similar_laps_match_exact_nearest_neighbours(setting):
    spark, source = setting
    laps_pdf = pd.DataFrame(run_named_query(source, "speed_profiles")).sort_values(
        LAP_KEY, ignore_index=True
    )
    profiles = np.stack(laps_pdf["profile"])
    car_ids = laps_pdf.groupby(CAR).ngroup().to_numpy()
    distances = np.array(
        [np.linalg.norm(profiles - profile, axis=1) for profile in profiles]
    )
    circuits = laps_pdf["circuit"].to_numpy()
    distances[(car_ids[:, None] == car_ids) | (circuits[:, None] != circuits)] = np.inf
    nearest_distances = np.sort(distances)[:, :3].ravel()

    matches_pdf = (
        similarity.similar_laps(spark, source)
        .toPandas()
        .sort_values([*LAP_KEY, "match_rank"])
    )
    assert np.allclose(
        matches_pdf["distance"], nearest_distances[np.isfinite(nearest_distances)]
    )
    query_indices, match_indices = (
        laps_pdf.set_index(LAP_KEY).index.get_indexer(
            matches_pdf.set_index([prefix + key for key in LAP_KEY]).index
        )
        for prefix in ("", "match_")
    )
    assert np.allclose(matches_pdf["distance"], distances[query_indices, match_indices])


def test_forecast_beats_previous_lap_baseline_on_held_out_weekends(
    spark, sample_source
):
    scored_df = forecast.lap_time_forecast(spark, sample_source)
    expected = run_sql(sample_source, load_sql("forecast_laps"))
    assert_same_rows(scored_df.drop("predicted_time"), expected)
    mae_exprs = [
        avg(F.abs(col(name) - col("lap_time"))) for name in scored_df.columns[-2:]
    ]
    baseline_mae, model_mae = scored_df.agg(*mae_exprs).first()
    assert model_mae <= 0.7 * baseline_mae


def test_forecast_features_do_not_leak_current_or_future_lap_outcomes(
    spark, sample_source
):
    feeds = Feeds(spark, sample_source)
    is_past = col("lap_number") < 4
    perturbed_columns = {
        "lap_time": col("lap_time") * when(is_past, 1).otherwise(2),
        "pit_in": when(is_past, col("pit_in")).otherwise(col("lap_end")),
    }
    original, perturbed = (
        values(
            forecast.forecast_examples(input_feeds)
            .where("lap_number <= 4")
            .drop("lap_time"),
            "*",
        )
        for input_feeds in (
            feeds,
            feeds.replace(laps=feeds.laps.withColumns(perturbed_columns)),
        )
    )
    assert original and original == perturbed


def test_wet_laps_are_recognised_on_held_out_weekends(spark, sample_source):
    scored_df = wet_laps.wet_lap_classifier(spark, sample_source)
    assert_same_rows(
        scored_df.drop("wet_score"), run_sql(sample_source, load_sql("wet_lap_labels"))
    )
    laps_pdf = scored_df.toPandas()
    wet_scores, dry_scores = (
        laps_pdf["wet_score"][laps_pdf["rainfall"].eq(label)].to_numpy()
        for label in (True, False)
    )
    assert (
        laps_pdf["wet_score"].between(0, 1).all()
        and (wet_scores[:, None] > dry_scores).mean() >= 0.95
    )


def test_edge_case_laps_get_predictions_in_valid_range(cluster_spark, odd_source):
    forecast_df = forecast.lap_time_forecast(cluster_spark, odd_source)
    assert_same_rows(
        forecast_df.drop("predicted_time"),
        run_sql(odd_source, load_sql("forecast_laps")),
    )
    assert forecast_df.toPandas()["predicted_time"].between(1, 1e9).all()
    wet_scores_df = wet_laps.wet_lap_classifier(cluster_spark, odd_source)
    assert_same_rows(
        wet_scores_df.drop("wet_score"), run_sql(odd_source, load_sql("wet_lap_labels"))
    )
    assert wet_scores_df.toPandas()["wet_score"].between(0, 1).all()


def test_models_learn_synthetic_effects_from_training_weekend_only(spark, tmp_path):
    # In weekend 1 (training), a pit stop adds 20% to the lap time and rain halves the throttle.
    # Weekend 2 (held out) has conflicting effects to expose data leakage.
    laps, car_data, weather = [], [], []
    for weekend, lap in product((1, 2), range(1, 41)):
        start, has_pit_stop, is_half_throttle = lap * 40, lap % 5 == 0, lap % 2 == 0
        session = {"session_ref": weekend}
        lap_time = 40_000_000 + lap % 3 * 1_000 + has_pit_stop * weekend**3 * 8_000_000
        bounds = {"lap_start": at(start), "lap_end": at(start + 40)}
        pit_out = at(start) if has_pit_stop else None
        laps.append(
            {
                **session,
                **bounds,
                "lap_number": lap,
                "lap_time": lap_time,
                "pit_out": pit_out,
            }
        )
        weather.append(
            {**session, "ts": at(start), "rainfall": is_half_throttle == (weekend == 1)}
        )
        sample = {**session, "speed": 200, "throttle": 50 if is_half_throttle else 100}
        car_data += [{**sample, "ts": at(start + second)} for second in range(10)]
    sessions = [{"session_ref": weekend, "round_number": weekend} for weekend in (1, 2)]
    source = write_feeds(
        tmp_path, sessions=sessions, laps=laps, car_data=car_data, weather=weather
    )

    predictions = values(
        forecast.lap_time_forecast(spark, source), "lap_number", "predicted_time"
    )
    expected_times = [48e6 if lap % 5 == 0 else 40e6 for lap in range(2, 41)]
    assert [lap_time for _, lap_time in predictions] == pytest.approx(
        expected_times, rel=0.01
    )
    scores = values(
        wet_laps.wet_lap_classifier(spark, source), "lap_number", "wet_score"
    )
    assert [score for _, score in scores] == pytest.approx([0, 1] * 20, abs=0.05)


def test_models_fall_back_on_empty_or_single_class_training_data(
    spark, odd_source, tmp_path
):
    feeds = Feeds(spark, odd_source)
    examples_df = forecast.forecast_examples(feeds)
    forecast.fit_forecast(examples_df.limit(0), f"{tmp_path}/times")
    predictions_df = forecast.predict_lap_times(examples_df, f"{tmp_path}/times")
    assert values(predictions_df, *LAP_KEY, "predicted_time") == values(
        examples_df, *LAP_KEY, "pace_time"
    )
    examples_df = wet_laps.wet_examples(feeds)
    wet_laps.fit_wet_model(examples_df.where("NOT rainfall"), f"{tmp_path}/wet")
    assert set(
        values(wet_laps.score_wetness(examples_df, f"{tmp_path}/wet"), "wet_score")
    ) == {(0.5,)}


def _compute_kmeans_cost(points, centroids):
    for _ in range(50):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_style_clusters_converge_with_low_kmeans_cost(setting):
    spark, source = setting
    clustered_df = styles.driving_style_clusters(spark, source)
    assert_same_rows(
        clustered_df.drop("cluster"), run_sql(source, load_sql("driving_features"))
    )
    cars_pdf = clustered_df.toPandas()
    points, labels = (
        cars_pdf[list(styles.FEATURES)].to_numpy(),
        cars_pdf["cluster"].to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
    rng = np.random.default_rng(0)
    best_cost = min(
        _compute_kmeans_cost(points, rng.choice(points, 4, replace=False))
        for _ in range(30)
    )
    assert squared_distances[np.arange(len(labels)), labels].sum() <= 1.15 * best_cost


@pytest.mark.parametrize("cars", [0, 1, 3])
def test_style_clustering_handles_fewer_cars_than_clusters(spark, cars):
    features_df = spark.range(cars).select(
        col("id").cast("double").alias(styles.FEATURES[0])
    )
    features_df = features_df.withColumns(dict.fromkeys(styles.FEATURES[1:], lit(0.1)))
    assert values(styles.cluster_styles(features_df), "cluster") == [
        (n,) for n in range(cars)
    ]
