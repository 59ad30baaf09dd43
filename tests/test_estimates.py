"""Tests of iterative and approximate results against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from curbcast.columns import (
    BASELINE_PREDICTION_COL,
    KEY_COLS,
    COUNT_COL,
    HISTORY_FEATURES,
    MODEL_PREDICTION_COL,
    TIME_COL,
    ZONE_COL,
)
from curbcast.models.clustering import cluster_daily_profiles
from curbcast.operators import neighbours
from curbcast.operators.calibration import bootstrap_gain_interval
from curbcast.operators.feature_analysis import autocorrelation
from curbcast.operators.features import history_features
from curbcast.operators.neighbours import nearest_zones
from curbcast.operators.profiles import daily_shapes
from curbcast.operators.series_quality import find_missing_counts
from curbcast.queries import accuracy, baselines, forecasts, trips_sql
from curbcast.sources.tables import read_table, create_small_dataframe, table_path
from tests.builders import (
    CUTOFF_HOUR,
    timestamp_at,
    demand,
    make_dirty_counts,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_same_rows, run_sql

CUTOFF = timestamp_at(CUTOFF_HOUR)


def read_pandas_table(data_dir, table_name):
    return pd.read_parquet(table_path(data_dir, table_name))


def assert_cells_match(df, column, expected):
    actual = df.toPandas().set_index(list(KEY_COLS))[column]
    assert len(actual) == len(expected) > 0
    assert actual.to_dict() == pytest.approx(expected, rel=1e-9, abs=1e-8, nan_ok=True)


def test_seasonal_smoothing_matches_reference_recurrence(spark, awkward_dir):
    expected = {}
    for zone, zone_pdf in (
        read_pandas_table(awkward_dir, "zone_demand")
        .dropna()
        .sort_values(TIME_COL)
        .groupby(ZONE_COL)
    ):
        zone_pdf["slot"] = zone_pdf[TIME_COL].dt.strftime("%a %H")
        train_pdf = zone_pdf[zone_pdf[TIME_COL] < CUTOFF]
        if len(train_pdf) < 168:
            continue
        level = train_pdf[COUNT_COL].mean()
        offsets = (train_pdf.groupby("slot")[COUNT_COL].mean() - level).to_dict()
        for time, _, count, slot in zone_pdf.itertuples(index=False):
            forecast = level + offsets.setdefault(slot, 0)
            level += 0.2 * (count - forecast)
            offsets[slot] += 0.1 * (count - forecast)
            if time >= CUTOFF:
                expected[time, zone] = max(forecast, 0)
    result_df = baselines.seasonal_smoothing_forecast(spark, awkward_dir)
    assert_cells_match(result_df, "smoothed_prediction", expected)


def test_linear_forecast_matches_ridge_regression(spark, awkward_dir):
    features_pdf = history_features(
        read_table(spark, awkward_dir, "zone_demand")
    ).toPandas()
    expected = {}
    for zone, zone_pdf in features_pdf.groupby(ZONE_COL):
        design = np.column_stack(
            [np.ones(len(zone_pdf)), zone_pdf[list(HISTORY_FEATURES)]]
        )
        is_train = (zone_pdf[TIME_COL] < CUTOFF).to_numpy()
        if is_train.sum() >= 48:
            normal_matrix = design[is_train].T @ design[is_train] + np.diag(
                [0, 1, 1, 1, 1, 1]
            )
            weights = np.linalg.solve(
                normal_matrix, design[is_train].T @ zone_pdf[COUNT_COL][is_train]
            )
            for time, prediction in zip(
                zone_pdf[TIME_COL][~is_train], design[~is_train] @ weights, strict=True
            ):
                expected[time, zone] = max(prediction, 0)
    assert_cells_match(
        forecasts.per_zone_linear_forecast(spark, awkward_dir),
        MODEL_PREDICTION_COL,
        expected,
    )


def test_missing_counts_are_independent_of_chunk_size(spark):
    demand_df = demand(spark, make_dirty_counts())
    assert_same_rows(
        find_missing_counts(demand_df, piece_hours=7), find_missing_counts(demand_df)
    )


def test_autocorrelation_is_independent_of_block_size(spark):
    demand_df = demand(spark, make_dirty_counts() | {999: [2**31 - 1] * 300})
    expected_df = autocorrelation(demand_df, max_lag=30)
    assert_same_rows(
        autocorrelation(demand_df, max_lag=30, block_hours=30), expected_df
    )
    assert set(
        collect_sorted_rows(expected_df.where(f"{ZONE_COL} = 999"), "correlation")
    ) == {(None,)}


def test_autocorrelation_is_invariant_to_constant_offset(spark):
    series = make_dirty_counts()[4]
    shifted_series = {
        offset: [count + offset for count in series]
        for offset in (0, 10**8, 2**31 - 1000)
    }
    result_pdf = autocorrelation(demand(spark, shifted_series), max_lag=30).toPandas()
    expected = [pd.Series(series).autocorr(lag) for lag in result_pdf.lag_hours]
    np.testing.assert_allclose(result_pdf.correlation, expected, atol=1e-12)


def make_shapes_df(spark, points):
    rows = [
        (zone, 100, point) for zone, point in enumerate(np.asarray(points).tolist())
    ]
    return create_small_dataframe(
        spark, rows, f"{ZONE_COL} bigint, total_trips bigint, shape array<double>"
    )


def test_daily_shape_is_normalised_mean_of_non_null_counts(spark):
    series = {1: [30, 10, *[None] * 22, 90, None], 2: [99], 3: [None]}
    ((zone, total_trips, shape),) = daily_shapes(demand(spark, series)).collect()
    assert (zone, total_trips, shape) == (
        1,
        130,
        pytest.approx([6 / 7, 1 / 7, *[0] * 22]),
    )


@pytest.mark.parametrize(("zones", "copies"), [(1, 0), (4, 2), (450, 150)])
def test_nearest_zones_match_brute_force_search(spark, zones, copies):
    rng = np.random.default_rng(4)
    points = (
        rng.random((6, 24))[rng.integers(0, 6, zones)] + rng.random((zones, 24)) / 3
    )
    points[:copies] = points[0]
    actual = collect_sorted_rows(
        nearest_zones(make_shapes_df(spark, points), tile_size=32, probes=None)
    )
    expected = []
    for zone, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        neighbour_ids = [
            neighbour
            for neighbour in np.argsort(distances, kind="stable")
            if neighbour != zone
        ][:5]
        expected += [
            (zone, rank, neighbour, distances[neighbour])
            for rank, neighbour in enumerate(neighbour_ids, 1)
        ]
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_slack_bounds_distance_approximation_error(spark):
    shapes_df = make_shapes_df(spark, np.random.default_rng(5).random((400, 3)))
    result_dfs = (
        nearest_zones(shapes_df, slack=slack, probes=None) for slack in (1, 3)
    )
    exact, approximate = (np.array(collect_sorted_rows(df))[:, -1] for df in result_dfs)
    assert (exact < approximate).any()
    assert ((exact <= approximate) & (approximate <= 3 * exact)).all()


def test_neighbour_search_comparisons_scale_subquadratically(
    spark, larger_dir, monkeypatch
):
    shapes = np.stack(
        daily_shapes(read_table(spark, larger_dir, "zone_demand")).toPandas()["shape"]
    )
    rng = np.random.default_rng(6)
    original_search = neighbours._search_cells
    comparisons = {}

    def spy_on_search(queries_df, members_df, **options):
        cell_counts = (
            df.groupBy("cell").count().collect() for df in (queries_df, members_df)
        )
        query_counts, cell_sizes = map(dict, cell_counts)
        comparisons[num_zones] += num_zones * len(cell_sizes) + sum(
            n * cell_sizes[cell] for cell, n in query_counts.items()
        )
        return original_search(queries_df, members_df, **options)

    monkeypatch.setattr(neighbours, "_search_cells", spy_on_search)
    for num_zones in (4000, 16_000):
        comparisons[num_zones] = 0
        points = rng.choice(shapes, num_zones) * rng.lognormal(0, 0.2, (num_zones, 24))
        result = (
            nearest_zones(make_shapes_df(spark, points))
            .orderBy(ZONE_COL, "neighbour_rank")
            .toArrow()
        )
        zone_ids, neighbour_ids, distances = (
            result[column].to_numpy().reshape(num_zones, 5) for column in (0, 2, 3)
        )
        np.testing.assert_allclose(
            distances, np.linalg.norm(points[zone_ids] - points[neighbour_ids], axis=2)
        )
        fifth_nearest_distances = [
            np.partition(np.linalg.norm(points - p, axis=1), 5)[5] for p in points[:300]
        ]
        assert (
            distances[:300].T <= np.add(fifth_nearest_distances, 1e-9)
        ).mean() >= 0.9
    assert comparisons[16_000] <= 8 * comparisons[4000]


def test_reconciled_forecasts_match_weighted_least_squares(spark, awkward_dir):
    result_pdf = baselines.reconcile_level_forecasts(spark, awkward_dir).toPandas()
    district_by_zone = {"1": "Nord", "2": "Nord"}
    demand_pdf = (
        run_sql(trips_sql.HOURLY_DEMAND, awkward_dir)
        .to_pandas()
        .astype({ZONE_COL: str})
    )
    counts_pdf = demand_pdf.pivot(index=TIME_COL, columns=ZONE_COL, values=COUNT_COL)
    assert len(result_pdf) == 168 * (counts_pdf.shape[1] + 3)
    assert (result_pdf.reconciled_prediction > 0).any()
    for hour, areas_pdf in result_pdf.groupby(TIME_COL):
        membership = [
            [
                name in (zone, district_by_zone.get(zone, "Unknown"), "All zones")
                for zone in counts_pdf
            ]
            for name in areas_pdf.area_name
        ]
        summing_matrix = np.array(membership, float)
        lagged_pdf = counts_pdf.loc[
            [hour - pd.Timedelta(hours=lag) for lag in (1, 24, 168)]
        ]
        base = np.median(lagged_pdf @ summing_matrix.T, axis=0)
        assert list(areas_pdf[COUNT_COL]) == list(summing_matrix @ counts_pdf.loc[hour])
        assert list(areas_pdf.base_prediction) == list(base)
        design = summing_matrix[:, ~summing_matrix[base == 0].any(axis=0)]
        sqrt_base = np.sqrt(base[base > 0])
        solution = np.linalg.lstsq(design[base > 0] / sqrt_base[:, None], sqrt_base)[0]
        np.testing.assert_allclose(
            areas_pdf.reconciled_prediction, design @ solution, atol=1e-9
        )


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_few_distinct_shapes_get_separate_clusters(spark, distinct):
    shape_ids = [0] * 60 + list(range(distinct))
    clusters_df = cluster_daily_profiles(make_shapes_df(spark, np.eye(24)[shape_ids]))
    assert [row[2:] for row in collect_sorted_rows(clusters_df)] == [
        (shape_id + 1, 0) for shape_id in shape_ids
    ]


def test_gain_interval_matches_reference_bootstrap_and_is_deterministic(
    spark, larger_dir
):
    predictions_pdf = read_pandas_table(larger_dir, "zone_forecasts").dropna()
    errors_pdf = (
        predictions_pdf[[BASELINE_PREDICTION_COL, MODEL_PREDICTION_COL]]
        .sub(predictions_pdf[COUNT_COL], axis=0)
        .abs()
        .groupby(predictions_pdf[ZONE_COL])
        .sum()
    )
    sample_indices = np.random.default_rng(6).integers(
        0, len(errors_pdf), (10_000, len(errors_pdf))
    )
    baseline_errors, model_errors = errors_pdf.to_numpy()[sample_indices].sum(axis=1).T
    gains = 100 - 100 * model_errors / baseline_errors
    result = accuracy.mae_gain_confidence(spark, larger_dir).first()
    assert result.zone_count == len(errors_pdf)
    assert result[1] == pytest.approx(
        100
        - 100
        * errors_pdf[MODEL_PREDICTION_COL].sum()
        / errors_pdf[BASELINE_PREDICTION_COL].sum()
    )
    assert 0.005 <= (gains < result.lower_bound).mean() <= 0.06
    assert 0.94 <= (gains < result.upper_bound).mean() <= 0.995
    repartitioned_result = bootstrap_gain_interval(
        read_table(spark, larger_dir, "zone_forecasts").repartition(7)
    ).first()
    assert repartitioned_result[2:] == result[2:]


def test_gain_interval_is_null_for_perfect_baseline(spark):
    predictions_df = table(spark, "zone_forecasts", [(timestamp_at(0), 1, 2, 2.0, 3.0)])
    assert collect_sorted_rows(bootstrap_gain_interval(predictions_df)) == [
        (1, None, None, None)
    ]
    assert collect_sorted_rows(bootstrap_gain_interval(predictions_df.limit(0))) == [
        (0, None, None, None)
    ]
