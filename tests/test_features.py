"""Tests for calendar, lag and rolling features."""

import pytest
from pyspark.sql.functions import lit, nullif

from curbcast.columns import (
    KEY_COLS,
    COUNT_COL,
    FEATURES,
    HISTORY_FEATURES,
    TIME_COL,
    ZONE_COL,
)
from curbcast.operators.features import (
    model_features,
    time_split,
    build_next_hour_features,
    with_history_features,
)
from tests.builders import (
    MISSING_ROW,
    timestamp_at,
    demand,
    collect_sorted_rows,
    make_seasonal_counts,
)
from tests.comparison import assert_same_rows

RAMP = list(range(200))


def test_feature_values_for_linear_series(spark):
    features_df = model_features(demand(spark, {100: RAMP}))
    assert features_df.columns == [*KEY_COLS, COUNT_COL, *FEATURES]
    rows = collect_sorted_rows(features_df)
    assert [row[:3] for row in rows] == [
        (timestamp_at(n), 100, n) for n in range(168, 200)
    ]
    assert [row[-5:] for row in rows] == [
        (n - 1, n - 24, n - 168, n - 12.5, n - 84.5) for n in range(168, 200)
    ]
    assert rows[0][3:11] == pytest.approx(
        (0, 2, 8, 0, 0, 1, 0.974928, -0.222521), abs=1e-6
    )
    assert rows[-1][3:11] == pytest.approx(
        (7, 3, 9, 0, 0.965926, -0.258819, 0.433884, -0.900969), abs=1e-6
    )


def test_features_require_more_than_168_rows_per_zone(spark):
    features_df = model_features(demand(spark, {1: RAMP[:168], 2: RAMP[:169], 3: [5]}))
    assert collect_sorted_rows(features_df, ZONE_COL, COUNT_COL, "lag_168_hours") == [
        (2, 168, 0)
    ]


def test_weekend_flag_covers_48_hours_per_week(spark):
    weekend_df = model_features(demand(spark, {1: range(336)})).filter("is_weekend = 1")
    assert collect_sorted_rows(weekend_df, "day_of_week") == [(5,)] * 24 + [(6,)] * 24


def test_lags_count_rows_not_hours(spark):
    features_df = model_features(
        demand(spark, {1: [*RAMP[:180], MISSING_ROW, *RAMP[181:]]})
    )
    assert collect_sorted_rows(
        features_df.filter("trip_count = 181"), "lag_1_hour", "lag_24_hours"
    ) == [(179, 156)]


def test_null_count_drops_its_row_and_next_168_rows(spark):
    features_df = model_features(
        demand(spark, {1: [*range(170), None, *range(171, 341)]})
    )
    assert collect_sorted_rows(features_df, COUNT_COL) == [
        (168,),
        (169,),
        (339,),
        (340,),
    ]


def test_null_in_extra_column_drops_only_its_row(spark):
    demand_df = demand(spark, {1: RAMP[:171]}).withColumn(
        "note", nullif(COUNT_COL, lit(169))
    )
    assert collect_sorted_rows(model_features(demand_df), "note") == [(168,), (170,)]


def test_rolling_mean_is_null_for_incomplete_window(spark):
    history_df = with_history_features(
        demand(spark, {1: [1, 3, 8, None, 2, 4, 0]}), lags=(), spans=(2,)
    )
    assert [row[-1] for row in collect_sorted_rows(history_df)] == [
        None,
        None,
        2,
        5.5,
        None,
        None,
        3,
    ]


def test_features_do_not_leak_current_or_future_counts(spark):
    counts = make_seasonal_counts(5)[5][:300]
    perturbed_counts = counts[:250] + [count + 1000 for count in counts[250:]]
    original_rows, perturbed_rows = (
        collect_sorted_rows(
            model_features(demand(spark, {1: series})), TIME_COL, *HISTORY_FEATURES
        )
        for series in (counts, perturbed_counts)
    )
    num_unaffected = 250 - 168 + 1
    assert original_rows[:num_unaffected] == perturbed_rows[:num_unaffected]
    assert original_rows[num_unaffected] != perturbed_rows[num_unaffected]


def test_next_hour_features_match_training_features(spark):
    series = {
        1: [None, *RAMP[:90], MISSING_ROW, *RAMP[:78]],
        2: RAMP[:167],
        3: [*RAMP, None],
        4: RAMP,
    }
    next_hour_df = build_next_hour_features(demand(spark, series))
    features_df = model_features(
        demand(spark, {zone: [*counts, 999] for zone, counts in series.items()})
    )
    assert collect_sorted_rows(next_hour_df, ZONE_COL) == [(1,), (4,)]
    assert_same_rows(
        next_hour_df,
        features_df.filter("trip_count = 999").select(next_hour_df.columns),
    )


def test_time_split_assigns_cutoff_row_to_test_set(spark):
    train_df, test_df = time_split(
        demand(spark, {1: RAMP[:26]}), timestamp_at(24).date()
    )
    assert train_df.count() == 24
    assert collect_sorted_rows(test_df, COUNT_COL) == [(24,), (25,)]
