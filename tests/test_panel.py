"""Tests for trip validation, hourly aggregation and gap filling."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import IllegalArgumentException

from curbcast.operators.cleaning import valid_events, validation_outcome
from curbcast.operators.panel import demand_panel, distinct_keys, fill_gaps
from curbcast.settings import HOUR, EventSpec, Period
from tests.builders import (
    MISSING_ROW,
    DST_SKIPPED_HOUR,
    START,
    timestamp_at,
    demand,
    collect_sorted_rows,
    table,
    make_trip,
)

THREE_HOURS = EventSpec(period=Period(START, timestamp_at(3)))
LAST_MOMENT = timestamp_at(1) - timedelta(microseconds=1)
DIRTY_TRIPS = [
    (START, 1, "valid"),
    (LAST_MOMENT, 1, "valid"),
    (LAST_MOMENT, 1, "valid"),
    (timestamp_at(2.5), 263, "valid"),
    (timestamp_at(3), 7, "after_period"),
    (START - timedelta(seconds=1), 999, "before_period"),
    (None, None, "missing_time"),
    (timestamp_at(-1), None, "missing_zone"),
    (timestamp_at(1), 0, "bad_zone"),
    (timestamp_at(1), 264, "bad_zone"),
    (timestamp_at(1), 40_000, "bad_zone"),
]


@pytest.fixture
def dirty_trips(spark):
    return table(
        spark, "trips", [make_trip(time, zone) for time, zone, _ in DIRTY_TRIPS]
    )


def test_panel_has_every_hour_for_zones_with_valid_trips(dirty_trips):
    panel_df = demand_panel(dirty_trips, THREE_HOURS)
    assert [dtype for _, dtype in panel_df.dtypes] == [
        "timestamp_ntz",
        "smallint",
        "int",
    ]
    assert collect_sorted_rows(panel_df) == [
        (timestamp_at(0), 1, 3),
        (timestamp_at(0), 263, 0),
        (timestamp_at(1), 1, 0),
        (timestamp_at(1), 263, 0),
        (timestamp_at(2), 1, 0),
        (timestamp_at(2), 263, 1),
    ]


def test_validation_outcome_reports_first_failed_rule(dirty_trips):
    outcomes = [
        row[0] for row in dirty_trips.select(validation_outcome(THREE_HOURS)).collect()
    ]
    assert outcomes == [outcome for _, _, outcome in DIRTY_TRIPS]
    assert valid_events(dirty_trips, THREE_HOURS).count() == outcomes.count("valid")


@pytest.mark.parametrize("key_range", [None, (0, 50_000)])
def test_large_keys_are_not_downcast(dirty_trips, key_range):
    panel_df = demand_panel(
        dirty_trips, EventSpec(period=THREE_HOURS.period, key_range=key_range)
    )
    assert [row[0] for row in distinct_keys(panel_df).collect()] == [
        0,
        1,
        263,
        264,
        40_000,
    ]


def test_panel_preserves_hour_skipped_by_dst(spark):
    spec = EventSpec(
        period=Period(DST_SKIPPED_HOUR - HOUR, DST_SKIPPED_HOUR + 2 * HOUR)
    )
    panel_df = demand_panel(
        table(spark, "trips", [make_trip(DST_SKIPPED_HOUR + HOUR / 2, 1)]), spec
    )
    assert collect_sorted_rows(panel_df) == [
        (DST_SKIPPED_HOUR + n * HOUR, 1, int(n == 0)) for n in (-1, 0, 1)
    ]


def test_fill_gaps_preserves_nulls_flags_new_rows_and_is_idempotent(spark):
    period = Period(START, timestamp_at(5))
    demand_df = demand(
        spark,
        {
            1: [MISSING_ROW, None, MISSING_ROW, 4, MISSING_ROW, 9],
            2: [MISSING_ROW] * 5 + [1],
        },
    )
    filled_df = fill_gaps(demand_df, period, flag="new")
    assert [row[2:] for row in collect_sorted_rows(filled_df)] == [
        (0, True),
        (None, False),
        (0, True),
        (4, False),
        (0, True),
    ]
    assert collect_sorted_rows(
        fill_gaps(filled_df.drop("new"), period)
    ) == collect_sorted_rows(filled_df.drop("new"))


def test_zone_column_name_is_case_insensitive(spark, dirty_trips):
    column_mapping = {"pulocationid": "PULocationID"}
    panel_df = demand_panel(dirty_trips.withColumnsRenamed(column_mapping), THREE_HOURS)
    assert collect_sorted_rows(panel_df) == collect_sorted_rows(
        demand_panel(dirty_trips, THREE_HOURS)
    )
    demand_df = demand(spark, {7: [MISSING_ROW, 4]}).withColumnsRenamed(column_mapping)
    filled_df = fill_gaps(demand_df, THREE_HOURS.period)
    assert collect_sorted_rows(filled_df) == [
        (timestamp_at(0), 7, 0),
        (timestamp_at(1), 7, 4),
        (timestamp_at(2), 7, 0),
    ]


def test_fill_gaps_rejects_duplicate_keys(spark):
    duplicates_df = table(
        spark,
        "zone_demand",
        [(timestamp_at(1), 1, 5), (timestamp_at(2), 1, 5), (timestamp_at(2), 1, 6)],
    )
    with pytest.raises(IllegalArgumentException):
        fill_gaps(duplicates_df, THREE_HOURS.period).collect()


@pytest.mark.parametrize(
    "bounds",
    [
        (timestamp_at(2), timestamp_at(1)),
        (timestamp_at(0.5), timestamp_at(3)),
        (timestamp_at(0), timestamp_at(2.5)),
        (timestamp_at(0), timestamp_at(7), 7 * HOUR),
        (timestamp_at(0), timestamp_at(1), timedelta(0)),
        (datetime(2025, 1, 1, tzinfo=UTC), datetime(2025, 1, 2, tzinfo=UTC)),
    ],
)
def test_invalid_periods_are_rejected(bounds):
    with pytest.raises(ValueError):
        Period(*bounds)
