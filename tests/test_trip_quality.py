"""Tests for exact duplicate counts with bounded partition sizes, using synthetic trips."""

from pyspark.sql.functions import spark_partition_id

from curbcast.operators import trip_quality
from tests.builders import timestamp_at, collect_sorted_rows, table, make_trip
from tests.comparison import assert_same_rows


def test_count_duplicates_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(trip_quality, "_WHOLE_ROWS_PER_TASK", 200)
    distinct_trips = [
        make_trip(timestamp_at(1), 7, fare_amount=float(fare)) for fare in range(2000)
    ]
    trips_df = table(
        spark, "trips", distinct_trips + distinct_trips[:50] + distinct_trips[:1] * 1950
    )
    counts_df = trip_quality.count_duplicates(trips_df, "count")
    assert_same_rows(counts_df, trips_df.groupBy(trips_df.columns).count())
    partition_sizes = counts_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) <= 200


def test_nulls_nans_and_signed_zeros_count_as_duplicates_in_small_and_large_groups(
    spark,
):
    fares = [None, None, float("nan"), -float("nan"), 0.0, -0.0]
    small_group = [
        make_trip(timestamp_at(1), 7, fare_amount=fare) for fare in fares
    ] + [make_trip(timestamp_at(1), 7, extra=0.0)]
    large_group = [
        make_trip(timestamp_at(2), 8, fare_amount=fare) for fare in fares
    ] * 100
    impact_df = trip_quality.duplicate_impact(
        table(spark, "trips", small_group + large_group)
    )
    counts = collect_sorted_rows(
        impact_df, "pulocationid", "trip_rows", "distinct_trips", "inflated_hours"
    )
    assert counts == [(7, 7, 4, 1), (8, 600, 3, 1)]
