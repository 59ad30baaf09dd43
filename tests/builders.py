"""Builders for small test inputs. All data is synthetic, including the malformed reports."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from curbcast.settings import HOUR
from curbcast.sources.tables import SCHEMAS, create_small_dataframe

START = datetime(2025, 1, 1)
MONTH_HOURS = 744
CUTOFF_HOUR = 576
# Sentinel in a list of counts for an hour with no row, as opposed to a null count.
MISSING_ROW = "gap"
# The test session uses the New York time zone, where daylight saving time skips this hour.
DST_SKIPPED_HOUR = datetime(2025, 3, 9, 2)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after the start of January 2025."""
    return START + timedelta(hours=hours)


def table(spark: SparkSession, name: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_small_dataframe(spark, rows, SCHEMAS[name])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


def make_trip(time: datetime | None, zone: int | None, **extra_fields: object) -> dict:
    """Build a trip record. Unspecified columns are null."""
    return {"tpep_pickup_datetime": time, "pulocationid": zone, **extra_fields}


def make_demand_rows(
    counts_by_zone: Mapping[int, Sequence], first_hour: datetime = START
) -> list[tuple]:
    """Build demand rows from each zone's consecutive hourly counts."""
    return [
        (first_hour + hour * HOUR, zone, count)
        for zone, counts in counts_by_zone.items()
        for hour, count in enumerate(counts)
        if count != MISSING_ROW
    ]


def demand(spark: SparkSession, counts_by_zone: Mapping[int, Sequence]) -> DataFrame:
    """Create a demand DataFrame from each zone's counts, with rows in random order."""
    rows = make_demand_rows(counts_by_zone)
    permutation = np.random.default_rng(0).permutation(len(rows))
    return table(spark, "zone_demand", [rows[index] for index in permutation])


def make_seasonal_counts(num_zones: int, seed: int = 0) -> dict[int, list]:
    """Generate a month of noisy, drifting counts with varied zone scales and four daily patterns."""
    rng = np.random.default_rng(seed)
    hours = np.arange(MONTH_HOURS)
    counts_by_zone = {}
    for zone in range(1, num_zones + 1):
        seasonality = 1 + 0.8 * np.cos(2 * np.pi * (hours - 6 * zone) / 24)
        drift = np.convolve(
            rng.normal(0, 0.08, MONTH_HOURS), 0.95 ** np.arange(60), "same"
        )
        base_rate = 0.3 * 1.9 ** (zone % 10)
        counts_by_zone[zone] = rng.poisson(
            base_rate * seasonality * np.exp(drift)
        ).tolist()
    return counts_by_zone


def make_dirty_counts(num_zones: int = 8) -> dict[int, list]:
    """Extend `make_seasonal_counts` with outages and short, constant and all-null series."""
    counts_by_zone = make_seasonal_counts(num_zones)
    counts_by_zone[2][100:130] = [MISSING_ROW] * 30
    counts_by_zone[3][500:503] = [None, MISSING_ROW, None]
    counts_by_zone[5][600:620] = [0] * 20
    counts_by_zone[6][590:] = [MISSING_ROW] * 154
    return counts_by_zone | {
        -7: [MISSING_ROW] * 575 + counts_by_zone[4][:169],
        0: [MISSING_ROW] * 576 + counts_by_zone[4][:168],
        2**40: [MISSING_ROW] * 700 + [3],
        901: [0] * MONTH_HOURS,
        902: [None] * MONTH_HOURS,
        903: [7] * MONTH_HOURS,
    }


def make_metrics_json(
    baseline_mae: object = 4.0, model_mae: object = 3.0, **overrides: object
) -> str:
    """Build a metrics JSON document, with optional overrides for top-level fields."""
    document = {
        "test_start_date": "2025-01-25",
        "training_rows": 10,
        "testing_rows": 5,
        "baseline": {"mae": baseline_mae, "rmse": 8.0, "wape": 0.4},
        "model": {"mae": model_mae, "rmse": 6.0, "wape": 0.3},
    }
    return json.dumps(document | overrides, indent=2)


def _make_edge_case_trips() -> list[dict]:
    rng = np.random.default_rng(1)
    epsilon = timedelta(microseconds=1)
    boundary_times = [
        None,
        START - epsilon,
        START,
        timestamp_at(1) - epsilon,
        timestamp_at(576),
        timestamp_at(744) - epsilon,
        timestamp_at(744),
    ]
    zones = [None, -1, 0, 1, 263, 264, 65683, 2**40]
    trips = [
        make_trip(
            time,
            zone,
            vendorid=zone and zone % 2,
            tpep_dropoff_datetime=timestamp_at(5),
            dolocationid=99,
        )
        for time in [*boundary_times, DST_SKIPPED_HOUR]
        for zone in zones
    ]
    for hours in rng.uniform(0, MONTH_HOURS, 1500):
        pickup_zone, dropoff_zone = rng.choice([147, 147, 147, 2, 3, 4], 2).tolist()
        dropoff_fields = {
            "tpep_dropoff_datetime": timestamp_at(hours + 0.4),
            "dolocationid": dropoff_zone,
        }
        trips.append(
            make_trip(
                timestamp_at(hours),
                pickup_zone,
                vendorid=2,
                airport_fee=1.75,
                **dropoff_fields,
            )
        )
    trips += [
        make_trip(timestamp_at(9), 5, fare_amount=fare)
        for fare in (0.0, -0.0, np.nan, np.nan, None, None)
    ]
    trips += [
        make_trip(timestamp_at(30), 5, store_and_fwd_flag=flag)
        for flag in ("Y", "y", "Y ")
    ]
    return (
        trips
        + [make_trip(timestamp_at(-3), 8), make_trip(timestamp_at(700), 9)]
        + [make_trip(timestamp_at(400), 147)] * 800
    )


def _make_edge_case_forecasts() -> list[tuple]:
    rng = np.random.default_rng(2)
    rows = [
        (
            timestamp_at(hour),
            5_000_000_000 + zone,
            counts[hour],
            counts[hour - 168],
            counts[hour - 1] + 0.25,
        )
        for zone, counts in make_seasonal_counts(19).items()
        for hour in range(CUTOFF_HOUR, MONTH_HOURS)
        if rng.random() > 0.05
    ]
    for hour in range(CUTOFF_HOUR, MONTH_HOURS):
        rows += [
            (timestamp_at(hour), 1, 0, 0.0, 0.0),
            (timestamp_at(hour), 2, 0, 0.0, 0.5),
        ]
        rows.append((timestamp_at(hour), 3, 4, 3.0, None))
    rows += [(timestamp_at(hour), 4, 2, None, 1.0) for hour in range(664, 680)]
    rows += [(timestamp_at(hour), 5, 2, 1.0, 2.5) for hour in range(663, 680)]
    return [
        *rows,
        (DST_SKIPPED_HOUR, 6, 1, 2.0, 1.5),
        (timestamp_at(-1), 7, 1, None, None),
    ]


def _make_edge_case_revisions() -> list[tuple]:
    revisions = [
        (9, timestamp_at(300), timestamp_at(200), 1, 50),
        (3, timestamp_at(300), timestamp_at(200), 1, 60),
        (20, timestamp_at(201), timestamp_at(200), 1, 70),
        (4, timestamp_at(424), timestamp_at(400), 4, None),
        (5, timestamp_at(120), timestamp_at(110), 2, 1),
        (6, timestamp_at(700), timestamp_at(500), 3, None),
        (7, timestamp_at(700), timestamp_at(502), 3, 2),
        (8, timestamp_at(10), timestamp_at(5), 77, 1),
        (10, timestamp_at(600), timestamp_at(300), 903, 7),
        (11, timestamp_at(600), timestamp_at(570), 0, 2),
        (12, timestamp_at(-9), timestamp_at(900), 901, None),
    ]
    return (
        revisions
        + revisions[:3]
        + [(100 + n, timestamp_at(651), timestamp_at(650), 7, n) for n in range(200)]
    )


def _make_edge_case_reports() -> list[tuple]:
    valid_csv = "feature,importance\nhour,0.25\nlag_1_hour,0.75\n"
    reports = [
        (make_metrics_json(), valid_csv),
        (
            make_metrics_json(0, 0.125, notes="x" * 5000),
            valid_csv.replace("\n", "\r\n") + "hour,.75",
        ),
        (
            make_metrics_json(2.675, 2.6751, training_rows="10"),
            "feature,importance\na,n/a\n\nb,\nc,3.",
        ),
        (
            make_metrics_json(model_mae=float("nan")),
            "feature,importance\nhour,1e-05\nhour,1e-05\nB,nan",
        ),
        (make_metrics_json(model=None), ""),
        (make_metrics_json()[:-1], valid_csv[:24]),
        (None, None),
    ]
    return [
        (run_id, timestamp_at(50 * run_id), *report)
        for run_id, report in enumerate(reports)
    ]


def make_edge_case_tables() -> dict[str, list]:
    """Build all input tables with nulls, duplicates, ties, hot keys and boundary values."""
    trips = _make_edge_case_trips()
    feed = [
        (
            record_id,
            (time or START) + record_id % 7 * HOUR,
            1,
            time,
            zone if zone != 4 else 44,
        )
        for record_id, (time, zone, *_) in enumerate(
            row.values() for row in trips[:400]
        )
    ]
    events = [
        (index % 50, datetime(2024, 1, 1) + index * 5 % 730 * HOUR, user_id)
        for index, user_id in enumerate([0, -1, None, 2**40, 2**40] * 80)
    ]
    out_of_period_rows = make_demand_rows(
        {904: [1, 0, 0, 0, 0, 0, 0, MISSING_ROW, 2]}, DST_SKIPPED_HOUR - 3 * HOUR
    )
    out_of_period_rows += make_demand_rows(
        {905: [1, 5, MISSING_ROW, 2, 4]}, datetime(1969, 12, 31, 22)
    )
    return {
        "trips": trips,
        "trip_feed": feed + feed[::3] + feed[100:101] * 200,
        "taxi_zones": [
            (1, "Nord", "Ünter", "core"),
            (2, "Nord", None, "outer"),
            (3, None, "Dock", None),
            (4, "Unknown", "Dock", None),
            (8, "nord", "Only out of season", None),
            (264, "Nord", "Catch-all", None),
            (2**40, "Nord", "Far too large", None),
        ],
        "zone_demand": make_demand_rows(make_dirty_counts()) + out_of_period_rows,
        "demand_revisions": _make_edge_case_revisions(),
        "zone_forecasts": _make_edge_case_forecasts(),
        "run_reports": _make_edge_case_reports(),
        "events": [*events, (1, None, 5)],
    }


def write_tables(
    spark: SparkSession, data_dir: Path, tables: Mapping[str, list]
) -> str:
    """Write one Parquet file per table to `data_dir` and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(table(spark, name, rows).toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under `directory`, for detecting writes."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
