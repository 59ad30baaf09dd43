"""Tests for versioned outputs, keyed tables, raw file ingestion and report files."""

from datetime import date

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from curbcast.columns import (
    BASELINE_PREDICTION_COL,
    COUNT_COL,
    MODEL_PREDICTION_COL,
    TIME_COL,
    ZONE_COL,
)
from curbcast.sources.deliveries import MissingColumnError, read_deliveries
from curbcast.sources.keyed import KeyedTable
from curbcast.sources.tables import read_parquet, create_small_dataframe
from curbcast.sources.versions import NOTICE, VersionedFolder
from tests.builders import DST_SKIPPED_HOUR, timestamp_at, collect_sorted_rows, table

PICKUP = "tpep_pickup_datetime"


def make_id_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "id int, value string")


def test_interrupted_write_keeps_previous_version_current(
    spark, tmp_path, stop_before_commit
):
    folder = VersionedFolder(spark, str(tmp_path))
    folder.write(make_id_value_df(spark, (1, "first")))
    with stop_before_commit("v00000002"):
        folder.write(make_id_value_df(spark, (1, "partial")))
    assert collect_sorted_rows(read_parquet(spark, folder.path)) == [(1, "first")]
    folder.write(make_id_value_df(spark, (1, "third")), source="test")
    assert collect_sorted_rows(read_parquet(spark, folder.path)) == [(1, "third")]
    assert [version.number for version in folder.history()] == [3, 1]
    assert folder.require().notes["source"] == "test"


def test_uncommitted_output_is_not_readable(spark, tmp_path, stop_before_commit):
    with stop_before_commit("v00000001"):
        VersionedFolder(spark, str(tmp_path)).write(
            make_id_value_df(spark, (1, "partial"))
        )
    with pytest.raises(FileNotFoundError):
        read_parquet(spark, str(tmp_path))


def test_output_recreated_at_same_path_has_new_identity(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "output"))
    old_version = folder.write(make_id_value_df(spark, (1, "old")))
    old_identity = folder.identity()
    (tmp_path / "output").rename(tmp_path / "archived")
    assert folder.write(make_id_value_df(spark, (1, "new"))).path == old_version.path
    assert folder.identity() != old_identity


def test_write_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "valuable.txt").write_text("keep")
    for _ in range(2):
        VersionedFolder(spark, tmp_path.as_uri()).write(
            make_id_value_df(spark, (1, "a"))
        )
    assert (tmp_path / "valuable.txt").read_text() == "keep"


@pytest.mark.parametrize("compact_after", [2, 16])
def test_keyed_table_applies_upserts_and_deletes_in_order(
    spark, tmp_path, compact_after
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], compact_after)
    keyed_table.replace(make_id_value_df(spark, (1, "a"), (2, "b"), (3, "c"), (4, "d")))
    initial_df = keyed_table.read()
    for changes in (
        [(1, "x"), (2, "gone"), (5, "e")],
        [(1, None), (3, "gone")],
        [(2, "back")],
    ):
        keyed_table.upsert(
            make_id_value_df(spark, *changes),
            delete_if=col("value") == "gone",
            size=len(changes),
        )
        assert keyed_table.note("size") == len(changes)
    assert collect_sorted_rows(keyed_table.read()) == [
        (1, None),
        (2, "back"),
        (4, "d"),
        (5, "e"),
    ]
    assert len(keyed_table.live_versions()) <= compact_after
    assert initial_df.count() == 4


def test_lookup_and_compaction_touch_only_affected_day_partition(spark, tmp_path):
    def make_demand_df(hours, count):
        return table(
            spark, "zone_demand", [(timestamp_at(hour), 1, count) for hour in hours]
        )

    keyed_table = KeyedTable(
        spark, str(tmp_path), [TIME_COL, ZONE_COL], compact_after=2
    )
    keyed_table.replace(make_demand_df([0, 30, 31, 60], 1))
    keyed_table.upsert(make_demand_df([30, 60], 2))
    matched_df = keyed_table.lookup(make_demand_df([30], None))
    assert collect_sorted_rows(matched_df) == [(timestamp_at(30), 1, 2)]
    assert {path.split("/")[-2] for path in matched_df.inputFiles()} == {
        "stored_day=2025-01-02"
    }

    keyed_table.upsert(make_demand_df([31], 3))
    assert keyed_table.note("days") == ["2025-01-02"]
    assert keyed_table.note("changes") == {"2025-01-03": [2]}
    assert [row[-1] for row in collect_sorted_rows(keyed_table.read())] == [1, 2, 3, 2]


def test_external_reader_fails_on_root_but_reads_current_version(spark, tmp_path):
    for value in ("old", "new"):
        VersionedFolder(spark, str(tmp_path)).write(make_id_value_df(spark, (1, value)))
    with pytest.raises(pa.ArrowInvalid, match=NOTICE):
        pd.read_parquet(tmp_path)
    current_version_dir = max(tmp_path.glob("v*/_manifest.json")).parent
    assert pd.read_parquet(current_version_dir).values.tolist() == [[1, "new"]]


def test_nanosecond_timestamps_written_by_pandas_are_readable(spark, tmp_path):
    path = str(tmp_path / "demand.parquet")
    pandas_df = pd.DataFrame(
        {TIME_COL: [DST_SKIPPED_HOUR], "PULocationID": [7], COUNT_COL: [3]}
    )
    pandas_df.astype(
        {TIME_COL: "datetime64[ns]", "PULocationID": "int16", COUNT_COL: "int32"}
    ).to_parquet(path)
    assert collect_sorted_rows(read_parquet(spark, path)) == [(DST_SKIPPED_HOUR, 7, 3)]


def test_predictions_written_by_pandas_are_readable(spark, tmp_path):
    path = str(tmp_path / "predictions.parquet")
    row = {
        TIME_COL: timestamp_at(3),
        "PULocationID": 7,
        COUNT_COL: 3,
        BASELINE_PREDICTION_COL: 2.0,
        MODEL_PREDICTION_COL: 2.5,
    }
    dtypes = {
        TIME_COL: "datetime64[ns]",
        "PULocationID": "int16",
        COUNT_COL: "int32",
        MODEL_PREDICTION_COL: "float32",
    }
    pd.DataFrame([row]).astype(dtypes).to_parquet(path)
    assert collect_sorted_rows(read_parquet(spark, path)) == [tuple(row.values())]


def write_source_file(folder, filename, columns):
    folder.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), folder / filename)
    return str(folder)


def test_read_deliveries_normalizes_schemas(spark, tmp_path):
    extra_column_data = {
        "Airport_Fee": [1.5],
        ZONE_COL: pa.array([4], pa.int32()),
        PICKUP: [timestamp_at(0)],
        "extra_id": [1],
    }
    float_zone_data = {
        PICKUP: [timestamp_at(1)] * 3,
        "PULocationID": [5.0, 1e30, float("nan")],
    }
    null_zone_data = {PICKUP: [timestamp_at(2)], ZONE_COL: pa.array([None], pa.int64())}
    paths = {
        delivery_id: write_source_file(
            tmp_path / f"delivery {delivery_id}", "a.parquet", columns
        )
        for delivery_id, columns in enumerate(
            [extra_column_data, float_zone_data, null_zone_data]
        )
    }
    trips_df = read_deliveries(spark, paths)
    assert trips_df.drop("delivery").dtypes == table(spark, "trips", []).dtypes
    assert collect_sorted_rows(trips_df, "delivery", ZONE_COL, "airport_fee") == [
        (0, 4, 1.5),
        (1, None, None),
        (1, None, None),
        (1, 5, None),
        (2, None, None),
    ]


@pytest.mark.parametrize("beside_a_good_file", [False, True])
def test_file_missing_zone_column_is_rejected(spark, tmp_path, beside_a_good_file):
    if beside_a_good_file:
        write_source_file(
            tmp_path, "a.parquet", {PICKUP: [timestamp_at(0)], ZONE_COL: [1]}
        )
    with pytest.raises(MissingColumnError, match=ZONE_COL):
        read_deliveries(
            spark,
            {0: write_source_file(tmp_path, "b.parquet", {PICKUP: [timestamp_at(0)]})},
        )
