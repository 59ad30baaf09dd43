"""Test that CLI jobs can be chained through their input and output directories."""

import json

import pandas as pd
import pytest

from curbcast.cli import main
from curbcast.queries.catalogue import all_queries
from curbcast.sources.tables import read_parquet, table_path
from tests.builders import timestamp_at, make_metrics_json, collect_sorted_rows

TEN_DAY_ARGS = "--end 2025-01-11 --zones 2 147"
TINY_MODEL_ARGS = "--cutoff 2025-01-10 --trees 1 --max-depth 2"


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys):
    trips_path = table_path(awkward_dir, "trips")

    def run_command(command):
        main(command.format(trips=trips_path, data=awkward_dir, out=tmp_path).split())
        return json.loads(capsys.readouterr().out)

    return run_command


def test_pipeline_commands_run_end_to_end(spark, run, tmp_path):
    assert (
        run("prepare {trips} {out}/raw {out}/demand " + TEN_DAY_ARGS)["hourly_rows"]
        == 5 * 240
    )
    assert run("features {out}/demand {out}/features")["feature_rows"] == 5 * 72
    train_result = run("train {out}/features {out}/runs " + TINY_MODEL_ARGS)
    assert (train_result["training_rows"], train_result["testing_rows"]) == (
        5 * 48,
        5 * 24,
    )
    assert (
        run(f"run {{trips}} {{out}} {TEN_DAY_ARGS} {TINY_MODEL_ARGS}") == train_result
    )

    run("score {out}/runs {out}/demand {out}/next")
    assert (
        collect_sorted_rows(read_parquet(spark, str(tmp_path / "next")), "pickup_hour")
        == [(timestamp_at(240),)] * 5
    )
    panels_dir = run("dashboard {out}/runs {out}/panels")["path"]
    headline = spark.read.parquet(f"{panels_dir}/headline").first()
    assert headline.model_mae == f"{train_result['model']['mae']:.2f} trips"
    (version,) = run("retrain {out}/features {out}/registry " + TINY_MODEL_ARGS)[
        "versions"
    ]
    assert version["test_mae"] == pytest.approx(train_result["model"]["mae"])


def test_builds_dashboard_from_external_files(spark, run, tmp_path):
    row = {"pickup_hour": timestamp_at(3), "PULocationID": 7, "trip_count": 3}
    predictions_pdf = pd.DataFrame(
        [row | {"baseline_prediction": 2.0, "model_prediction": 2.875}]
    )
    dtypes = {
        "pickup_hour": "datetime64[ns]",
        "PULocationID": "int16",
        "model_prediction": "float32",
    }
    predictions_pdf.astype(dtypes).to_parquet(tmp_path / "p.parquet")
    (tmp_path / "m.json").write_text(make_metrics_json().replace('"model"', '"trees"'))
    (tmp_path / "i.csv").write_text("feature,importance\nhour,0.25\nlag_1_hour,0.75\n")
    run(
        "dashboard-files {out}/p.parquet {out}/m.json {out}/i.csv {out}/panels --model-key trees"
    )
    panels_dir = run("current {out}/panels")["path"]

    def read_panel(name, *columns):
        return collect_sorted_rows(spark.read.parquet(f"{panels_dir}/{name}"), *columns)

    assert read_panel("worst_zones_text") == [(7, 1, "3.00", "0.12")]
    assert read_panel("comparison_text", "mae", "wape") == [
        ("3.00", "30.0%"),
        ("4.00", "40.0%"),
    ]
    assert read_panel("importance", "importance_rank", "feature") == [
        (1, "lag_1_hour"),
        (2, "hour"),
    ]
    assert read_panel("chart")[0] == ("7", timestamp_at(3), "actual_demand", 3)


def test_backfill_reports_written_dates(run):
    command = "backfill {trips} {out} --end 2025-01-03"
    assert run(command)["written"] == ["2025-01-01", "2025-01-02"]
    assert run(command + " --rebuild 2025-01-02")["written"] == ["2025-01-02"]


def test_stream_processes_all_available_input(run):
    assert run("stream {trips} {out} --job demand " + TEN_DAY_ARGS)["rows"] == 5 * 240


def test_query_writes_result_to_reported_path(spark, run):
    assert (
        spark.read.parquet(
            run("query worst_forecast_zones {data} {out}")["path"]
        ).count()
        == 15
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())
