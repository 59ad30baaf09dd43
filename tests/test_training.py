"""Tests for the boosted-tree model and the jobs that train, store and promote it."""

from dataclasses import replace
from datetime import date

import pytest

from curbcast.columns import HISTORY_FEATURES
from curbcast.functions.clock import is_before
from curbcast.operators.features import model_features
from curbcast.queries import forecasts
from tests.builders import demand, make_dirty_counts, collect_sorted_rows


@pytest.fixture(scope="module")
def feature_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stored") / "features")
    model_features(demand(spark, make_dirty_counts(30))).write.parquet(path)
    return path


@pytest.fixture
def features(spark, feature_path):
    return spark.read.parquet(feature_path)


def test_no_valid_trips_yields_zero_counts_and_null_metrics(spark, empty_dir):
    assert collect_sorted_rows(forecasts.forecast_end_to_end(spark, empty_dir)) == [
        ("2025-01-25", 0, 0, *[None] * 6)
    ]
