"""Tests for metrics, dashboard tables and report file parsing."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from curbcast.columns import ZONE_COL
from curbcast.functions.formatting import format_fixed_point
from curbcast.functions.numeric import clip_negative
from curbcast.operators import charts, run_reports
from curbcast.operators.ranking import with_running_totals
from curbcast.sources.tables import create_small_dataframe
from tests.builders import (
    START,
    timestamp_at,
    make_metrics_json,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def predictions(spark):
    rows = [
        (timestamp_at(0), 1, 10, 6, 9),
        (timestamp_at(1), 1, 0, 2, 1),
        (timestamp_at(0), 2, 4, 4, 6),
        (timestamp_at(1), 2, 6, 8, 6),
    ]
    return table(spark, "zone_forecasts", rows)


def parse_report_texts(spark, json_texts, **options):
    rows = [(run_id, START, text, None) for run_id, text in enumerate(json_texts)]
    return run_reports.parse_metrics(table(spark, "run_reports", rows), **options)


def test_clip_negative_preserves_nulls(spark):
    values_df = create_small_dataframe(
        spark, [(-0.5,), (0.0,), (2.5,), (None,)], "value double"
    )
    clipped_rows = values_df.select(clip_negative(col("value"))).collect()
    assert [row[0] for row in clipped_rows] == [0, 0, 2.5, None]


def test_chart_series_for_all_zones_and_single_zone(predictions):
    series_names = ["actual_demand", "baseline_demand", "predicted_demand"] * 2
    for zone, values in {None: [14, 10, 15, 6, 10, 7], 2: [4, 4, 6, 6, 8, 6]}.items():
        series = collect_sorted_rows(charts.forecast_series(predictions, zone))
        assert [row[-2:] for row in series] == list(
            zip(series_names, values, strict=True)
        )


def test_worst_zones_breaks_ties_by_lowest_zone_id(predictions):
    assert collect_sorted_rows(
        charts.worst_zones(charts.zone_errors(predictions), limit=1)
    ) == [(1, 1, 5, 1)]


def test_running_totals_continue_across_range_partitions(spark):
    zones_df = spark.range(3000).select(
        col("id").alias(ZONE_COL), (col("id") < 2000).alias("busy")
    )
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    try:
        totals_df = with_running_totals(
            zones_df, [desc(ZONE_COL)], {"rank": lit(1)}, within=["busy"]
        )
    finally:
        spark.conf.unset(conf_key)
    assert collect_sorted_rows(totals_df, ZONE_COL, "rank", "all_rank") == [
        (zone, 2000 - zone, 2000) if zone < 2000 else (zone, 3000 - zone, 1000)
        for zone in range(3000)
    ]


def test_format_fixed_point_matches_python_formatting(spark):
    random_values = (
        np.random.default_rng(0).integers(-99_999, 99_999, 3000) / 1000
    ).tolist()
    values = [0.125, 2.675, -0.004, 0.005, 0.995, 1234567.891, *random_values]
    values += [
        -0.0,
        2**49 + 0.125,
        99999999999999.99,
        2.0**62,
        -(2.0**63),
        1e23,
        1.7e308,
    ]
    values_df = create_small_dataframe(
        spark, [(value,) for value in values], "value double"
    )
    formatted_df = values_df.select(
        format_fixed_point(col("value"), 2), format_fixed_point(col("value"), 1, "%")
    )
    assert [tuple(row) for row in formatted_df.collect()] == [
        (f"{v:.2f}", f"{v:.1f}%") for v in values
    ]


def test_parse_metrics_requires_well_formed_json_with_finite_metrics(spark):
    # These JSON documents are intentionally malformed.
    valid_json = make_metrics_json()
    invalid_docs = [
        *(valid_json[:length] for length in range(0, len(valid_json), 7)),
        *(
            valid_json + suffix
            for suffix in (
                " x",
                "}",
                "]",
                f",{valid_json}",
                valid_json,
                ',{"_end":"x"}]',
            )
        ),
        *(
            make_metrics_json(model_mae=invalid_mae)
            for invalid_mae in ("3", "NaN", None, True, [3], math.inf, math.nan)
        ),
        None,
        "null",
        f"[{valid_json}]",
        valid_json.replace('"model"', '"Model"'),
        valid_json.replace('"', "'"),
        valid_json.replace("3.0", "1e999"),
        valid_json.replace("0.3", '0.3, "mae": "x"'),
        valid_json[:-1] + ', "model": 5}',
        valid_json[:-1] + ', "model": "{x"}',
        valid_json[:-1] + ', "model": "\\u007Bx"}',
        make_metrics_json(model='{"mae": 1, "rmse": 1, "wape": 1}'),
    ]
    valid_docs = [
        f" {valid_json}\r\n",
        make_metrics_json(model_mae=3, notes={"model": ["}", 1]}, testing_rows=[]),
        valid_json.replace('"mae": 3.0', '"mae": "x", "mae": 30e-1'),
        '{"model": 5,' + valid_json[1:],
        make_metrics_json(
            notes=['"{', math.nan], training_rows=math.inf, testing_rows=math.nan
        ),
        '{"model": {"mae": 9, "rmse": 9, "wape": 9},' + valid_json[1:],
    ]
    headline_df = run_reports.headline_figures(
        parse_report_texts(spark, invalid_docs + valid_docs)
    )
    assert [row[1:] for row in collect_sorted_rows(headline_df)] == [
        *[(False, None, None, None, None)] * len(invalid_docs),
        *[(True, "3.00 trips", "6.00 trips", "30.0%", "25.0%")] * len(valid_docs),
    ]


def test_mae_improvement_keeps_negative_sign_and_is_null_for_zero_baseline(spark):
    json_texts = [make_metrics_json(1, 1.0001), make_metrics_json(0)]
    headline_df = run_reports.headline_figures(parse_report_texts(spark, json_texts))
    assert collect_sorted_rows(headline_df, "run_id", "mae_improvement") == [
        (0, "-0.0%"),
        (1, None),
    ]


def test_negative_zero_keeps_its_sign(spark):
    headline_df = run_reports.headline_figures(
        parse_report_texts(spark, [make_metrics_json(model_mae=-0.0)])
    )
    assert collect_sorted_rows(headline_df, "model_mae") == [("-0.00 trips",)]


def test_run_metadata_with_wrong_json_type_is_null(spark):
    json_text = make_metrics_json(
        test_start_date=20250125, training_rows="10", testing_rows=5.0
    )
    assert collect_sorted_rows(
        run_reports.model_comparison(parse_report_texts(spark, [json_text]))
    ) == [
        (0, "Boosted trees", None, None, None, 3, 6, 0.3),
        (0, "Weekly baseline", None, None, None, 4, 8, 0.4),
    ]


def test_parse_metrics_supports_custom_model_key(spark):
    metrics_df = parse_report_texts(
        spark, [make_metrics_json().replace('"model"', '"trees"')], model_key="trees"
    )
    assert collect_sorted_rows(metrics_df, "model.mae") == [(3,)]


def test_importance_ranking_skips_malformed_lines(spark):
    # These lines are intentionally malformed.
    invalid_lines = [
        "",
        "a",
        ",1",
        "a,",
        "a,1,2",
        "a, 1",
        'a,"1"',
        "a,nan",
        "a,1e999",
        "a,1d",
        "a,.",
    ]
    valid_lines = [
        "é,3.",
        "Z,3",
        " a,+.5",
        "b,1e-05",
        "b,1e-05",
        "d,0",
        "c,-0.0",
        "e,-2",
    ]
    csv_text = "\r\n".join(["first,9", *invalid_lines, *valid_lines, "cut,1\r"])
    ranking_df = run_reports.importance_ranking(
        table(spark, "run_reports", [(1, START, None, csv_text)])
    )
    assert collect_sorted_rows(ranking_df, "importance_rank", "feature") == list(
        enumerate(["Z", "é", " a", "b", "b", "c", "d", "e"], start=1)
    )
