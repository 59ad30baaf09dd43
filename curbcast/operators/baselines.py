"""Naive baseline forecasts that need no training, with scoring and per-zone selection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bool_or,
    col,
    count,
    count_if,
    get,
    lit,
    struct,
    when,
)

from curbcast.columns import (
    BASELINE_PREDICTION_COL,
    COUNT_COL,
    HISTORY_FEATURES,
    TIME_COL,
    WEEKLY_LAG_COL,
    ZONE_COL,
)
from curbcast.functions.clock import is_before, to_date
from curbcast.functions.metrics import TIE_TOLERANCE, absolute_error, scores
from curbcast.functions.numeric import ratio_or_zero
from curbcast.operators.areas import with_district
from curbcast.operators.features import (
    history_features,
    lag_value,
    trailing_sum,
    time_split,
    with_trailing_aggregates,
)
from curbcast.operators.reshaping import aggregate_each
from curbcast.settings import HOURS_PER_WEEK, TEST_START


def weekly_baseline(panel: DataFrame, cutoff: date = TEST_START) -> DataFrame:
    """Forecast each test row with the count 168 rows earlier (seasonal naive)."""
    _, test_df = time_split(history_features(panel), cutoff)
    forecast_df = test_df.select(
        TIME_COL,
        ZONE_COL,
        COUNT_COL,
        col(WEEKLY_LAG_COL).alias(BASELINE_PREDICTION_COL),
    )
    return forecast_df.withColumn(
        "absolute_error", absolute_error(BASELINE_PREDICTION_COL)
    )


def daily_naive_scores(features: DataFrame) -> DataFrame:
    """Score each lag and rolling mean as a standalone forecast, per day across all zones."""
    grouped_by_day = features.groupBy(to_date(TIME_COL).alias("pickup_date"))
    row_count = count("*").alias("scored_rows")
    metrics = {name: [row_count, *scores(name)] for name in HISTORY_FEATURES}
    return aggregate_each(grouped_by_day, "predictor", metrics)


def best_naive_forecast(features: DataFrame, cutoff: date = TEST_START) -> DataFrame:
    """Select each zone's lowest-MAE lag or rolling mean before `cutoff` and score it on the rest.

    Ties are broken by column order in the feature table.
    """
    is_train = is_before(TIME_COL, cutoff)
    candidates = (
        struct(
            lit(name).alias("predictor"),
            avg(when(is_train, absolute_error(name))).alias("train_mae"),
            count_if(~is_train).alias("testing_rows"),
            avg(when(~is_train, absolute_error(name))).alias("test_mae"),
        )
        for name in HISTORY_FEATURES
    )
    min_train_mae = array_min("candidates.train_mae")
    best_candidates = F.filter(
        "candidates", lambda x: x["train_mae"] <= min_train_mae + TIE_TOLERANCE
    )
    return (
        features.groupBy(ZONE_COL)
        .agg(
            bool_or(is_train).alias("has_training_rows"),
            array(*candidates).alias("candidates"),
            avg(when(~is_train, absolute_error(WEEKLY_LAG_COL))).alias(
                "weekly_test_mae"
            ),
        )
        .filter("has_training_rows")
        .withColumn("best", get(best_candidates, 0))
        .select(ZONE_COL, "best.*", "weekly_test_mae")
    )


def top_down_forecast(
    panel: DataFrame, zones: DataFrame, cutoff: date = TEST_START
) -> DataFrame:
    """Allocate each district's week-ago demand to its zones by their share of the trailing week.

    The weekly lag is mostly noise for a sparse zone but stable for its district. `panel` must be
    gap-free. District sums are aggregated and joined back to avoid skew from large districts.
    """
    history_exprs = {
        BASELINE_PREDICTION_COL: lag_value(HOURS_PER_WEEK),
        "recent": trailing_sum(HOURS_PER_WEEK),
    }
    _, test_df = time_split(with_trailing_aggregates(panel, history_exprs), cutoff)
    enriched_df = with_district(test_df, zones)
    district_ratios = enriched_df.groupBy("district", TIME_COL).agg(
        ratio_or_zero(F.sum(BASELINE_PREDICTION_COL), F.sum("recent")).alias(
            "per_recent_trip"
        )
    )
    prediction = col("recent") * col("per_recent_trip")
    return enriched_df.join(district_ratios, ["district", TIME_COL]).select(
        TIME_COL,
        ZONE_COL,
        "district",
        COUNT_COL,
        BASELINE_PREDICTION_COL,
        prediction.alias("top_down_prediction"),
    )
