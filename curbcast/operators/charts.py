"""Tables for the forecast dashboard's chart and its ranking of zones by error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, coalesce, col, desc, desc_nulls_last, lit

from curbcast.columns import (
    BASELINE_PREDICTION_COL,
    COUNT_COL,
    MODEL_PREDICTION_COL,
    TIME_COL,
    ZONE_COL,
)
from curbcast.functions.formatting import format_fixed_point, format_percentage
from curbcast.functions.metrics import mae
from curbcast.operators.areas import ALL_ZONES
from curbcast.operators.ranking import top_ranked

# Maps prediction table columns to chart series names.
SERIES_NAMES = {
    COUNT_COL: "actual_demand",
    MODEL_PREDICTION_COL: "predicted_demand",
    BASELINE_PREDICTION_COL: "baseline_demand",
}
WORST_ZONES_SHOWN = 15


def total_series(predictions: DataFrame) -> DataFrame:
    """Sum actual, predicted and baseline demand per hour across zones, treating nulls as zero."""
    sums = (coalesce(F.sum(c), lit(0)).alias(name) for c, name in SERIES_NAMES.items())
    return predictions.groupBy(TIME_COL).agg(*sums)


def unpivot_series(wide_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot to long format, with the name in `series` and the nullable value in `trip_count`."""
    return wide_df.unpivot(
        list(id_cols), list(SERIES_NAMES.values()), "series", COUNT_COL
    )


def forecast_series(predictions: DataFrame, zone: int | None = None) -> DataFrame:
    """Return chart rows for one zone, using predicate pushdown, or totals across all zones."""
    if zone is None:
        return unpivot_series(total_series(predictions), [TIME_COL])
    return zone_series(predictions.filter(col(ZONE_COL) == zone))


def zone_series(predictions: DataFrame) -> DataFrame:
    """Return chart rows for every zone in `predictions`."""
    return unpivot_series(
        predictions.withColumnsRenamed(SERIES_NAMES), [ZONE_COL, TIME_COL]
    )


def chart_table(predictions: DataFrame) -> DataFrame:
    """Return chart rows for every `selection`: each zone id as a string, and 'All zones'."""
    series_cols = [TIME_COL, "series", COUNT_COL]
    per_zone_df = zone_series(predictions).select(
        col(ZONE_COL).cast("string").alias("selection"), *series_cols
    )
    all_zones_df = forecast_series(predictions).select(
        lit(ALL_ZONES).alias("selection"), *series_cols
    )
    return per_zone_df.unionByName(all_zones_df)


def busiest_zone(predictions: DataFrame) -> int | None:
    """Return the zone with the most trips (lowest id on ties), or None if the input is empty."""
    totals_df = predictions.groupBy(ZONE_COL).agg(F.sum(COUNT_COL).alias("trips"))
    top_row = totals_df.orderBy(desc("trips"), ZONE_COL).first()
    return top_row[0] if top_row else None


def zone_errors(
    predictions: DataFrame, prediction_col: str = MODEL_PREDICTION_COL
) -> DataFrame:
    """Compute each zone's mean demand over all rows and its MAE over rows with a forecast."""
    return predictions.groupBy(ZONE_COL).agg(
        avg(COUNT_COL).alias("average_actual_demand"),
        mae(prediction_col).alias("mean_absolute_error"),
    )


def worst_zones(errors: DataFrame, limit: int = WORST_ZONES_SHOWN) -> DataFrame:
    """Rank the `limit` rows of `zone_errors` with the highest MAE, breaking ties by lowest id."""
    order = [desc_nulls_last("mean_absolute_error"), asc(ZONE_COL)]
    return top_ranked(errors, order, limit, "error_rank").select(
        ZONE_COL, "error_rank", "average_actual_demand", "mean_absolute_error"
    )


def format_metric(metric_col: str) -> Column:
    """Format WAPE as a percentage and any other metric with two decimals."""
    value = col(metric_col)
    return (
        format_percentage(value)
        if metric_col.endswith("wape")
        else format_fixed_point(value, 2)
    )


def format_panel(panel: DataFrame) -> DataFrame:
    """Format a panel's double-typed metric columns as display strings."""
    metric_cols = [name for name, dtype in panel.dtypes if dtype == "double"]
    return panel.withColumns({name: format_metric(name) for name in metric_cols})
