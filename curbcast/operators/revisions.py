"""Corrections to stored demand. A revision holds a key's replacement count, which may be null.

Revisions are always deduplicated by aggregation rather than window ranking, so partial aggregation
reduces frequently revised keys within each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from curbcast.columns import KEY_COLS, COUNT_COL, TIME_COL, ZONE_COL
from curbcast.operators.features import (
    LAGS,
    count_hours_ago,
    lag_name,
    with_hour_number,
)
from curbcast.settings import HOUR

CHANGE_TYPE = "change_type"


def revision_struct() -> Column:
    """Return a revision as a struct that sorts by precedence: `revised_at`, then `revision_id`."""
    return struct("revised_at", "revision_id", COUNT_COL)


def get_latest_revisions(revisions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest revision per key, plus any `extra_aggs` over that key's revisions."""
    latest = revisions.groupBy(*KEY_COLS).agg(
        F.max(revision_struct()).alias("_newest"), *extra_aggs
    )
    return latest.select("*", "_newest.*").drop("_newest")


def apply_revisions(demand: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revision for each key into `demand`."""
    latest = get_latest_revisions(revisions).select(*KEY_COLS, COUNT_COL)
    unrevised = demand.join(latest, list(KEY_COLS), "left_anti")
    return unrevised.select(*KEY_COLS, COUNT_COL).unionByName(latest)


def diff_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = KEY_COLS
) -> DataFrame:
    """Return the 'added', 'removed' and 'changed' keys with their new values (null if removed)."""
    values = struct(*(name for name in new.columns if name not in keys))
    change_type = (
        when(isnull("_old"), "added")
        .when(isnull("_new"), "removed")
        .otherwise("changed")
    )
    return (
        old.select(*keys, values.alias("_old"))
        .join(new.select(*keys, values.alias("_new")), list(keys), "full")
        .filter(~equal_null("_old", "_new"))
        .select(*keys, change_type.alias(CHANGE_TYPE), "_new.*")
    )


def lags_as_of(
    demand: DataFrame, revisions: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Compute point-in-time correct clock-hour lags, as of each row's timestamp.

    A revision affects only one later row per lag, and only if it was made by that row's timestamp.
    Re-keying revisions to those rows turns the as-of lookup into an aggregation and an equi-join.
    """
    lag, as_of_time = col("lag"), col("due")
    effective_revisions = (
        revisions.withColumn("lag", explode(lit(list(lags))))
        .withColumn("due", col(TIME_COL) + lit(HOUR) * lag)
        .filter(col("revised_at") <= as_of_time)
        .groupBy(as_of_time.alias(TIME_COL), ZONE_COL)
        .agg(
            *(
                F.max(when(lag == hours, revision_struct())).alias(f"revised_{hours}")
                for hours in lags
            )
        )
    )
    stored_lags = with_hour_number(demand).withColumns(
        {f"stored_{hours}": count_hours_ago(hours) for hours in lags}
    )
    is_revised = {hours: isnotnull(f"revised_{hours}") for hours in lags}
    point_in_time_lags = (
        when(is_revised[hours], col(f"revised_{hours}.{COUNT_COL}"))
        .otherwise(col(f"stored_{hours}"))
        .alias(f"known_{lag_name(hours)}")
        for hours in lags
    )
    revised_lag_count = sum(flag.cast("int") for flag in is_revised.values())
    return stored_lags.join(effective_revisions, list(KEY_COLS), "left").select(
        *KEY_COLS, *point_in_time_lags, revised_lag_count.alias("revised_lags")
    )
