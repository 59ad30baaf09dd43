"""Incrementally update the stored demand and feature tables with corrected counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnull, lit, struct, when

from curbcast.columns import KEY_COLS, COUNT_COL, HISTORY_FEATURES, ZONE_COL
from curbcast.operators.features import (
    history_features,
    model_features,
    with_calendar_features,
)
from curbcast.operators.revisions import (
    CHANGE_TYPE,
    get_latest_revisions,
    apply_revisions,
    diff_rows,
)
from curbcast.sources.keyed import KeyedTable


class RevisedDemandTable:
    """A working copy of a demand table that applies revisions idempotently and in any order.

    Each row stores its original count and its current revision, which prevents an older revision
    from overwriting a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, KEY_COLS)

    def copy_once(self, demand: DataFrame) -> None:
        """Initialize the working copy from `demand` if it does not exist."""
        if not self.table.exists():
            initial_cols = {
                "revised_at": lit(None).cast("timestamp_ntz"),
                "revision_id": lit(None).cast("bigint"),
                "first_count": col(COUNT_COL),
                "was_stored": lit(True),
            }
            self.table.replace(
                demand.select(*KEY_COLS, COUNT_COL).withColumns(initial_cols)
            )

    def apply(self, revisions: DataFrame) -> None:
        """Upsert the latest revision for each key if it is newer than the stored row."""
        latest_revisions = get_latest_revisions(revisions)
        precedence = struct("revised_at", "revision_id")
        existing_df = self.table.lookup(latest_revisions).select(
            *KEY_COLS, precedence.alias("held"), "first_count", "was_stored"
        )
        # Nulls sort first inside a struct, so any revision takes precedence over an unrevised row.
        is_newer = isnull("held") | (precedence > col("held"))
        changes = (
            latest_revisions.join(existing_df, list(KEY_COLS), "left")
            .filter(is_newer)
            .drop("held")
        )
        self.table.upsert(changes.fillna({"was_stored": False}))

    def read(self) -> DataFrame:
        """Return each zone-hour's count, revision ID and outcome (inserted, updated, unchanged)."""
        outcome = (
            when(~col("was_stored"), "inserted")
            .when(equal_null(COUNT_COL, "first_count"), "unchanged")
            .otherwise("updated")
        )
        return self.table.read().select(
            *KEY_COLS, COUNT_COL, "revision_id", outcome.alias("outcome")
        )


class IncrementalFeatureTable:
    """A stored feature table that rewrites only the rows affected by revisions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, KEY_COLS)

    def build_once(self, demand: DataFrame) -> None:
        """Build the feature table from `demand` if it does not exist."""
        if not self.table.exists():
            self.table.replace(model_features(demand))

    def refresh(self, demand: DataFrame, revisions: DataFrame) -> DataFrame:
        """Update the table from `demand` and all `revisions` to date, and return the changes.

        Only zones with a revision are recomputed. Each is recomputed in full, because an inserted
        row shifts the row-based lags over an unbounded time range.
        """
        revised_zones = revisions.select(ZONE_COL).distinct()
        diff_cols = [*KEY_COLS, COUNT_COL, *HISTORY_FEATURES]
        old_features = self.table.read().join(revised_zones, ZONE_COL, "left_semi")
        new_features = history_features(
            apply_revisions(
                demand.join(revised_zones, ZONE_COL, "left_semi"), revisions
            )
        )
        changes = diff_rows(
            old_features.select(diff_cols), new_features.select(diff_cols)
        )
        version = self.table.upsert(
            with_calendar_features(changes), col(CHANGE_TYPE) == "removed"
        )
        return version.read().select(changes.columns)

    def read(self) -> DataFrame:
        """Read the current feature table."""
        return self.table.read()
