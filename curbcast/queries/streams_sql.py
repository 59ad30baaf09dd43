"""DuckDB reference SQL: batch equivalents of the final results of `queries.streams`."""

from curbcast.queries.shared_sql import (
    COMPARABLE_FORECASTS,
    TRIP_PANEL,
    VALID_FEED,
    LATEST_REVISIONS_CTE,
    history_rows,
)

SURGE_ALERTS = f"""
WITH {TRIP_PANEL}
SELECT pickup_hour, pulocationid, trip_count, lag_168_hours::INT AS baseline_count
FROM {history_rows("panel")} WHERE trip_count >= 3 AND trip_count >= 2 * lag_168_hours
"""

FEED_LATENESS = f"""
WITH {VALID_FEED}
SELECT pickup_hour, pulocationid,
    count(*) FILTER (received_at <= pickup_hour + INTERVAL 3 HOUR) AS on_time_trips,
    count(*) FILTER (received_at > pickup_hour + INTERVAL 3 HOUR) AS late_trips,
    max(received_at) AS last_received_at
FROM valid_feed GROUP BY ALL
"""

LATEST_REVISIONS = f"""
WITH {LATEST_REVISIONS_CTE},
counted AS (
    SELECT pickup_hour, pulocationid, count(DISTINCT revision_id) AS revision_count
    FROM demand_revisions GROUP BY ALL
)
SELECT pickup_hour, pulocationid, revision_id, revised_at, winners.trip_count, revision_count,
    winners.trip_count - zone_demand.trip_count AS count_change
FROM winners JOIN counted USING (pickup_hour, pulocationid)
LEFT JOIN zone_demand USING (pickup_hour, pulocationid)
"""

SLIDING_ACCURACY = f"""
WITH {COMPARABLE_FORECASTS}
SELECT time_bucket(INTERVAL 6 HOUR, pickup_hour) - to_hours(back) AS window_start, pulocationid,
    count(*) AS scored_rows, avg(baseline_error) AS baseline_mae, avg(model_error) AS model_mae,
    model_mae - baseline_mae > 1e-9 AS model_behind
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM comparable)
GROUP BY window_start, pulocationid
"""

HISTORY_FEATURES = f"SELECT * FROM {history_rows()}"
