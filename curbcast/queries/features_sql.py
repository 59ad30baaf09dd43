"""DuckDB reference SQL for `queries.features`."""

from curbcast.queries.shared_sql import (
    CALENDAR_COLUMNS,
    HOUR_SPINE,
    HISTORY_COLUMNS,
    LATEST_REVISIONS_CTE,
    history_rows,
)

FILLED_DEMAND = f"""
WITH stored AS (
    SELECT *, true AS is_stored FROM zone_demand
    WHERE pickup_hour >= '2025-01-01' AND pickup_hour < '2025-02-01'
)
SELECT pickup_hour, pulocationid, if(is_stored, trip_count, 0) AS trip_count,
    is_stored IS NULL AS was_filled
FROM (SELECT *, {HOUR_SPINE} AS pickup_hour FROM (SELECT DISTINCT pulocationid FROM stored))
LEFT JOIN stored USING (pickup_hour, pulocationid)
"""

PARTIAL_HISTORY = """
SELECT *, (lag(trip_count, 1) OVER series)::DOUBLE AS lag_1_hour,
    (lag(trip_count, 24) OVER series)::DOUBLE AS lag_24_hours,
    (lag(trip_count, 168) OVER series)::DOUBLE AS lag_168_hours,
    if(count(trip_count) OVER daily = 24, avg(trip_count) OVER daily, NULL)
        AS rolling_mean_24_hours,
    if(count(trip_count) OVER weekly = 168, avg(trip_count) OVER weekly, NULL)
        AS rolling_mean_168_hours
FROM zone_demand
WINDOW series AS (PARTITION BY pulocationid ORDER BY pickup_hour),
    daily AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    weekly AS (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
"""

MODEL_FEATURES = f"""
SELECT pickup_hour, pulocationid, trip_count, {CALENDAR_COLUMNS}, {HISTORY_COLUMNS}
FROM {history_rows()}
"""

HOLDOUT_SPLIT = f"""
SELECT if(pickup_hour < '2025-01-25', 'train', 'test') AS split_name,
    pickup_hour, pulocationid, {CALENDAR_COLUMNS}, {HISTORY_COLUMNS}, trip_count
FROM {history_rows()}
"""

NEXT_HOUR_FEATURES = f"""
WITH coming AS (
    SELECT max(pickup_hour) + INTERVAL 1 HOUR AS pickup_hour, pulocationid, 0 AS trip_count
    FROM zone_demand GROUP BY pulocationid
),
extended AS (FROM zone_demand UNION ALL BY NAME FROM coming)
SELECT pulocationid, pickup_hour, {CALENDAR_COLUMNS}, {HISTORY_COLUMNS}
FROM {history_rows("extended")} SEMI JOIN coming USING (pickup_hour, pulocationid)
"""

EVENT_HISTORY = f"""
WITH valid AS (
    SELECT date_trunc('hour', ts) AS pickup_hour, user_id AS pulocationid, ts FROM events
    WHERE user_id IS NOT NULL AND ts >= '2024-01-01' AND ts < '2024-01-31'
),
hourly AS (
    SELECT pickup_hour, pulocationid, count(ts)::INT AS trip_count
    FROM (
        SELECT *, unnest(
            range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 HOUR)) AS pickup_hour
        FROM (SELECT DISTINCT pulocationid FROM valid)
    ) LEFT JOIN valid USING (pickup_hour, pulocationid) GROUP BY ALL
)
SELECT pickup_hour AS event_hour, pulocationid AS user_id, trip_count AS event_count,
    {HISTORY_COLUMNS}
FROM {history_rows("hourly")}
"""

REVISED_DEMAND = f"""
WITH {LATEST_REVISIONS_CTE}
SELECT pickup_hour, pulocationid,
    if(revision_id IS NULL, stored.trip_count, winners.trip_count) AS trip_count, revision_id,
    CASE WHEN stored.pulocationid IS NULL THEN 'inserted'
        WHEN revision_id IS NOT NULL AND winners.trip_count IS DISTINCT FROM stored.trip_count
            THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM zone_demand stored FULL JOIN winners USING (pickup_hour, pulocationid)
"""

FEATURE_CHANGES = f"""
WITH revised AS ({REVISED_DEMAND}),
old_rows AS {history_rows()},
new_rows AS {history_rows("revised")},
differing AS (
    SELECT DISTINCT pickup_hour, pulocationid
    FROM ((FROM old_rows EXCEPT FROM new_rows) UNION ALL (FROM new_rows EXCEPT FROM old_rows))
)
SELECT pickup_hour, pulocationid,
    CASE WHEN existed IS NULL THEN 'added' WHEN trip_count IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    trip_count, {HISTORY_COLUMNS}
FROM differing
LEFT JOIN new_rows USING (pickup_hour, pulocationid)
LEFT JOIN (SELECT pickup_hour, pulocationid, true AS existed FROM old_rows)
    USING (pickup_hour, pulocationid)
"""

POINT_IN_TIME_LAGS = """
WITH wanted AS (
    SELECT pickup_hour AS due, pulocationid, hours, pickup_hour - to_hours(hours) AS pickup_hour
    FROM (SELECT *, unnest([1, 24, 168]) AS hours FROM zone_demand)
),
known AS (
    SELECT due, w.pulocationid, hours, r.revision_id,
        if(r.revision_id IS NULL, d.trip_count, r.trip_count) AS trips
    FROM wanted w
    LEFT JOIN zone_demand d ON d.pulocationid = w.pulocationid AND d.pickup_hour = w.pickup_hour
    LEFT JOIN demand_revisions r
        ON r.pulocationid = w.pulocationid AND r.pickup_hour = w.pickup_hour AND revised_at <= due
    QUALIFY row_number() OVER (
        PARTITION BY due, w.pulocationid, hours ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT due AS pickup_hour, pulocationid,
    max(trips) FILTER (hours = 1) AS known_lag_1_hour,
    max(trips) FILTER (hours = 24) AS known_lag_24_hours,
    max(trips) FILTER (hours = 168) AS known_lag_168_hours,
    count(revision_id)::INT AS revised_lags
FROM known GROUP BY ALL
"""
