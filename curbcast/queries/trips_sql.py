"""DuckDB SQL equivalents of the queries in `queries.trips`."""

from curbcast.queries.shared_sql import (
    HOUR_SPINE,
    TRIP_PANEL,
    VALID_FEED,
    VALID_TRIPS,
    history_rows,
)

RAW_TRIPS = "SELECT * FROM trips"

VALID_PICKUPS = f"""
WITH {VALID_TRIPS} SELECT tpep_pickup_datetime, pulocationid, pickup_hour FROM valid_trips
"""

HOURLY_COUNTS = f"WITH {TRIP_PANEL} SELECT * FROM panel WHERE trip_count > 0"

HOURLY_DEMAND = f"WITH {TRIP_PANEL} SELECT * FROM panel"

QUARTER_HOUR_DEMAND = f"""
WITH {VALID_TRIPS},
counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS slot_start, pulocationid,
        count(*) AS trips
    FROM valid_trips GROUP BY ALL
),
slots AS (
    SELECT pulocationid, unnest(
        range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-02-01', INTERVAL 15 MINUTE)) AS slot_start
    FROM (SELECT DISTINCT pulocationid FROM counts)
)
SELECT s.slot_start, s.pulocationid, coalesce(own.trips, 0)::INT AS trip_count,
    if(s.slot_start >= '2025-01-08', coalesce(past.trips, 0), NULL)::DOUBLE AS baseline_prediction
FROM slots s
LEFT JOIN counts own ON own.pulocationid = s.pulocationid AND own.slot_start = s.slot_start
LEFT JOIN counts past
    ON past.pulocationid = s.pulocationid AND past.slot_start = s.slot_start - INTERVAL 7 DAY
"""

STAGE_ROW_COUNTS = f"""
WITH {TRIP_PANEL}
SELECT (SELECT count(*) FROM trips) AS raw_rows,
    (SELECT count(*) FROM valid_trips) AS valid_rows,
    (SELECT count(*) FROM panel) AS hourly_rows,
    count(*) AS feature_rows, 16 AS feature_columns,
    count(*) FILTER (pickup_hour < '2025-01-25') AS training_rows,
    count(*) FILTER (pickup_hour >= '2025-01-25') AS testing_rows
FROM {history_rows("panel")}
"""

ZONE_COVERAGE = f"""
WITH {VALID_TRIPS},
listed AS (
    SELECT locationid::SMALLINT AS pulocationid, zone_name
    FROM taxi_zones WHERE locationid BETWEEN 1 AND 263
)
SELECT pulocationid, zone_name, count(pickup_hour) > 0 AS has_series,
    count(pickup_hour) AS trip_count, count(DISTINCT pickup_hour)::INT AS active_hours,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM valid_trips FULL JOIN listed USING (pulocationid)
GROUP BY ALL
"""

OUTCOMES_PER_VENDOR = """
SELECT vendorid,
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing_time'
        WHEN pulocationid IS NULL THEN 'missing_zone'
        WHEN tpep_pickup_datetime < '2025-01-01' THEN 'before_period'
        WHEN tpep_pickup_datetime >= '2025-02-01' THEN 'after_period'
        WHEN pulocationid NOT BETWEEN 1 AND 263 THEN 'bad_zone'
        ELSE 'valid' END AS outcome,
    count(*) AS trip_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY vendorid) AS vendor_share
FROM trips GROUP BY vendorid, outcome
"""

DUPLICATE_IMPACT = f"""
WITH {VALID_TRIPS}, copies AS (SELECT *, count(*) AS times FROM valid_trips GROUP BY ALL)
SELECT pulocationid, sum(times)::BIGINT AS trip_rows, count(*) AS distinct_trips,
    sum(times - 1) / sum(times) AS repeated_share,
    (count(DISTINCT pickup_hour) FILTER (times > 1))::INT AS inflated_hours
FROM copies GROUP BY ALL
"""

DAILY_ROLLUP = f"""
WITH {VALID_TRIPS},
hourly AS (
    SELECT pickup_hour, area_level, area_name, count(*) AS trips
    FROM (
        SELECT pickup_hour, unnest(['zone', 'district', 'city']) AS area_level,
            unnest([pulocationid::VARCHAR, coalesce(district, 'Unknown'), 'All zones']) AS area_name
        FROM valid_trips LEFT JOIN taxi_zones ON locationid = pulocationid
    ) GROUP BY ALL
)
SELECT pickup_hour::DATE AS pickup_date, area_level, area_name, sum(trips)::BIGINT AS trip_count,
    first(hour(pickup_hour) ORDER BY trips DESC, pickup_hour)::INT AS peak_hour,
    max(trips) AS peak_trips
FROM hourly GROUP BY ALL
"""

FLOW_BALANCE = f"""
WITH ends AS (
    SELECT date_trunc('hour', moment) AS hour_start, place::SMALLINT AS pulocationid, is_pickup
    FROM (
        SELECT tpep_pickup_datetime AS moment, pulocationid AS place, true AS is_pickup FROM trips
        UNION ALL SELECT tpep_dropoff_datetime, dolocationid, false FROM trips
    ) WHERE moment >= '2025-01-01' AND moment < '2025-02-01' AND place BETWEEN 1 AND 263
),
hourly AS (
    SELECT hour_start, pulocationid, count(*) FILTER (is_pickup) AS pickups,
        count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM (SELECT *, {HOUR_SPINE} AS hour_start FROM (SELECT DISTINCT pulocationid FROM ends))
    LEFT JOIN ends USING (hour_start, pulocationid) GROUP BY ALL
)
SELECT *, dropoffs - pickups AS net_inflow,
    (sum(dropoffs - pickups) OVER (
        PARTITION BY pulocationid, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_net_inflow
FROM hourly
"""

DAILY_SUMMARY = f"""
WITH {TRIP_PANEL}
SELECT pickup_hour::DATE AS pickup_date, count(*) AS hourly_rows,
    count(*) FILTER (trip_count = 0) AS zero_rows, sum(trip_count)::BIGINT AS trip_count
FROM panel GROUP BY ALL
"""

DEMAND_WITH_FEED = f"""
WITH {VALID_TRIPS}, {VALID_FEED},
pickups AS (
    SELECT pickup_hour, pulocationid, false AS by_feed FROM valid_trips
    UNION ALL SELECT pickup_hour, pulocationid, true FROM valid_feed
)
SELECT pickup_hour, pulocationid, count(by_feed)::INT AS trip_count,
    (count(*) FILTER (by_feed))::INT AS feed_trips
FROM (SELECT *, {HOUR_SPINE} AS pickup_hour FROM (SELECT DISTINCT pulocationid FROM pickups))
LEFT JOIN pickups USING (pickup_hour, pulocationid) GROUP BY ALL
"""

FLOWS_BY_HOUR = f"""
WITH {VALID_TRIPS},
rides AS (
    SELECT pulocationid, hour(pickup_hour)::INT AS hour,
        if(dolocationid BETWEEN 1 AND 263, dolocationid, 0)::SMALLINT AS dolocationid,
        if(tpep_dropoff_datetime > tpep_pickup_datetime,
            (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7, NULL) AS taken
    FROM valid_trips
)
SELECT pulocationid, dolocationid, hour, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pulocationid, hour) AS origin_share,
    count(taken) AS timed_trips, median(taken) AS median_minutes
FROM rides GROUP BY pulocationid, dolocationid, hour
"""
