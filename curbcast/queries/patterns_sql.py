"""DuckDB reference SQL for the exact results of `queries.patterns`."""

from curbcast.queries.features_sql import MODEL_FEATURES
from curbcast.queries.shared_sql import HISTORY_COLUMNS, history_rows, snap_to_zero_sql

HISTORY_REPORT = f"""
WITH steps AS (
    SELECT *, date_diff('hour',
        lag(pickup_hour) OVER (PARTITION BY pulocationid ORDER BY pickup_hour), pickup_hour) AS step
    FROM zone_demand
)
SELECT pulocationid, min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour,
    count(*) AS stored_rows, count(*) - count(steps.trip_count) AS null_counts,
    date_diff('hour', first_hour, last_hour) + 1 - stored_rows AS missing_hours,
    coalesce(max(step) - 1, 0) AS longest_gap_hours, count(lag_1_hour) AS feature_rows,
    missing_hours = 0 AND null_counts = 0 AND feature_rows > 0 AS is_ready
FROM steps LEFT JOIN {history_rows()} USING (pickup_hour, pulocationid)
GROUP BY pulocationid
"""

ZERO_RUNS = """
WITH zeros AS (
    SELECT *, pickup_hour - to_hours(
        row_number() OVER (PARTITION BY pulocationid ORDER BY pickup_hour)) AS run
    FROM zone_demand WHERE trip_count = 0
)
SELECT z.pulocationid, min(z.pickup_hour) AS first_hour, max(z.pickup_hour) AS last_hour,
    count(*)::INT AS run_hours, sum(past.trip_count)::BIGINT AS trips_week_before
FROM zeros z LEFT JOIN zone_demand past
    ON past.pulocationid = z.pulocationid AND past.pickup_hour = z.pickup_hour - INTERVAL 7 DAY
GROUP BY z.pulocationid, run HAVING count(*) >= 6
"""

ANOMALIES = """
WITH usual AS (
    SELECT *, median(trip_count::DOUBLE) OVER (
        PARTITION BY pulocationid, hour(pickup_hour), isodow(pickup_hour) >= 6) AS usual_demand
    FROM zone_demand WHERE trip_count IS NOT NULL
),
scored AS (
    SELECT *, median(abs(trip_count - usual_demand)) OVER (
            PARTITION BY pulocationid, hour(pickup_hour), isodow(pickup_hour) >= 6) AS spread,
        (trip_count - usual_demand) / (spread + 1) AS score
    FROM usual
)
SELECT *, if(score > 0, 'surge', 'slump') AS anomaly FROM scored WHERE abs(score) >= 4
"""

WEEKLY_PROFILE = """
SELECT pulocationid, (isodow(pickup_hour) - 1)::INT AS day_of_week, hour(pickup_hour)::INT AS hour,
    count(*) AS observed_hours, avg(trip_count) AS mean_demand,
    median(trip_count::DOUBLE) AS median_demand, stddev_samp(trip_count) AS stddev_demand,
    avg(trip_count) / nullif(any_value(zone_mean), 0) AS seasonal_index
FROM (
    SELECT *, avg(trip_count) OVER (PARTITION BY pulocationid) AS zone_mean
    FROM zone_demand WHERE trip_count IS NOT NULL
) GROUP BY ALL
"""

AUTOCORRELATION = f"""
WITH per_lag AS (
    SELECT late.pulocationid, lag_hours::INT AS lag_hours,
        count(late.trip_count::BIGINT + early.trip_count) AS pair_count,
        corr(late.trip_count, early.trip_count) AS pearson
    FROM (SELECT *, unnest(range(1, 169)) AS lag_hours FROM zone_demand) late
    LEFT JOIN zone_demand early ON early.pulocationid = late.pulocationid
        AND early.pickup_hour = late.pickup_hour - to_hours(lag_hours)
    GROUP BY ALL
)
SELECT pulocationid, lag_hours, pair_count,
    if(isfinite(pearson), {snap_to_zero_sql("pearson")}, NULL) AS correlation
FROM per_lag
"""

FEATURE_CORRELATIONS = f"""
WITH training AS (
    SELECT (pickup_hour, pulocationid) AS cell, COLUMNS(* EXCLUDE pickup_hour)::DOUBLE
    FROM ({MODEL_FEATURES}) WHERE pickup_hour < '2025-01-25'
),
long AS (UNPIVOT training ON COLUMNS(* EXCLUDE cell) INTO NAME name VALUE amount),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS training_rows,
        corr(a.amount, b.amount) AS pearson
    FROM long a JOIN long b ON a.cell = b.cell AND a.name < b.name GROUP BY ALL
)
SELECT * EXCLUDE pearson,
    if(isfinite(pearson), if(abs(pearson) < 1e-7, 0, pearson), NULL) AS correlation
FROM pairs
"""

FEATURE_DRIFT = f"""
WITH long AS (
    UNPIVOT (
        SELECT pickup_hour < '2025-01-25' AS is_early, trip_count::DOUBLE AS trip_count,
            hour::DOUBLE AS hour, day_of_week::DOUBLE AS day_of_week,
            day_of_month::DOUBLE AS day_of_month, {HISTORY_COLUMNS}
        FROM ({MODEL_FEATURES})
    ) ON COLUMNS(* EXCLUDE is_early) INTO NAME feature VALUE amount
),
shares AS (
    SELECT *,
        sum(is_early::INT) OVER up_to / nullif(sum(is_early::INT) OVER whole, 0) AS early,
        sum(1 - is_early::INT) OVER up_to / nullif(sum(1 - is_early::INT) OVER whole, 0) AS late
    FROM long
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY amount)
)
SELECT feature, avg(amount) FILTER (is_early) AS train_mean,
    avg(amount) FILTER (NOT is_early) AS test_mean,
    {snap_to_zero_sql("max(abs(early - late))")} AS ks_distance
FROM shares GROUP BY feature
"""
