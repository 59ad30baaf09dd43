"""DuckDB reference SQL for `queries.baselines`."""

from curbcast.queries.shared_sql import (
    HISTORY_COLUMNS,
    TRIP_PANEL,
    history_rows,
    wape_sql,
)

_NAIVE_ERRORS = f"""
errors AS (
    SELECT pickup_hour, pulocationid, trip_count, abs(trip_count - lag_168_hours) AS weekly_error,
        unnest(range(5)) AS place,
        unnest(['lag_1_hour', 'lag_24_hours', 'lag_168_hours', 'rolling_mean_24_hours',
            'rolling_mean_168_hours']) AS predictor,
        abs(trip_count - unnest([{HISTORY_COLUMNS}])) AS error
    FROM {history_rows()}
)"""

WEEKLY_BASELINE = f"""
SELECT pickup_hour, pulocationid, trip_count, lag_168_hours AS baseline_prediction,
    abs(trip_count - lag_168_hours) AS absolute_error
FROM {history_rows()} WHERE pickup_hour >= '2025-01-25'
"""

WORST_BASELINE_ZONES = f"""
WITH {TRIP_PANEL},
zones AS (
    SELECT pulocationid, avg(trip_count) AS average_actual_demand,
        avg(abs(trip_count - lag_168_hours)) AS mean_absolute_error
    FROM {history_rows("panel")} WHERE pickup_hour >= '2025-01-25' GROUP BY ALL
)
SELECT pulocationid,
    (row_number() OVER (ORDER BY mean_absolute_error DESC, pulocationid))::INT AS error_rank,
    average_actual_demand, mean_absolute_error
FROM zones QUALIFY error_rank <= 15
"""

DAILY_NAIVE_SCORES = f"""
WITH {_NAIVE_ERRORS}
SELECT pickup_hour::DATE AS pickup_date, predictor, count(*) AS scored_rows, avg(error) AS mae,
    sqrt(avg(error * error)) AS rmse, {wape_sql("error")} AS wape
FROM errors GROUP BY pickup_date, predictor
"""

BEST_NAIVE_FORECAST = f"""
WITH {_NAIVE_ERRORS},
tied AS (
    SELECT pulocationid, predictor, place,
        avg(error) FILTER (pickup_hour < '2025-01-25') AS train_mae,
        count(*) FILTER (pickup_hour >= '2025-01-25') AS testing_rows,
        avg(error) FILTER (pickup_hour >= '2025-01-25') AS test_mae,
        avg(weekly_error) FILTER (pickup_hour >= '2025-01-25') AS weekly_test_mae
    FROM errors GROUP BY pulocationid, predictor, place
    QUALIFY train_mae <= min(train_mae) OVER (PARTITION BY pulocationid) + 1e-9
)
SELECT * EXCLUDE place FROM tied QUALIFY place = min(place) OVER (PARTITION BY pulocationid)
"""

TOP_DOWN_FORECAST = f"""
WITH {TRIP_PANEL},
test AS (
    SELECT h.*, coalesce(district, 'Unknown') AS district
    FROM {history_rows("panel")} h LEFT JOIN taxi_zones ON locationid = pulocationid
    WHERE pickup_hour >= '2025-01-25'
)
SELECT pickup_hour, pulocationid, district, trip_count, lag_168_hours AS baseline_prediction,
    coalesce(sum(lag_168_hours) OVER area * rolling_mean_168_hours
        / nullif(sum(rolling_mean_168_hours) OVER area, 0), 0) AS top_down_prediction
FROM test WINDOW area AS (PARTITION BY district, pickup_hour)
"""
