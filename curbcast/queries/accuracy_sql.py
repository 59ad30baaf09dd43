"""DuckDB SQL reference implementations of the exact queries in `queries.accuracy`."""

from curbcast.queries.shared_sql import COMPARABLE_FORECASTS, snap_to_zero_sql, wape_sql

_MAE_GAIN = "(baseline_mae - model_mae) / nullif(baseline_mae, 0) * 100"

OVERALL_ACCURACY = f"""
WITH {COMPARABLE_FORECASTS}
SELECT count(*) AS scored_rows, (SELECT count(*) FROM zone_forecasts) - count(*) AS skipped_rows,
    avg(baseline_error) AS baseline_mae, sqrt(avg(baseline_error ** 2)) AS baseline_rmse,
    {wape_sql("baseline_error")} AS baseline_wape,
    avg(model_error) AS model_mae, sqrt(avg(model_error ** 2)) AS model_rmse,
    {wape_sql("model_error")} AS model_wape, {_MAE_GAIN} AS mae_improvement
FROM comparable
"""

ZONE_SKILL = f"""
WITH {COMPARABLE_FORECASTS}
SELECT pulocationid, count(trip_count) AS scored_rows, avg(baseline_error) AS baseline_mae,
    avg(model_error) AS model_mae, sqrt(avg(model_error ** 2)) AS model_rmse,
    {wape_sql("model_error")} AS model_wape,
    {snap_to_zero_sql("avg(model_prediction - trip_count)")} AS model_bias,
    {snap_to_zero_sql(_MAE_GAIN)} AS mae_improvement
FROM (SELECT DISTINCT pulocationid FROM zone_forecasts) LEFT JOIN comparable USING (pulocationid)
GROUP BY pulocationid
"""

ERRORS_BY_CALENDAR = f"""
WITH {COMPARABLE_FORECASTS}
SELECT coalesce(weekday, -1)::INT AS day_of_week, coalesce(clock_hour, -1)::INT AS hour,
    count(*) AS scored_rows, avg(trip_count) AS average_actual_demand,
    avg(baseline_error) AS baseline_mae, avg(model_error) AS model_mae,
    {wape_sql("baseline_error")} AS baseline_wape, {wape_sql("model_error")} AS model_wape
FROM (SELECT *, isodow(pickup_hour) - 1 AS weekday, hour(pickup_hour) AS clock_hour FROM comparable)
GROUP BY CUBE (weekday, clock_hour) HAVING count(*) > 0
"""

ERRORS_BY_TIER = f"""
WITH {COMPARABLE_FORECASTS},
tiers AS (
    SELECT pulocationid, (10 * (row_number() OVER (ORDER BY sum(trip_count) DESC, pulocationid) - 1)
        // count(*) OVER () + 1)::INT AS tier
    FROM comparable GROUP BY pulocationid
)
SELECT tier, count(DISTINCT pulocationid) AS zone_count, sum(trip_count)::BIGINT AS actual_demand,
    avg(baseline_error) AS baseline_mae, avg(model_error) AS model_mae,
    {wape_sql("model_error")} AS model_wape,
    coalesce(sum(model_error) / nullif(sum(sum(model_error)) OVER (), 0), 0) AS error_share
FROM comparable JOIN tiers USING (pulocationid) GROUP BY tier
"""

ERRORS_BY_LEVEL = f"""
WITH {COMPARABLE_FORECASTS},
long AS (
    SELECT pickup_hour, pickup_hour::DATE AS pickup_date, pulocationid, trip_count,
        unnest(['baseline', 'model']) AS predictor,
        unnest([baseline_prediction, model_prediction]) AS predicted
    FROM comparable
),
cells AS (
    SELECT if(pulocationid IS NULL, 'total', 'zone') || if(pickup_hour IS NULL, '_day', '_hour')
            AS sum_level,
        predictor, abs(sum(predicted) - sum(trip_count)) AS error, sum(trip_count) AS trip_count
    FROM long
    GROUP BY predictor, ROLLUP (pulocationid), GROUPING SETS (pickup_hour, pickup_date)
)
SELECT sum_level, predictor, count(*) AS cell_count, avg(error) AS mae,
    sqrt(avg(error ** 2)) AS rmse, {wape_sql("error")} AS wape
FROM cells GROUP BY sum_level, predictor
"""

HOTSPOT_HITS = f"""
WITH {COMPARABLE_FORECASTS},
marked AS (
    SELECT *,
        row_number() OVER (contest ORDER BY predicted DESC, pulocationid) <= 15 AS picked,
        row_number() OVER (contest ORDER BY trip_count DESC, pulocationid) <= 15 AS busiest
    FROM (
        SELECT *, unnest(['baseline', 'model']) AS predictor,
            unnest([baseline_prediction, model_prediction]) AS predicted
        FROM comparable
    ) WINDOW contest AS (PARTITION BY pickup_hour, predictor)
)
SELECT pickup_hour, predictor, count_if(picked)::INT AS picked_zones,
    count_if(picked AND busiest)::INT AS hits,
    (sum(trip_count) FILTER (picked))::BIGINT AS picked_demand,
    (sum(trip_count) FILTER (busiest))::BIGINT AS best_demand
FROM marked GROUP BY ALL
"""

CONFORMAL_INTERVALS = """
WITH used AS (
    SELECT *, abs(trip_count - model_prediction) AS error
    FROM zone_forecasts WHERE model_prediction IS NOT NULL
),
radii AS (
    SELECT pulocationid, error AS radius FROM used WHERE pickup_hour < '2025-01-29'
    WINDOW own AS (PARTITION BY pulocationid)
    QUALIFY row_number() OVER (own ORDER BY error) = (9 * (count(*) OVER own + 1) + 9) // 10
)
SELECT pickup_hour, pulocationid, trip_count, model_prediction, radius,
    if(model_prediction < radius, 0, model_prediction - radius) AS lower_bound,
    model_prediction + radius AS upper_bound, error <= radius AS covered
FROM used LEFT JOIN radii USING (pulocationid) WHERE pickup_hour >= '2025-01-29'
"""

BLEND_SCORES = f"""
WITH {COMPARABLE_FORECASTS},
fits AS (
    SELECT pulocationid,
        sum((trip_count - baseline_prediction) * (model_prediction - baseline_prediction))
            FILTER (pickup_hour < '2025-01-29') AS along,
        sum((model_prediction - baseline_prediction) ** 2)
            FILTER (pickup_hour < '2025-01-29') AS apart,
        if(apart > 0, greatest(least(along / apart, 1), 0), 1) AS model_weight
    FROM comparable GROUP BY pulocationid
)
SELECT pulocationid, model_weight, count(trip_count) AS testing_rows,
    avg(baseline_error) AS baseline_mae, avg(model_error) AS model_mae,
    avg(abs(model_weight * model_prediction + (1 - model_weight) * baseline_prediction
        - trip_count)) AS blend_mae
FROM fits LEFT JOIN (FROM comparable WHERE pickup_hour >= '2025-01-29') USING (pulocationid)
GROUP BY pulocationid, model_weight
"""
