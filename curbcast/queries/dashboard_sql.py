"""DuckDB reference SQL for `queries.dashboard`."""

_PARSED_RUNS = """
documents AS (
    SELECT run_id, if(json_valid(metrics_json), metrics_json, NULL)::JSON AS doc FROM run_reports
),
runs AS (
    SELECT run_id, doc,
        list_transform(
            json_extract(doc, ['$.baseline.mae', '$.baseline.rmse', '$.baseline.wape',
                '$.model.mae', '$.model.rmse', '$.model.wape']),
            lambda score: if(json_type(score) IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
                try_cast(score AS DOUBLE), NULL)) AS scores,
        coalesce(len(list_filter(scores, lambda score: isfinite(score))) = 6, false) AS readable
    FROM documents
)"""

_IMPORTANCE_LINES = r"""
lines AS (
    SELECT run_id, finished_at, unnest(regexp_split_to_array(importance_csv, '\r?\n')[2:]) AS line
    FROM run_reports
),
entries AS (
    SELECT run_id, finished_at, split_part(line, ',', 1) AS feature,
        try_cast(split_part(line, ',', 2) AS DOUBLE) AS importance
    FROM lines
    WHERE regexp_full_match(line, '[^,]+,[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(importance)
)"""

_UNPIVOT_SERIES = """
    unnest(['actual_demand', 'predicted_demand', 'baseline_demand']) AS series,
    unnest([trip_count::DOUBLE, model_prediction, baseline_prediction]) AS trip_count"""

TOTAL_SERIES = """
SELECT pickup_hour, sum(trip_count)::BIGINT AS actual_demand,
    coalesce(sum(model_prediction), 0) AS predicted_demand,
    coalesce(sum(baseline_prediction), 0) AS baseline_demand
FROM zone_forecasts GROUP BY pickup_hour
"""

CHART_TABLE = f"""
SELECT selection, pickup_hour, {_UNPIVOT_SERIES}
FROM (
    SELECT pulocationid::VARCHAR AS selection, pickup_hour, trip_count, model_prediction,
        baseline_prediction
    FROM zone_forecasts
    UNION ALL SELECT 'All zones', * FROM ({TOTAL_SERIES})
)
"""

BUSIEST_ZONE_SERIES = f"""
SELECT pulocationid, pickup_hour, {_UNPIVOT_SERIES}
FROM zone_forecasts
WHERE pulocationid = (
    SELECT pulocationid FROM zone_forecasts
    GROUP BY pulocationid ORDER BY sum(trip_count) DESC, pulocationid LIMIT 1)
"""

LONG_TOTAL_SERIES = (
    f"SELECT * EXCLUDE selection FROM ({CHART_TABLE}) WHERE selection = 'All zones'"
)

SELECTABLE_ZONES = (
    "SELECT DISTINCT pulocationid FROM zone_forecasts ORDER BY pulocationid"
)

ZONE_ERRORS = """
SELECT pulocationid, avg(trip_count) AS average_actual_demand,
    avg(abs(trip_count - model_prediction)) AS mean_absolute_error
FROM zone_forecasts GROUP BY pulocationid
"""

WORST_ZONES = f"""
SELECT pulocationid,
    (row_number() OVER (ORDER BY mean_absolute_error DESC NULLS LAST, pulocationid))::INT
        AS error_rank,
    average_actual_demand, mean_absolute_error
FROM ({ZONE_ERRORS}) QUALIFY error_rank <= 15
"""

HEADLINE_FIGURES = f"""
WITH {_PARSED_RUNS}
SELECT run_id, readable, printf('%.2f trips', shown[4]) AS model_mae,
    printf('%.2f trips', shown[5]) AS model_rmse, printf('%.1f%%', 100 * shown[6]) AS model_wape,
    printf('%.1f%%', (shown[1] - shown[4]) / nullif(shown[1], 0) * 100) AS mae_improvement
FROM (SELECT *, CASE WHEN readable THEN scores END AS shown FROM runs)
"""

MODEL_COMPARISON = f"""
WITH {_PARSED_RUNS}
SELECT run_id, unnest(['Weekly baseline', 'Boosted trees']) AS predictor,
    if(json_type(doc, '$.test_start_date') = 'VARCHAR', doc ->> '$.test_start_date', NULL)
        AS test_start_date,
    if(json_type(doc, '$.training_rows') LIKE '%BIGINT',
        try_cast(doc ->> '$.training_rows' AS BIGINT), NULL) AS training_rows,
    if(json_type(doc, '$.testing_rows') LIKE '%BIGINT',
        try_cast(doc ->> '$.testing_rows' AS BIGINT), NULL) AS testing_rows,
    unnest([scores[1], scores[4]]) AS mae, unnest([scores[2], scores[5]]) AS rmse,
    unnest([scores[3], scores[6]]) AS wape
FROM runs WHERE readable
"""

FORMATTED_COMPARISON = f"""
SELECT * REPLACE (
    printf('%.2f', mae) AS mae, printf('%.2f', rmse) AS rmse, printf('%.1f%%', 100 * wape) AS wape)
FROM ({MODEL_COMPARISON})
"""

IMPORTANCE_RANKING = f"""
WITH {_IMPORTANCE_LINES}
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature))::INT
        AS importance_rank,
    feature, importance
FROM entries
"""

WEEKLY_IMPORTANCE = f"""
WITH {_IMPORTANCE_LINES},
per_run AS (
    SELECT date_trunc('week', finished_at)::DATE AS week_start, feature, max(importance) AS share,
        rank() OVER (PARTITION BY run_id ORDER BY max(importance) DESC) AS place
    FROM entries GROUP BY run_id, finished_at, feature
)
SELECT week_start, feature, count(*) AS run_count, avg(share) AS mean_importance,
    min(share) AS min_importance, max(share) AS max_importance,
    count(*) FILTER (place = 1) AS top_runs
FROM per_run GROUP BY ALL
"""
