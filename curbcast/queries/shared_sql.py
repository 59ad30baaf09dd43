"""CTEs and SQL fragments shared by the DuckDB reference queries."""

IS_VALID_TRIP = """tpep_pickup_datetime >= TIMESTAMP '2025-01-01'
    AND tpep_pickup_datetime < TIMESTAMP '2025-02-01' AND pulocationid BETWEEN 1 AND 263"""

VALID_TRIPS = f"""
valid_trips AS (
    SELECT * REPLACE (pulocationid::SMALLINT AS pulocationid),
        date_trunc('hour', tpep_pickup_datetime) AS pickup_hour
    FROM trips WHERE {IS_VALID_TRIP}
)"""

VALID_FEED = f"""
valid_feed AS (
    SELECT DISTINCT record_id, received_at, pulocationid::SMALLINT AS pulocationid,
        date_trunc('hour', tpep_pickup_datetime) AS pickup_hour
    FROM trip_feed WHERE {IS_VALID_TRIP}
)"""

HOUR_SPINE = (
    "unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-02-01', INTERVAL 1 HOUR))"
)

TRIP_PANEL = f"""{VALID_TRIPS},
observed_zones AS (SELECT DISTINCT pulocationid FROM valid_trips),
panel AS (
    SELECT pickup_hour, pulocationid, count(tpep_pickup_datetime)::INT AS trip_count
    FROM (SELECT pulocationid, {HOUR_SPINE} AS pickup_hour FROM observed_zones)
    LEFT JOIN valid_trips USING (pickup_hour, pulocationid)
    GROUP BY ALL
)"""

COMPARABLE_FORECASTS = """
comparable AS (
    SELECT *, abs(trip_count - baseline_prediction) AS baseline_error,
        abs(trip_count - model_prediction) AS model_error
    FROM zone_forecasts WHERE baseline_prediction IS NOT NULL AND model_prediction IS NOT NULL
)"""

LATEST_REVISIONS_CTE = """
winners AS (
    FROM demand_revisions
    QUALIFY row_number() OVER (
        PARTITION BY pickup_hour, pulocationid ORDER BY revised_at DESC, revision_id DESC) = 1
)"""

HISTORY_COLUMNS = """lag_1_hour, lag_24_hours, lag_168_hours,
    rolling_mean_24_hours, rolling_mean_168_hours"""

CALENDAR_COLUMNS = """
    hour(pickup_hour)::INT AS hour,
    (isodow(pickup_hour) - 1)::INT AS day_of_week,
    day(pickup_hour)::INT AS day_of_month,
    (isodow(pickup_hour) >= 6)::TINYINT AS is_weekend,
    if(hour(pickup_hour) % 12 = 0, 0, sin(2 * pi() * hour(pickup_hour) / 24)) AS hour_sin,
    if(hour(pickup_hour) % 12 = 6, 0, cos(2 * pi() * hour(pickup_hour) / 24)) AS hour_cos,
    sin(2 * pi() * (isodow(pickup_hour) - 1) / 7) AS day_sin,
    cos(2 * pi() * (isodow(pickup_hour) - 1) / 7) AS day_cos"""


def history_rows(demand_table: str = "zone_demand") -> str:
    """Return a subquery selecting the demand rows with complete lag and rolling mean features."""
    return f"""(
    SELECT pickup_hour, pulocationid, trip_count,
        (lag(trip_count, 1) OVER series)::DOUBLE AS lag_1_hour,
        (lag(trip_count, 24) OVER series)::DOUBLE AS lag_24_hours,
        (lag(trip_count, 168) OVER series)::DOUBLE AS lag_168_hours,
        sum(trip_count) OVER (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) / 24
            AS rolling_mean_24_hours,
        sum(trip_count) OVER (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) / 168
            AS rolling_mean_168_hours
    FROM {demand_table}
    WINDOW series AS (PARTITION BY pulocationid ORDER BY pickup_hour)
    QUALIFY count(trip_count) OVER (series ROWS 168 PRECEDING) = 169
)"""


def wape_sql(abs_error: str) -> str:
    """Return the WAPE aggregate: total absolute error over total demand, or 0 if demand is 0."""
    return f"if(sum(trip_count) = 0, 0, sum({abs_error}) / sum(trip_count))"


def snap_to_zero_sql(expr: str) -> str:
    """Return SQL that evaluates to `expr`, or 0 if its absolute value is below 1e-9."""
    return f"if(abs({expr}) < 1e-9, 0, {expr})"
