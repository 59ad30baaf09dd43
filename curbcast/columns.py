"""Column names shared across the stored tables."""

TIME_COL = "pickup_hour"
ZONE_COL = "pulocationid"
COUNT_COL = "trip_count"
BASELINE_PREDICTION_COL = "baseline_prediction"
MODEL_PREDICTION_COL = "model_prediction"

# (hour, zone) is the composite key of every demand, feature and prediction table.
KEY_COLS = (TIME_COL, ZONE_COL)

# The two prediction columns, keyed by the name used in reports.
PREDICTION_COLS = {"baseline": BASELINE_PREDICTION_COL, "model": MODEL_PREDICTION_COL}

CALENDAR_FEATURES = ("hour", "day_of_week", "day_of_month", "is_weekend")
CYCLICAL_FEATURES = ("hour_sin", "hour_cos", "day_sin", "day_cos")
LAG_FEATURES = ("lag_1_hour", "lag_24_hours", "lag_168_hours")
ROLLING_FEATURES = ("rolling_mean_24_hours", "rolling_mean_168_hours")
HISTORY_FEATURES = (*LAG_FEATURES, *ROLLING_FEATURES)
FEATURES = (*CALENDAR_FEATURES, *CYCLICAL_FEATURES, *HISTORY_FEATURES)

# Input columns of the demand model, in feature vector order.
MODEL_INPUTS = (ZONE_COL, *FEATURES)

# Demand in the same hour last week. This feature is also the seasonal naive baseline.
WEEKLY_LAG_COL = "lag_168_hours"
