"""Parse training run reports into reporting tables.

The input has one row per run: `run_id`, `finished_at`, and the raw file contents in
`metrics_json` and `importance_csv`. Missing, truncated or malformed content never raises.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    inline,
    inline_outer,
    isnotnull,
    lit,
    md5,
    posexplode,
    regexp_replace,
    schema_of_variant,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from curbcast.functions.calendar import week_start
from curbcast.functions.formatting import format_fixed_point, format_percentage
from curbcast.functions.metrics import METRICS, improvement_pct
from curbcast.functions.numeric import is_finite

# Display labels for the two predictors.
PREDICTOR_LABELS = {"baseline": "Weekly baseline", "model": "Boosted trees"}

# Parse values as variants to preserve their JSON type, so "3" is not accepted as the number 3.
_SCORES_SCHEMA = "struct<mae: variant, rmse: variant, wape: variant>"
_RUN_SCHEMA = "test_start_date variant, training_rows variant, testing_rows variant"
_VARIANT_KINDS = {
    "string": "^STRING",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}
_JSON_OPTIONS = {"allowSingleQuotes": "false"}
# Without an exponent, -0.0 would be parsed as a decimal, which has no negative zero.
_NEGATIVE_ZERO_SCORE = r'"(?:mae|rmse|wape)"\s*:\s*-0\.0++(?![0-9eE])'

_IMPORTANCE_LINE = r"\A[^,]+,[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def parse_metrics(runs: DataFrame, model_key: str = "model") -> DataFrame:
    """Parse each run's metrics JSON into typed columns, including `baseline` and `model` structs.

    A run is `readable` if its text is exactly one JSON object with finite MAE, RMSE and WAPE
    for both predictors; otherwise both structs are null. `model_key` is the JSON key that
    contains the model's scores.
    """
    json_keys = {"baseline": "baseline", "model": model_key}
    schema = ", ".join(
        [_RUN_SCHEMA, *(f"`{key}` {_SCORES_SCHEMA}" for key in json_keys.values())]
    )
    document = col("document")

    def extract_scores(key: str) -> Column:
        return struct(
            *(
                _cast_variant(document[key][name], "double").alias(name)
                for name in METRICS
            )
        )

    normalized_json = regexp_replace("metrics_json", _NEGATIVE_ZERO_SCORE, "$0e0")
    parsed_df = runs.withColumn(
        "document", from_json(normalized_json, schema, _JSON_OPTIONS)
    ).select(
        "run_id",
        _is_valid_nested_json("metrics_json", list(json_keys.values())).alias(
            "readable"
        ),
        _cast_variant(document["test_start_date"], "string").alias("test_start_date"),
        _cast_variant(document["training_rows"], "bigint").alias("training_rows"),
        _cast_variant(document["testing_rows"], "bigint").alias("testing_rows"),
        *(extract_scores(key).alias(predictor) for predictor, key in json_keys.items()),
    )
    finite_checks = (
        is_finite(col(f"{predictor}.{name}"))
        for predictor in json_keys
        for name in METRICS
    )
    is_readable = reduce(operator.and_, finite_checks, col("readable")).eqNullSafe(True)
    return parsed_df.withColumn("readable", is_readable).withColumns(
        {predictor: when(col("readable"), col(predictor)) for predictor in json_keys}
    )


def _cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to `data_type`, returning null if its JSON type does not match."""
    return when(
        schema_of_variant(value).rlike(_VARIANT_KINDS[data_type]),
        value.try_cast(data_type),
    )


def _is_valid_nested_json(json_col: str, keys: list[str]) -> Column:
    """Check that `json_col` is exactly one JSON object in which each key's last value is an object.

    Spark's parser ignores trailing content after the first value. To detect it, the JSON is wrapped
    in an array with a sentinel that is only reached if there is none. The parser returns both
    objects and strings as text, so strings starting with a brace are prefixed with a space.
    """
    sentinel = md5(json_col)
    escaped_json = regexp_replace(json_col, r'"(?=\{|\\u007[bB])', '" ')
    wrapped_json = concat(
        lit("["), escaped_json, lit(',{"_end":"'), sentinel, lit('"}]')
    )
    fields = ", ".join(f"`{name}`: string" for name in [*keys, "_end"])
    values = from_json(wrapped_json, f"array<struct<{fields}>>", _JSON_OPTIONS)
    object_checks = (get(values, 0)[key].startswith("{") for key in keys)
    return reduce(operator.and_, object_checks, get(values, 1)["_end"] == sentinel)


def headline_figures(metrics: DataFrame) -> DataFrame:
    """Format the model's MAE, RMSE, WAPE and MAE improvement over the baseline per parsed run."""
    mae_improvement = improvement_pct(col("baseline.mae"), col("model.mae"))
    return metrics.select(
        "run_id",
        "readable",
        format_fixed_point(col("model.mae"), 2, " trips").alias("model_mae"),
        format_fixed_point(col("model.rmse"), 2, " trips").alias("model_rmse"),
        format_percentage(col("model.wape")).alias("model_wape"),
        format_fixed_point(mae_improvement, 1, "%").alias("mae_improvement"),
    )


def model_comparison(metrics: DataFrame) -> DataFrame:
    """Unpivot parsed metrics into one row per readable run and predictor."""
    run_cols = ["test_start_date", "training_rows", "testing_rows"]
    score_structs = (
        struct(lit(label).alias("predictor"), *run_cols, f"{predictor}.*")
        for predictor, label in PREDICTOR_LABELS.items()
    )
    # Drop unreadable runs with a null array; a filter would be pushed down and repeat the parsing.
    score_array = when(col("readable"), array(*score_structs))
    return metrics.select("run_id", inline(score_array))


def _importance_entries() -> Column:
    """Parse the valid CSV lines after the header, sorted by descending importance, then feature."""

    def parse_line(line: Column) -> Column:
        importance = substring_index(line, ",", -1).try_cast("double")
        return struct(
            (-importance).alias("order"),
            substring_index(line, ",", 1).alias("feature"),
            importance.alias("importance"),
        )

    lines = split("importance_csv", r"\r?\n")
    valid_lines = F.filter(
        lines, lambda line, index: (index > 0) & line.rlike(_IMPORTANCE_LINE)
    )
    entries = F.filter(
        transform(valid_lines, parse_line), lambda entry: is_finite(entry["importance"])
    )
    return sort_array(entries)


def importance_ranking(runs: DataFrame) -> DataFrame:
    """Rank each run's features by importance, starting at 1. An array sort avoids a shuffle."""
    return runs.select("run_id", posexplode(_importance_entries())).select(
        "run_id",
        (col("pos") + 1).alias("importance_rank"),
        "col.feature",
        "col.importance",
    )


def weekly_importance(runs: DataFrame) -> DataFrame:
    """Aggregate each feature's importance by week, counting runs where it ranked or tied first.

    Duplicate features within a run are counted once, using the maximum importance.
    """
    # The outer explode prevents Spark from inferring a filter that would parse every CSV again.
    return (
        runs.withColumn("entries", _importance_entries())
        .select(
            "run_id",
            week_start("finished_at").alias("week_start"),
            get("entries", 0)["importance"].alias("largest"),
            inline_outer("entries"),
        )
        .filter(isnotnull("feature"))
        .groupBy("week_start", "run_id", "feature")
        .agg(F.max("importance").alias("importance"), F.max("largest").alias("largest"))
        .groupBy("week_start", "feature")
        .agg(
            count("*").alias("run_count"),
            avg("importance").alias("mean_importance"),
            F.min("importance").alias("min_importance"),
            F.max("importance").alias("max_importance"),
            count_if(col("importance") == col("largest")).alias("top_runs"),
        )
    )
