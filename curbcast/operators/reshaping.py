"""Build long-format reports without exploding the input rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, inline, lit, struct


def aggregate_each(
    grouped: GroupedData, label_col: str, measures: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return one row of aggregates per group and key of `measures`, with the key in `label_col`.

    All aggregates are computed in a single pass, and only the results are unpivoted.
    """
    structs = (
        struct(lit(name).alias(label_col), *columns)
        for name, columns in measures.items()
    )
    return (
        grouped.agg(array(*structs).alias("_rows"))
        .select("*", inline("_rows"))
        .drop("_rows")
    )
