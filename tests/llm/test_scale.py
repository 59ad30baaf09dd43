"""Test the query plan properties that the corpus operators rely on to scale."""

import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from curbcast.llm.batches import VECTOR_CHUNK_SCHEMA, sum_vectors, chunk_vector
from curbcast.llm.frames import (
    bounded_sample,
    join_aggregates,
    materialize,
    materialize_result,
)
from curbcast.llm.quality_rules import evaluate_quality
from curbcast.llm.sharding import assign_shards
from curbcast.session import temporary_conf, shared_folder
from tests.llm.corpus import make_documents_df, generate_text, make_document_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_aggregates_uses_skew_join_for_hot_key(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    skewed_df = spark.range(90_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with temporary_conf(spark, skew_conf):
        joined_df = join_aggregates(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        ).agg(F.sum("count"), F.max("id"))
        assert joined_df.collect() == [(30_000**2 + 60_000, 89_999)]
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "operator", [evaluate_quality, lambda docs_df: assign_shards(docs_df, 2)]
)
def test_quality_rules_and_sharding_avoid_python_udfs(spark, monkeypatch, operator):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    materialize(
        operator(
            make_documents_df(
                spark, make_document_rows(generate_text(30, n) for n in range(5))
            )
        )
    )
    assert len(plans) > 2
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(plans))


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in uri for uri in materialize(spark.range(5)).inputFiles()
    )


def test_materialize_result_deletes_intermediates_but_keeps_input_and_output(spark):
    intermediate_files = []

    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    @materialize_result
    def double_ids(df, iterations):
        df = double_ids(df, iterations - 1) if iterations > 1 else materialize(df)
        assert not any(path.exists() for path in intermediate_files)
        intermediate_files.extend(get_input_paths(df))
        return df.selectExpr("2 * id AS id")

    input_df = materialize(spark.range(3))
    result_df = double_ids(input_df, 3)
    assert intermediate_files and not any(path.exists() for path in intermediate_files)
    assert sorted(result_df.collect()) == [(0,), (8,), (16,)]
    assert input_df.count() == 3


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(5000, numPartitions=n), 40, "id") for n in (1, 7)
    )
    assert single_partition_df.collect() == multi_partition_df.collect()
    assert (
        single_partition_df.count(),
        bounded_sample(spark.range(9), 40, "id").count(),
    ) == (40, 9)


def test_sums_vectors_across_partitions(spark):
    def compute_histograms(batches):
        for batch in batches:
            yield chunk_vector(np.bincount(batch["id"].to_numpy() % 70, minlength=100))

    chunks_df = spark.range(700, numPartitions=3).mapInArrow(
        compute_histograms, VECTOR_CHUNK_SCHEMA
    )
    assert sum_vectors(chunks_df, 100).tolist() == [10] * 70 + [0] * 30
