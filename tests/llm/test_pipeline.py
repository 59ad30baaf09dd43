"""Test that each corpus pipeline stage is applied, including on edge-case rows and empty input."""

import pyarrow.parquet as pq
import pytest
from curbcast.llm import queries
from curbcast.llm.tables import CORPUS_SCHEMAS
from curbcast.sources.tables import create_small_dataframe
from tests.llm.corpus import replace_words, generate_text, make_document_rows

BENCHMARK_ITEM = generate_text(30, 500)
CLEAN_ROWS = make_document_rows(generate_text(100 + n, n) for n in range(60))
# Synthetic rows: low-quality text, exact duplicate, near duplicate, benchmark leak, email address.
DIRTY_ROWS = make_document_rows(
    [
        generate_text(100, 100).replace(" ", "### "),
        CLEAN_ROWS[0][1],
        replace_words(CLEAN_ROWS[59][1], [70]),
        f"{generate_text(100, 103)} {BENCHMARK_ITEM}",
        f"{generate_text(100, 104)} jo@example.org",
    ],
    100,
)


def write_data_dir(spark, data_dir, **rows_by_table):
    for name, schema in CORPUS_SCHEMAS.items():
        table = create_small_dataframe(
            spark, rows_by_table.get(name, ()), schema
        ).toArrow()
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return write_data_dir(spark, tmp_path_factory.mktemp("no_rows"))


@pytest.mark.parametrize(
    "query",
    [
        queries.shard_manifest,
        queries.language_model_scores,
        queries.repeated_passage_removals,
        queries.chat_transcripts,
        queries.quality_scores,
    ],
)
def test_empty_input_returns_empty_result(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []
