"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batch slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbcast.llm.arrays import runs

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048

VECTOR_CHUNK_SCHEMA = "chunk int, values array<double>"
_VECTOR_CHUNK_SIZE = 32


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `size` bytes of column `sized_by`, plus one row.

    If `sized_by` is an integer column, its values are used as the row sizes.
    """
    for batch in batches:
        column = batch[sized_by]
        row_sizes = (
            column if pa.types.is_integer(column.type) else pc.binary_length(column)
        )
        cumulative_sizes = np.cumsum(row_sizes.to_numpy(), dtype=np.int64)
        for start, length in zip(
            *runs(
                cumulative_sizes // size, np.arange(len(cumulative_sizes)) // SLICE_ROWS
            )
        ):
            yield batch.slice(start, length)


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to `schema`."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def extend_schema(df: DataFrame, new_cols_ddl: str) -> StructType:
    """Return the schema of `df` with the columns in `new_cols_ddl` appended."""
    return StructType([*df.schema, *StructType.fromDDL(new_cols_ddl)])


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    sized_by: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of `df`. It returns output columns with any number of rows."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, sized_by, size):
            yield to_record_batch(func(batch), output_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    new_cols_ddl: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Replace `text` with the columns `func` derives from it, one output row per input row."""

    def process_slice(batch: pa.RecordBatch) -> list:
        return [*batch.drop_columns("text").columns, *func(batch["text"])]

    return map_slices(
        df, process_slice, extend_schema(df.drop("text"), new_cols_ddl), size=size
    )


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def chunk_vector(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's partial sum into VECTOR_CHUNK_SCHEMA rows, omitting all-zero chunks."""
    chunks = np.append(
        vector.ravel(), np.zeros(-vector.size % _VECTOR_CHUNK_SIZE)
    ).reshape(-1, _VECTOR_CHUNK_SIZE)
    nonzero_idx = np.flatnonzero(chunks.any(axis=1)).astype(np.int32)
    return pa.record_batch(
        {"chunk": nonzero_idx, "values": to_list_array(chunks[nonzero_idx])}
    )


def sum_vectors(chunks_df: DataFrame, size: int) -> np.ndarray:
    """Sum the per-task vectors on the executors and collect only the result, of length `size`."""
    totals = array(*(F.sum(col("values")[i]) for i in range(_VECTOR_CHUNK_SIZE)))
    summed = chunks_df.groupBy("chunk").agg(totals.alias("values")).toArrow()
    vector = np.zeros((-(-size // _VECTOR_CHUNK_SIZE), _VECTOR_CHUNK_SIZE))
    vector[summed["chunk"].to_numpy()] = to_matrix(summed["values"], _VECTOR_CHUNK_SIZE)
    return vector.ravel()[:size]
