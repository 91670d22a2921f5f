"""Helpers for adding computed columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martforge.functions.names import make_unique_column_name

SLICE_BYTES = 1 << 20
_RESULTS_PER_BATCH = 256


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings and invalid byte sequences with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field to ``df`` as a top-level column, replacing any existing column with the same name."""
    temp_name = make_unique_column_name("record", df)
    struct_df = df.withColumn(temp_name, struct_col)
    return struct_df.withColumns(
        {
            field: col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; inside an array lambda Spark would evaluate it per element."""
    return transform(array(value), func)[0]


def iter_slices(
    values: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of at most ``max_bytes``. A row that exceeds the limit gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        middle = len(values) // 2
        yield from iter_slices(values.slice(0, middle), max_bytes)
        yield from iter_slices(values.slice(middle), max_bytes)
    elif len(values):
        yield values


def map_slices(
    values: Column,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorised function to a column. Its memory scales with ``max_bytes`` or the largest value, not the batch.

    Each such UDF in a stage uses its own Python worker per core, so prefer fusing consecutive steps into one kernel.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_slices(batch, max_bytes))

    # Kernels are deterministic; the flag only stops the optimiser from re-evaluating the UDF in filters on its result.
    return arrow_udf(apply_kernel, result_type).asNondeterministic()(values)


def map_partition_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    result_type: str,
) -> DataFrame:
    """Stream each partition, slice by slice, through a function that yields result rows."""
    schema = StructType.fromDDL(result_type)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(
            batch_slice for batch in batches for batch_slice in iter_slices(batch)
        )
        while rows := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(process_partition, schema)
