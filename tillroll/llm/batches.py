"""Running Python over a column in Arrow batches of bounded size."""

import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

# Working arrays are tens of times the size of their text, so a batch is worked off in such pieces.
MAX_SLICE_BYTES = 1 << 19

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def sanitize_text(name: str = "text") -> Column:
    """A column as valid text: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def unused_name(label: str) -> str:
    """A name for a working column that cannot clash with the caller's columns."""
    return f"_{label}_{uuid.uuid4().hex[:12]}"


def slice_batch(batch: Batch) -> Iterator[Batch]:
    """Cut a batch into runs of rows of at most ``PIECE_BYTES``; a larger row stands alone."""
    if len(batch) > 1 and batch.nbytes > MAX_SLICE_BYTES:
        yield from slice_batch(batch.slice(0, len(batch) // 2))
        yield from slice_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def apply_batch_udf(
    function: Callable[[pa.Array], Sequence], values: Column, kind: str
) -> Column:
    """A column of the SQL type ``kind``; ``function`` gives one result per value of a piece."""
    result_type = DataType.fromDDL(kind)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for piece in slice_batch(batch):
                yield pa.array(function(piece), arrow_type)

    return F.arrow_udf(apply, result_type)(values)


def apply_scalar_udf(
    function: Callable[[Any], Any], values: Column, kind: str
) -> Column:
    """``per_batch`` for a function of one Python value."""
    return apply_batch_udf(
        lambda piece: [function(value) for value in piece.to_pylist()], values, kind
    )


def map_rows(
    rows: DataFrame,
    function: Callable[[Iterator[tuple]], Iterator[tuple]],
    columns: str,
) -> DataFrame:
    """Stream each partition through ``function`` as tuples, with only a piece in memory at once."""
    result_type = DataType.fromDDL(columns)
    row_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (piece.columns for batch in batches for piece in slice_batch(batch))
        inputs = (
            row
            for part in parts
            for row in zip(*(values.to_pylist() for values in part))
        )
        held, size = [], 0
        for row in function(inputs):
            held.append(row)
            size += sum(map(sys.getsizeof, row))
            if size >= MAX_SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(held, row_type))
                held, size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(held, row_type))

    return rows.mapInArrow(apply, result_type)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    name = unused_name("fields")
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)
