"""Helpers for applying Python functions to a DataFrame in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use about 50x the memory of the input text, so Spark's default batch size is far too large.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_OUTPUT_BATCH = 512


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Call ``mapInArrow``, first setting the session's batch size limit to ``BATCH_BYTES`` if it is unset."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def map_last_column(
    df: DataFrame, function: Callable[..., tuple], schema: str
) -> DataFrame:
    """Apply ``function`` to each value of the last column and replace that column with the fields of ``schema``."""
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            *passthrough, values = batch.columns
            result = _rows_to_batch(map(function, values.to_pylist()), arrow_schema)
            yield pa.record_batch(
                [*passthrough, *result.columns],
                names=[*batch.schema.names[:-1], *arrow_schema.names],
            )

    return map_batches(
        df, process_batches, StructType([*df.schema.fields[:-1], *result_schema.fields])
    )


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``function`` as tuples. Suited to few, large rows such as full documents."""
    return map_batches(df, make_batch_mapper(function, schema), schema)


def make_batch_mapper(
    function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> Callable:
    """Wrap a ``function`` over row tuples so that it consumes and produces Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(
            function(row for batch in batches for row in iter_rows(batch)), arrow_schema
        )

    return process_batches


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group's rows through ``function``, with the ``keys`` columns first.

    The caller must bound the group size. Unlike ``applyInArrow``, this sends many small groups in one batch.
    """
    num_keys = len(keys)

    def process_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, lambda row: row[:num_keys]):
            yield from function(group)

    reordered_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    return map_rows(
        reordered_df.repartition(*keys).sortWithinPartitions(*keys),
        process_groups,
        schema,
    )


def map_key_batches_to_rows(
    df: DataFrame,
    key: str,
    function: Callable[[pa.Table], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply a row-producing ``function`` to Arrow tables that each hold one or more complete ``key`` groups.

    Suited to many small rows. The key must be a non-null integer, and the caller must bound the rows per key.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return map_key_batches(
        df, key, lambda table: _rows_to_batches(function(table), arrow_schema), schema
    )


def map_key_batches(
    df: DataFrame,
    key: str,
    function: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_key_batches_to_rows`, but ``function`` produces Arrow batches instead of rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            if last_key_start := keys.searchsorted(keys[-1]):
                yield from function(
                    pa.Table.from_batches([*buffered, batch[:last_key_start]])
                )
                buffered = []
            buffered.append(batch[last_key_start:])
        if buffered:
            yield from function(pa.Table.from_batches(buffered))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_batches, schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices whose binary ``column`` exceeds ``max_bytes`` by at most one row."""
    for batch in filter(len, batches):
        _, sizes = unpack_binary_column(batch[column], np.uint8)
        split_points = (
            np.flatnonzero(np.diff((sizes.cumsum() - sizes) // max_bytes)) + 1
        )
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *split_points.tolist(), len(batch)])
        )


def pack_binary_column(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column in which row ``i`` holds the bytes of the next ``sizes[i]`` elements."""
    offsets = pa.array(np.append(0, sizes.cumsum()) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets.buffers()[1], data]
    )


def unpack_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column without nulls into values and row sizes. Inverse of :func:`pack_binary_column`."""
    large_binary = column.cast(pa.large_binary())
    combined = (
        large_binary.combine_chunks()
        if isinstance(large_binary, pa.ChunkedArray)
        else large_binary
    )
    _, offsets, data = combined.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(combined) + 1, 8 * combined.offset)
    values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, np.diff(bounds) // values.itemsize


def iter_rows(table: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over the rows of an Arrow table or batch as tuples."""
    return zip(*(column.to_pylist() for column in table.columns))


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, _ROWS_PER_OUTPUT_BATCH)):
        yield _rows_to_batch(chunk, schema)


def _rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema,
    )
