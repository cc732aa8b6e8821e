"""Helpers for running NumPy code over Spark partitions in chunks of bounded size.

Spark strings can contain arbitrary bytes, but Arrow and Python require valid UTF-8. Invalid
sequences in the text are replaced with U+FFFD first, so one malformed document cannot fail a job.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.arrays import sizes_to_offsets, is_run_start

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Sized so a chunk and its derived arrays fit in the CPU cache. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 512
# Partial sums are shuffled in slices of this many values to spread the reduction across tasks.
SLICE_VALUES = 1024


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices that cover ``texts`` without splitting any individual text."""
    offsets = sizes_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + CHUNK_BYTES // CHUNK_ROWS
    )
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    func: Callable[[pa.Array], Columns], schema: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one struct of ``schema`` per input text."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts[chunk_slice]), arrow_schema)
            for chunk_slice in iter_chunk_slices(texts)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return arrow_udf(apply, StructType.fromDDL(schema))(_to_valid_utf8(text))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of a DataFrame with a ``text`` column."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_batch_chunks(batches, max_bytes):
            yield _to_record_batch(func(chunk), arrow_schema)

    return _with_valid_utf8_text(df).mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for limiting group size.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch. Grouping keys
    must be numeric and non-null.
    """
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        for group in _iter_groups(batches, keys):
            results.append(_to_record_batch(func(group), arrow_schema))
            n_rows += results[-1].num_rows + 1
            if n_rows >= CHUNK_ROWS:
                yield pa.concat_batches(results)
                results, n_rows = [], 0
        if results:
            yield pa.concat_batches(results)

    grouped = _with_valid_utf8_text(df).repartition(*keys).sortWithinPartitions(*keys)
    return grouped.mapInArrow(process_partition, schema)


def sum_over_chunks(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.int64,
) -> np.ndarray:
    """Sum over ``df`` into an array of fixed ``shape``; ``accumulate`` adds each chunk in place."""
    schema = "start long, values binary"
    arrow_schema = _ddl_to_arrow_schema(schema)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for chunk in _iter_batch_chunks(batches, CHUNK_BYTES):
            accumulate(total, chunk)
        flat = total.ravel()
        starts = [
            offset
            for offset in range(0, flat.size, SLICE_VALUES)
            if flat[offset:][:SLICE_VALUES].any()
        ]
        values = [flat[offset:][:SLICE_VALUES].tobytes() for offset in starts]
        yield _to_record_batch({"start": starts, "values": values}, arrow_schema)

    sums = _sum_slices(
        _with_valid_utf8_text(df).mapInArrow(compute_partial_sums, schema),
        schema,
        dtype,
    )
    result = np.zeros(shape, dtype)
    for start, values in sums.collect():
        result.ravel()[start : start + SLICE_VALUES] = np.frombuffer(values, dtype)
    return result


def _sum_slices(slices: DataFrame, schema: str, dtype: type) -> DataFrame:
    """Sum slices by start offset incrementally, so memory does not grow with upstream task count."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                totals[start] = totals.get(start, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                )
        values = [total.tobytes() for total in totals.values()]
        yield _to_record_batch({"start": list(totals), "values": values}, arrow_schema)

    return slices.repartition("start").mapInArrow(merge_partial_sums, schema)


def _to_valid_utf8(text: Column | str) -> Column:
    text = col(text) if isinstance(text, str) else text
    return make_valid_utf8(text.cast("string"))


def _with_valid_utf8_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", _to_valid_utf8("text")) if "text" in df.columns else df


def _iter_batch_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "text" in batch.schema.names:
            yield from (
                batch[chunk_slice]
                for chunk_slice in iter_chunk_slices(batch["text"], max_bytes)
            )
        else:
            yield from (
                batch.slice(offset, CHUNK_ROWS)
                for offset in range(0, len(batch), CHUNK_ROWS)
            )


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Yield one Arrow table per group from batches sorted by ``keys``."""
    group_batches, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        group_starts = np.flatnonzero(
            np.any([is_run_start(column) for column in key_columns], axis=0)
        )
        for start, stop in pairwise([*group_starts, len(batch)]):
            key = [column[start] for column in key_columns]
            if group_batches and key != current_key:
                yield pa.Table.from_batches(group_batches)
                group_batches = []
            group_batches.append(batch[start:stop])
            current_key = key
    if group_batches:
        yield pa.Table.from_batches(group_batches)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )
