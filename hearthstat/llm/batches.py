"""Helpers for processing Arrow batches of text inside tasks, in slices of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthstat.llm.columns import unique_column_name

SLICE_BYTES = 2 << 20

_ROW_OVERHEAD = 64
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a text batch can reach 64 MB, and uses several times that outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, SLICE_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``column``, plus at most one row."""
    for batch in batches:
        if len(batch):
            row_sizes = (
                pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_OVERHEAD
            )
            offsets = counts_to_offsets(row_sizes)
            slice_ids = (
                offsets[:-1] * max(1, round(offsets[-1] / target_bytes)) // offsets[-1]
            )
            for start, end in pairwise(find_run_offsets(slice_ids)):
                yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def add_columns(
    docs: DataFrame,
    compute_fn: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    schema: str,
) -> DataFrame:
    """Return ``docs`` with the columns that ``compute_fn`` produces for each batch slice.

    As with ``withColumns``, an existing column of the same name is replaced and keeps its position.
    """
    limit_batch_bytes(docs.sparkSession)
    # Alias column names containing a dot or backtick, which Spark misparses in ``mapInArrow``.
    unsafe_names = [name for name in docs.columns if "." in name or "`" in name]
    aliases = {
        name: unique_column_name(docs, f"column{i}")
        for i, name in enumerate(unsafe_names)
    }
    docs = docs.withColumnsRenamed(aliases)
    added_schema = StructType.fromDDL(schema)
    fields = {field.name.lower(): field for field in [*docs.schema, *added_schema]}
    names = [field.name for field in fields.values()]
    added_names = added_schema.names

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            computed = dict(zip(added_names, compute_fn(batch), strict=True))
            yield pa.record_batch(
                [computed[n] if n in computed else batch[n] for n in names], names
            )

    result_df = docs.mapInArrow(extend_batches, StructType(list(fields.values())))
    return result_df.withColumnsRenamed(
        {alias: name for name, alias in aliases.items()}
    )


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of ``values`` between consecutive ``offsets`` into one binary value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def from_binary(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and run offsets. Inverse of ``to_binary``."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
