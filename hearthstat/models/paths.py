"""Per-place rent vectors, and Arrow/NumPy helpers for processing them on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.domain import FIRST_YEAR, LAST_YEAR, PLACE_KEYS


def log_rent_vectors(
    rents: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Return ``log_rents`` per place: ln(rent) for each year from start to end, null if missing."""
    year = F.col("year")
    log_rents = [
        F.ln(F.max(F.when(year == y, F.col("rent")))) for y in range(start, end + 1)
    ]
    rents_in_range = rents.where(year.between(start, end))
    return rents_in_range.groupBy(*PLACE_KEYS).agg(
        F.array(*log_rents).alias("log_rents")
    )


def rent_paths(
    rents: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Return the ``path`` of yearly changes in ln(rent) for places with a rent in every year."""
    log_rents = F.col("log_rents")
    changes = [log_rents[step + 1] - log_rents[step] for step in range(end - start)]
    complete_vectors = log_rent_vectors(rents, start, end).where(
        F.forall(log_rents, F.isnotnull)
    )
    return complete_vectors.select(*PLACE_KEYS, F.array(*changes).alias("path"))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, one row per array. Nulls become NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``as_matrix``."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))


def sum_over_batches(
    df: DataFrame,
    partial_sum: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``partial_sum`` to each record batch and sum the resulting arrays of fixed ``shape``.

    Partition totals are combined in a shuffle, so only the final array is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(partial_sum, batches), np.zeros(shape))
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partition_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    totals = partition_sums.groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return np.array([value for _, value in sorted(totals)] or np.zeros(shape)).reshape(
        shape
    )
