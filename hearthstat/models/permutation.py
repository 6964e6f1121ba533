"""A permutation test of each place's correlation between housing completions and rent."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.domain import FINISHED, FIRST_YEAR, PLACE_KEYS, RENT
from hearthstat.functions.statistics import pearson
from hearthstat.models.paths import as_matrix
from hearthstat.operators.correlation import paired_years

# A permutation whose |r| is within this tolerance of the observed value counts as a tie.
_TIE_TOLERANCE = 1e-9


def permutation_test(
    yearly: DataFrame,
    start_year: int = FIRST_YEAR,
    min_pairs: int = 5,
    num_permutations: int = 2000,
) -> DataFrame:
    """Return the Pearson correlation ``r`` and its two-sided ``p_value`` for each place.

    The p-value is the fraction of seeded random permutations of the rents whose absolute
    correlation is at least |r|. The default ``num_permutations`` gives a standard error of at
    most 0.012.
    """
    sorted_pairs = F.array_sort(F.collect_list(F.struct("year", FINISHED, RENT)))
    places = (
        paired_years(yearly, start_year)
        .groupBy(*PLACE_KEYS)
        .agg(
            F.count("*").alias("n"),
            pearson(F.col(FINISHED), F.col(RENT)).alias("r"),
            *(sorted_pairs[name].alias(name) for name in (FINISHED, RENT)),
        )
        .where((F.col("n") >= min_pairs) & F.col("r").isNotNull())
    )

    def add_p_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["n"].to_numpy()
            for length in np.unique(lengths):
                length_group = batch.filter(lengths == length)
                completions = as_matrix(length_group[FINISHED])
                rents = as_matrix(length_group[RENT])
                p_values = _p_values(
                    completions, rents, _generate_permutations(length, num_permutations)
                )
                yield length_group.drop_columns([FINISHED, RENT]).append_column(
                    "p_value", p_values
                )

    schema = "area string, sub_area string, n bigint, r double, p_value double"
    return places.mapInArrow(add_p_values, schema)


def _generate_permutations(length: int, num_permutations: int) -> np.ndarray:
    """Return one permutation per row. The first is the identity, so p-values are never zero."""
    permutations = np.tile(np.arange(length), (num_permutations, 1))
    permutations[1:] = np.random.default_rng(length).permuted(permutations[1:], axis=1)
    return permutations


def _p_values(
    completions: np.ndarray, rents: np.ndarray, permutations: np.ndarray
) -> pa.Array:
    p_values = []
    for x, y in zip(_standardise_rows(completions), _standardise_rows(rents)):
        abs_correlations = np.abs(y[permutations] @ x)
        p_values.append(
            np.mean(abs_correlations >= abs_correlations[0] - _TIE_TOLERANCE)
        )
    return pa.array(p_values)


def _standardise_rows(matrix: np.ndarray) -> np.ndarray:
    """Normalise rows to zero mean and unit norm, so their dot products are correlations."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    centred = scaled - scaled.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)
