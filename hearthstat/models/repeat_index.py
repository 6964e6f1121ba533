"""A repeat-rent index for each city or county, estimated from rent changes within its places.

A simple mean has composition bias: it shifts whenever an expensive or cheap place starts or stops
reporting. Here each place is compared only with its own previous rent, and the index is the
least-squares fit to those changes (Bailey, Muth and Nourse, 1963).

The fit needs only the count and sum of the changes for each pair of quarters. These are aggregated
before the shuffle, so a parent's task size depends on its number of quarters, not of places.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.domain import PLACE_KEYS, QUARTERS
from hearthstat.functions.years import MAX_YEARS, year_as_long
from hearthstat.operators.geography import get_place_parents
from hearthstat.operators.panels import (
    cast_panel_with_valid_year,
    is_quarterly,
    all_not_null,
)

_QUARTERS_PER_YEAR = len(QUARTERS)
_FIT_SCHEMA = "period array<bigint>, pairs array<bigint>, level array<double>"


def repeat_rent_indexes(panel: DataFrame, places: DataFrame) -> DataFrame:
    """Return the ``rent_index`` and number of ``pairs`` starting or ending in each parent's quarters.

    The index is 100 in the base period, the parent's earliest paired quarter. Quarters not
    connected to the base period by a chain of pairs are not comparable and are omitted.
    """
    period = year_as_long() * _QUARTERS_PER_YEAR + F.col("quarter").cast("int") - 1
    rents = (
        cast_panel_with_valid_year(panel.where(is_quarterly()))
        .where(F.col("amount") > 0)
        .groupBy(*PLACE_KEYS, period.alias("end"))
        .agg(F.ln(F.max("amount")).alias("log_rent"))
    )
    place_window = Window.partitionBy(*PLACE_KEYS).orderBy("end")
    pairs = rents.withColumns(
        {
            "start": F.lag("end").over(place_window),
            "change": F.col("log_rent") - F.lag("log_rent").over(place_window),
        }
    ).where(all_not_null("start"))
    links = F.sort_array(F.collect_list(F.struct("start", "end", "count", "change")))
    parent_links = (
        pairs.join(get_place_parents(places), list(PLACE_KEYS))
        .groupBy("parent.area", "parent.sub_area", "start", "end")
        .agg(F.count("*").alias("count"), F.sum("change").alias("change"))
        .groupBy(*PLACE_KEYS)
        .agg(links.alias("links"))
    )
    fitted = parent_links.mapInArrow(
        _fit_parents, f"area string, sub_area string, {_FIT_SCHEMA}"
    )
    return fitted.select(
        *PLACE_KEYS, F.inline(F.arrays_zip("period", "pairs", "level"))
    ).select(
        *PLACE_KEYS,
        F.floor(F.col("period") / _QUARTERS_PER_YEAR).cast("int").alias("year"),
        (F.pmod("period", _QUARTERS_PER_YEAR) + 1).cast("int").alias("quarter"),
        "pairs",
        (100 * F.exp("level")).alias("rent_index"),
    )


def _fit_parents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fits = [
            _fit_log_index(*(field.to_numpy() for field in links.values.flatten()))
            for links in batch["links"]
        ]
        columns = [
            *(batch[name] for name in PLACE_KEYS),
            *map(pa.array, zip(*fits, strict=True)),
        ]
        yield pa.record_batch(columns, [*PLACE_KEYS, "period", "pairs", "level"])


def _fit_log_index(
    starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, changes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the periods connected to the base period, their pair counts and their log index."""
    periods, period_indices = np.unique(
        np.concatenate([starts, ends]), return_inverse=True
    )
    if len(periods) > MAX_YEARS * _QUARTERS_PER_YEAR:
        raise ValueError(
            f"One parent's rents span more than {MAX_YEARS} different years"
        )
    start_idx, end_idx = np.split(period_indices, 2)
    weights = np.zeros((len(periods), len(periods)))
    weights[start_idx, end_idx] = weights[end_idx, start_idx] = counts
    pair_counts = weights.sum(axis=1)

    connected = np.zeros(len(periods), bool)
    frontier = np.arange(len(periods)) == 0
    while frontier.any():
        connected |= frontier
        frontier = weights[frontier].any(axis=0) & ~connected

    # Solve the normal equations with the base period's log index fixed at zero.
    free_idx = np.flatnonzero(connected)[1:]
    net_changes = np.bincount(end_idx, changes, len(periods)) - np.bincount(
        start_idx, changes, len(periods)
    )
    log_index = np.linalg.solve(
        np.diag(pair_counts[free_idx]) - weights[np.ix_(free_idx, free_idx)],
        net_changes[free_idx],
    )
    return (
        periods[connected],
        pair_counts[connected].astype(np.int64),
        np.append(0.0, log_index),
    )
