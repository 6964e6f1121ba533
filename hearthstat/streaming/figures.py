"""Tables maintained incrementally from the stream of figure updates.

Updates are applied no matter how late they arrive, so there is no watermark. The state is one
small row per cell, held in the RocksDB state store configured by ``session.build_session``. Each
micro-batch reads only the buckets of the affected places or days, and writes only the changed keys.
"""

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.domain import (
    CELL_KEYS,
    FINISHED,
    CONSTRUCTION_DATASETS,
    MEASURES,
    PLACE_KEYS,
    RENT,
    STARTED,
)
from hearthstat.operators import revisions
from hearthstat.operators.annual import yearly_figures, yearly_rent
from hearthstat.operators.inflation import adjust_yearly_rent, yearly_rates
from hearthstat.operators.panels import is_annual, union_all
from hearthstat.sources.scratch import stage
from hearthstat.sources.upserts import UpsertTable
from hearthstat.streaming.job import StreamJob

_PLACE_YEAR_SCHEMA = "area string, sub_area string, year int"
_SEEN_UPDATES_SCHEMA = "published_on date, update_id bigint"
_DAILY_COUNTS_SCHEMA = (
    "dataset string, published_on date, updates bigint, withdrawals bigint, late bigint,"
    " last_received timestamp_ntz"
)


def current_figures(updates: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains the latest figure for each cell, excluding withdrawn cells."""
    columns = [*CELL_KEYS, "figure", "update_id", "published_at"]
    return _upsert_aggregate(
        revisions.get_latest_updates(updates),
        folder,
        CELL_KEYS,
        columns,
        F.col("withdrawn"),
    )


def revision_alerts(
    updates: DataFrame, folder: str, threshold: float = 0.1
) -> StreamJob:
    """Build a job that flags cells revised by more than ``threshold`` since their first release.

    An alert is cleared when a later revision or a late-arriving first release invalidates it.
    """
    releases = revisions.first_and_last_figures(updates)
    is_cleared = ~revisions.is_large_revision(threshold)
    return _upsert_aggregate(releases, folder, CELL_KEYS, releases.columns, is_cleared)


def daily_update_counts(updates: DataFrame, folder: str) -> StreamJob:
    """Build a job that counts updates, withdrawals and late arrivals by dataset and publication date.

    The job uses no Spark state store. Processed update IDs are stored by publication date for
    deduplication. A duplicate has the same date as its original, so each batch only needs to look
    up its own dates.
    """
    spark = updates.sparkSession
    date_col = "published_on"
    counts = UpsertTable(
        spark,
        posixpath.join(folder, "table"),
        revisions.FEED_DAY_KEYS,
        _DAILY_COUNTS_SCHEMA,
        [date_col],
    )
    seen_ids = UpsertTable(
        spark,
        posixpath.join(folder, "seen"),
        [date_col, "update_id"],
        _SEEN_UPDATES_SCHEMA,
        [date_col],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = stage(revisions.deduplicate_deliveries(batch_df))
        new_updates = stage(
            deduplicated.join(
                seen_ids.read(deduplicated.select(*seen_ids.keys)),
                seen_ids.keys,
                "anti",
            )
        )
        existing_counts = counts.read(new_updates.select(*counts.keys).distinct())
        # Commit the counts first, so a retry between the two writes still treats its IDs as new.
        counts.upsert(
            batch_id, revisions.daily_counts(union_all([existing_counts, new_updates]))
        )
        seen_ids.upsert(batch_id, new_updates)

    return StreamJob(folder, updates, write_batch, counts.read)


def annual_homes(updates: DataFrame, folder: str) -> StreamJob:
    """Build a job that computes yearly homes started and finished, and their gap, from live cells."""

    def compute_totals(cells: DataFrame) -> DataFrame:
        yearly = yearly_figures(
            {
                dataset: _select_panel(cells, dataset)
                for dataset in CONSTRUCTION_DATASETS
            }
        )
        return yearly.withColumn("gap", F.col(STARTED) - F.col(FINISHED))

    schema = f"{_PLACE_YEAR_SCHEMA}, started bigint, finished bigint, gap bigint"
    return _recompute_places(
        updates.where(F.col("dataset").isin(*CONSTRUCTION_DATASETS)),
        folder,
        schema,
        compute_totals,
    )


def adjusted_rent(updates: DataFrame, folder: str, index: DataFrame) -> StreamJob:
    """Build a job that adjusts rents for inflation. A revised rent also updates the next year."""
    rates = yearly_rates(index)

    def adjust_rents(cells: DataFrame) -> DataFrame:
        return adjust_yearly_rent(yearly_rent(_select_panel(cells, RENT)), rates)

    annual_rents = updates.where((F.col("dataset") == RENT) & is_annual())
    schema = f"{_PLACE_YEAR_SCHEMA}, amount double, adjusted_price double"
    return _recompute_places(annual_rents, folder, schema, adjust_rents)


def _upsert_aggregate(
    aggregate: DataFrame,
    folder: str,
    keys: Sequence[str],
    columns: Sequence[str],
    remove: Column | None = None,
) -> StreamJob:
    """Upsert a streaming aggregate into ``<folder>/table``, deleting rows that match ``remove``."""
    schema = aggregate.select(*columns).schema.toNullable().toDDL()
    table = UpsertTable(
        aggregate.sparkSession, posixpath.join(folder, "table"), keys, schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, batch_df, remove)

    return StreamJob(folder, aggregate, write_batch, table.read)


def _recompute_places(
    updates: DataFrame,
    folder: str,
    schema: str,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Maintain ``<folder>/table`` by applying a per-place ``transform`` to the live cells.

    Spark cannot chain streaming aggregations in update mode. The live cells are therefore stored
    in their own table, from which each batch recomputes the affected places.
    """
    spark = updates.sparkSession
    cell_schema = ", ".join(f"{name} string" for name in (*CELL_KEYS, "figure"))
    cells = UpsertTable(
        spark, posixpath.join(folder, "cells"), CELL_KEYS, cell_schema, PLACE_KEYS
    )
    table = UpsertTable(spark, posixpath.join(folder, "table"), PLACE_KEYS, schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_cells = cells.upsert(batch_id, batch_df, remove=F.col("withdrawn"))
        affected_places = changed_cells.select(*PLACE_KEYS).distinct()
        table.replace(
            batch_id, affected_places, transform(cells.read(matching=affected_places))
        )

    return StreamJob(
        folder, revisions.get_latest_updates(updates), write_batch, table.read
    )


def _select_panel(cells: DataFrame, dataset: str) -> DataFrame:
    return cells.where(F.col("dataset") == dataset).withColumnRenamed(
        "figure", MEASURES[dataset]
    )
