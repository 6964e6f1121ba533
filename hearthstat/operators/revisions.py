"""Cell-level updates from the statistics office: corrections, new figures and withdrawals.

A cell's updates are applied in publication order, regardless of late or duplicate delivery.
``get_latest_updates``, ``get_latest_rate_updates`` and ``first_and_last_figures`` also support
streaming DataFrames.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.domain import CELL_KEYS, GENERAL_SERIES, MEASURES
from hearthstat.functions.numbers import to_double, to_year
from hearthstat.operators.exclusion import anti_join_keys
from hearthstat.operators.groups import SkewAwareGroups
from hearthstat.operators.panels import all_not_null
from hearthstat.sources.scratch import stage

PUBLICATION_ORDER = ("published_at", "update_id")
MONTH_KEYS = ("year", "month")
FEED_DAY_KEYS = ("dataset", "published_on")

# A revision must exceed its threshold by more than floating-point error.
_TOLERANCE = 1e-6


def received_before(cutoff: datetime) -> Column:
    """Check whether an update was received before ``cutoff``, a naive UTC datetime."""
    return F.col("received_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def get_latest_updates(
    updates: DataFrame, keys: Sequence[str] = CELL_KEYS
) -> DataFrame:
    """Return the latest published update per cell.

    Withdrawals are kept as tombstones so that older updates cannot restore a cell.
    """
    latest = (
        updates.where(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.max(_update_struct()).alias("winner"))
    )
    return latest.select(*keys, "winner.*")


def merge_updates(
    panel: DataFrame, updates: DataFrame, dataset: str, reread: bool = False
) -> DataFrame:
    """Upsert one row per updated cell into a raw panel, and delete withdrawn cells.

    Pass ``reread`` if the result will be read several times.
    """
    # The code comes first because sorting is only fast with a high-cardinality leading column.
    merge_keys = ["sub_area", "area", "year", "quarter"]
    latest = get_latest_updates(updates.where(F.col("dataset") == dataset), merge_keys)
    # Staged updates are broadcast if small enough. Otherwise they get their own shuffle before
    # the join, which lets AQE split cells that are skewed in the stored panel.
    changes = stage(
        latest.select(
            *merge_keys, F.col("figure").alias(MEASURES[dataset]), "withdrawn"
        )
    )
    unchanged = anti_join_keys(panel, changes, merge_keys, reread).select(
        *panel.columns
    )
    return unchanged.unionByName(changes.where(~F.col("withdrawn")).drop("withdrawn"))


def get_latest_rate_updates(
    updates: DataFrame, series: str = GENERAL_SERIES
) -> DataFrame:
    """Return the latest published update per month for one price series, including withdrawals."""
    latest = F.max(F.struct(*PUBLICATION_ORDER, "withdrawn", "value")).alias("winner")
    series_updates = updates.where(
        (F.col("series") == series) & all_not_null(*MONTH_KEYS)
    )
    return (
        series_updates.groupBy(*MONTH_KEYS).agg(latest).select(*MONTH_KEYS, "winner.*")
    )


def apply_rate_updates(index: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert one row per updated month into a price index, and delete withdrawn months."""
    upserts = latest_updates.where(~F.col("withdrawn")).select(*MONTH_KEYS, "value")
    return index.join(latest_updates, list(MONTH_KEYS), "anti").unionByName(upserts)


def version_history(updates: DataFrame) -> DataFrame:
    """Return one row per update that changed its cell, with its validity interval (SCD Type 2)."""
    withdrawn = F.col("withdrawn")
    state = F.struct(F.when(~withdrawn, F.col("figure")).alias("figure"), withdrawn)
    states = updates.where(all_not_null(*CELL_KEYS)).select(
        *CELL_KEYS, *PUBLICATION_ORDER, state.alias("state")
    )
    # A duplicate delivery sorts next to its original and has the same state, so it is dropped too.
    versions = (
        SkewAwareGroups.of(states, CELL_KEYS)
        .lag("state", PUBLICATION_ORDER, "state_before")
        .where(~F.col("state").eqNullSafe(F.col("state_before")))
        .row_number(PUBLICATION_ORDER, "version")
        .lead("published_at", PUBLICATION_ORDER, "valid_to")
        .rows()
    )
    return versions.select(
        "update_id",
        *CELL_KEYS,
        F.col("version").cast("int"),
        "state.*",
        F.col("published_at").alias("valid_from"),
        "valid_to",
    )


def get_figures_as_of(updates: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the figures known as of ``cutoff``, with their current values and revision status."""
    historical, current = F.col("then"), F.col("now")
    outcome = (
        F.when(current["withdrawn"], "withdrawn")
        .when(historical["figure"].eqNullSafe(current["figure"]), "same")
        .otherwise("revised")
    )
    return (
        updates.where(all_not_null(*CELL_KEYS))
        .groupBy(*CELL_KEYS)
        .agg(
            F.max(F.when(received_before(cutoff), _update_struct())).alias("then"),
            F.max(_update_struct()).alias("now"),
        )
        .where(~historical["withdrawn"])
        .select(
            *CELL_KEYS,
            historical["figure"].alias("figure_then"),
            F.when(~current["withdrawn"], current["figure"]).alias("figure_now"),
            outcome.alias("outcome"),
        )
    )


def first_and_last_figures(updates: DataFrame) -> DataFrame:
    """Return each cell's first and last numeric figure, and when the last one was published."""
    release = F.struct(*PUBLICATION_ORDER, "number")
    first, last = F.min(release), F.max(release)
    return (
        updates.withColumn("number", to_double(F.col("figure")))
        .where(all_not_null(*CELL_KEYS, "number") & ~F.col("withdrawn"))
        .groupBy(*CELL_KEYS)
        .agg(
            first["number"].alias("first_figure"),
            last["number"].alias("last_figure"),
            last["published_at"].alias("revised_at"),
        )
    )


def is_large_revision(threshold: float = 0.1) -> Column:
    """Check whether the absolute relative change from first to last exceeds ``threshold``."""
    first = F.col("first_figure")
    last = F.col("last_figure")
    return F.abs(last - first) - F.abs(first) * threshold > _TOLERANCE


def revision_summary(updates: DataFrame) -> DataFrame:
    """Summarise the changes between cells' first and last figures, per dataset and year."""
    first = F.col("first_figure")
    last = F.col("last_figure")
    max_abs = F.greatest(F.abs(first), F.abs(last))
    relative_change = F.when(last == first, 0.0).otherwise(
        last / max_abs - first / max_abs
    )
    return (
        first_and_last_figures(updates)
        .groupBy("dataset", to_year(F.col("year")).alias("year"))
        .agg(
            F.count("*").alias("cells"),
            F.count_if(last > first).alias("raised"),
            F.count_if(last < first).alias("lowered"),
            F.count_if(is_large_revision()).alias("large"),
            F.avg(relative_change).alias("bias"),
        )
    )


def deduplicate_deliveries(updates: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Deduplicate updates and add counters to be summed per dataset and publication date.

    Duplicates are combined before the shuffle, so a frequently repeated ID cannot cause skew.
    """
    deadline = F.col("published_at") + F.make_dt_interval(hours=F.lit(late_after_hours))
    return updates.select(
        "update_id",
        "dataset",
        F.to_date("published_at").alias("published_on"),
        F.lit(1).cast("long").alias("updates"),
        F.col("withdrawn").cast("long").alias("withdrawals"),
        (F.col("received_at") > deadline).cast("long").alias("late"),
        F.col("received_at").alias("last_received"),
    ).distinct()


def daily_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum the output of ``deduplicate_deliveries`` and any earlier counts per dataset and day."""
    sums = [F.sum(name).alias(name) for name in ("updates", "withdrawals", "late")]
    return partial_counts.groupBy(*FEED_DAY_KEYS).agg(
        *sums, F.max("last_received").alias("last_received")
    )


def _update_struct() -> Column:
    """Return an update as a struct that sorts in publication order."""
    return F.struct(*PUBLICATION_ORDER, "withdrawn", "figure")
