"""Reports on published updates, and incremental maintenance of inflation-adjusted rents."""

import posixpath
from collections.abc import Sequence
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.domain import CELL_KEYS, PLACE_KEYS, RENT
from hearthstat.operators import revisions
from hearthstat.operators.annual import annual_rent
from hearthstat.operators.inflation import adjust_for_inflation
from hearthstat.operators.panels import is_annual, all_not_null
from hearthstat.plans import gold
from hearthstat.sources import versions
from hearthstat.sources.inputs import SCHEMAS, read_input
from hearthstat.sources.lake import Lake
from hearthstat.sources.scratch import checkpoint_reliably, stage
from hearthstat.sources.tables import TableError
from hearthstat.sources.upserts import UpsertTable

# Default as-of timestamp (UTC) separating updates already received from later arrivals.
CUT_OFF = datetime(2025, 3, 1)

_GENERATIONS_DIR = "incremental"
_LATEST_UPDATES_SCHEMA = (
    "dataset string, area string, sub_area string, year string, quarter string,"
    " published_at timestamp_ntz, update_id bigint, withdrawn boolean, figure string"
)


def figure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every published figure, with validity intervals (SCD Type 2).

    Updates are applied in publication order. An update that leaves the figure unchanged does not
    create a new version. The current version has a null ``valid_to``.
    """
    return revisions.version_history(read_input(spark, data_dir, "figure_updates"))


def figures_as_of(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Return the published figures as of the cut-off, alongside their latest values.

    Use this to reproduce an earlier report: the snapshot only includes updates received before
    the cut-off. ``outcome`` is 'same', 'revised' or 'withdrawn'.
    """
    return revisions.get_figures_as_of(
        read_input(spark, data_dir, "figure_updates"), cut_off
    )


def revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias of initially published figures per dataset and reference year.

    Compares each cell's first and last parseable figures in the updates. ``large`` counts changes
    above 10%. ``bias`` is the mean change relative to the larger of the two figures, so a
    misplaced decimal point cannot dominate it. It is positive when the initial figures were too
    low. Unparseable years are grouped under a null year.
    """
    return revisions.revision_summary(read_input(spark, data_dir, "figure_updates"))


def incremental_adjusted_rent(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Write inflation-adjusted rents, then apply the updates in two batches split at the cut-off.

    Each batch recomputes only the affected places, and the result matches a full recompute over
    the merged panel. Every run creates a new generation under ``root``, isolated from previous
    runs. Use ``revise_adjusted_rent`` to apply further batches.
    """
    adjusted_rents = AdjustedRents.start(
        Lake(spark, root),
        read_input(spark, data_dir, "rent_prices"),
        read_input(spark, data_dir, "consumer_index"),
    )
    updates = read_input(spark, data_dir, "figure_updates")
    adjusted_rents.apply(updates.where(revisions.received_before(cut_off)))
    adjusted_rents.apply(updates.where(~revisions.received_before(cut_off)))
    return adjusted_rents.table.read()


def revise_adjusted_rent(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Apply the updates in ``data_dir`` as a new batch to the adjusted rents under ``root``."""
    adjusted_rents = AdjustedRents.resume(Lake(spark, root))
    adjusted_rents.apply(read_input(spark, data_dir, "figure_updates"))
    return adjusted_rents.table.read()


class AdjustedRents:
    """One generation of the inflation-adjusted rent table, stored together with its inputs.

    Each generation snapshots the annual rents and the index, so reloading either source cannot
    leave it inconsistent. Rents, latest updates and results are all bucketed by place, and a batch
    reads only the affected buckets.
    """

    def __init__(self, spark: SparkSession, generation_dir: str):
        def open_table(name: str, keys: Sequence[str], schema: str) -> UpsertTable:
            return UpsertTable(
                spark, posixpath.join(generation_dir, name), keys, schema, PLACE_KEYS
            )

        self.lake = Lake(spark, generation_dir)
        self.panel = open_table("annual_rows", PLACE_KEYS, SCHEMAS["rent_prices"])
        self.winners = open_table("winners", CELL_KEYS, _LATEST_UPDATES_SCHEMA)
        self.table = open_table(
            "adjusted_rent", PLACE_KEYS, gold.TABLES["inflation_adjusted_rent"]
        )

    @classmethod
    def start(cls, lake: Lake, panel: DataFrame, index: DataFrame) -> Self:
        """Create and publish a new generation with an initial load of the raw rent ``panel``."""
        generation_dir = versions.begin(lake.spark, lake.path(_GENERATIONS_DIR))
        generation = cls(lake.spark, generation_dir)
        generation.lake.store({"index": lambda: index})
        generation.panel.upsert(0, panel.where(is_annual() & all_not_null(*PLACE_KEYS)))
        generation.table.upsert(0, generation._adjust(generation.panel.read()))
        versions.publish(lake.spark, generation_dir)
        return generation

    @classmethod
    def resume(cls, lake: Lake) -> Self:
        """Open the latest generation whose initial load completed."""
        generations = versions.published(lake.spark, lake.path(_GENERATIONS_DIR))
        if not generations:
            raise TableError(f"There are no adjusted rents under {lake.root}")
        return cls(lake.spark, generations[-1])

    def apply(self, updates: DataFrame) -> None:
        """Recompute and replace the rows of places whose annual rents are affected by ``updates``.

        An update is applied only if it was published after its cell's latest stored update, so
        stale updates are ignored and replaying a batch is a no-op. ``winners`` is written last;
        to recover from a failure, retry the same batch.
        """
        annual_updates = updates.where((F.col("dataset") == RENT) & is_annual())
        incoming = stage(revisions.get_latest_updates(annual_updates))
        existing = self.winners.read(incoming.select(*PLACE_KEYS).distinct())
        latest = stage(revisions.get_latest_updates(incoming.unionByName(existing)))
        new_updates = stage(
            latest.join(existing, [*CELL_KEYS, *revisions.PUBLICATION_ORDER], "anti")
        )
        if new_updates.isEmpty():
            return
        affected_places = new_updates.select(*PLACE_KEYS).distinct()
        merged = revisions.merge_updates(
            self.panel.read(affected_places),
            latest.join(affected_places, list(PLACE_KEYS), "semi"),
            RENT,
        )
        self.table.replace(
            self.table.next_batch(),
            affected_places,
            self._adjust(checkpoint_reliably(merged)),
        )
        self.winners.upsert(self.winners.next_batch(), new_updates)

    def _adjust(self, panel: DataFrame) -> DataFrame:
        index = self.lake.read("index", SCHEMAS["consumer_index"])
        return adjust_for_inflation(annual_rent(panel), index)
