"""Gold layer releases: complete, versioned snapshots that are immutable once published.

Each release is stored in ``<root>/releases/<number>`` with its silver, gold and summary tables.
Publishing is atomic: readers see either the previous release or the new one, never a mix.
"""

import posixpath
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.domain import DATASETS, INDEX, PLACE_KEYS
from hearthstat.operators.exclusion import KeyBloomFilter
from hearthstat.operators.panels import all_not_null, union_all
from hearthstat.operators.revisions import (
    apply_rate_updates,
    merge_updates,
    get_latest_rate_updates,
)
from hearthstat.plans import gold, silver
from hearthstat.sources import versions
from hearthstat.sources.inputs import read_input
from hearthstat.sources.lake import Lake, run_concurrently
from hearthstat.sources.scratch import stage
from hearthstat.sources.tables import TableError

SUMMARY_SCHEMA = (
    "area string, sub_area string, mean_before double, mean_after double, r double,"
    " compared bigint, above bigint"
)

# Differences within this tolerance are treated as floating-point noise, not as changes.
_TOLERANCE = 1e-6

# An incremental rebuild copies the updated places' rows, so it only pays off for a minority.
_MAX_UPDATED_FRACTION = 1 / 3


def gold_release_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish gold releases before and after all revisions, and return the changed metrics.

    See ``release_changes`` for the output format. The input tables are not modified.
    """
    root = Lake(spark, root).root
    publish_release(spark, data_dir, root)
    publish_release(
        spark, data_dir, root, revised=True, unrevised=list_releases(spark, root)[-1]
    )
    return release_changes(spark, root)


def publish_release(
    spark: SparkSession,
    data_dir: str,
    root: str,
    revised: bool = False,
    *,
    unrevised: Lake | None = None,
) -> DataFrame:
    """Publish a new release from the raw tables, and return its summary.

    With ``revised``, all figure and index updates are applied first. If the job fails, the previous
    release remains current. Python callers can pass an ``unrevised`` release built from the same
    raw tables to reuse its results for places without updates instead of recomputing them.
    """
    raw = silver.read_raw(spark, data_dir)
    release = Lake(spark, versions.begin(spark, posixpath.join(root, "releases")))
    place_filter = (
        _build_updated_places_filter(unrevised, data_dir)
        if revised and unrevised
        else None
    )
    if place_filter is None:
        silver.build(
            release, _apply_revisions(raw, spark, data_dir) if revised else raw
        )
        gold.build(release)
    else:
        _amend_release(release, unrevised, place_filter, raw, data_dir)
    release.store({"summary": partial(gold.summarise, release)})
    versions.publish(spark, release.root)
    return release.read("summary", SUMMARY_SCHEMA)


def release_changes(spark: SparkSession, root: str) -> DataFrame:
    """Return the summary metrics that differ between the current and previous releases.

    Returns one row per place and ``measure``. ``old_value`` or ``new_value`` is null if the metric
    is missing from that release.
    """
    releases = list_releases(spark, root)
    if len(releases) < 2:
        raise TableError(f"There are no two releases to compare under {root}")
    value_columns = ["old_value", "new_value"]
    abs_diff = F.abs(F.col("new_value") - F.col("old_value"))
    return (
        union_all(map(_unpivot_summary, releases[-2:], value_columns))
        .groupBy(*PLACE_KEYS, "measure")
        .agg(*(F.max(column).alias(column) for column in value_columns))
        .where(abs_diff.isNull() | (abs_diff > _TOLERANCE))
    )


def list_releases(spark: SparkSession, root: str) -> list[Lake]:
    """Return the published releases, oldest first. Use ``gold.read`` to read their tables."""
    release_dirs = versions.published(spark, posixpath.join(root, "releases"))
    return [Lake(spark, release_dir) for release_dir in release_dirs]


def _build_updated_places_filter(
    unrevised: Lake, data_dir: str
) -> KeyBloomFilter | None:
    """Return a Bloom filter of places with figure updates, or None if their share is too large."""
    figure_updates = read_input(unrevised.spark, data_dir, "figure_updates")
    places = stage(
        figure_updates.where(all_not_null(*PLACE_KEYS)).select(*PLACE_KEYS).distinct()
    )
    place_count = places.count()
    if (
        place_count
        > _MAX_UPDATED_FRACTION * unrevised.read("summary", SUMMARY_SCHEMA).count()
    ):
        return None
    return KeyBloomFilter.of(places, PLACE_KEYS, place_count)


def _amend_release(
    release: Lake,
    unrevised: Lake,
    place_filter: KeyBloomFilter,
    raw: Mapping[str, DataFrame],
    data_dir: str,
) -> None:
    """Write all silver and gold tables, scanning each raw panel once for the updated places."""
    spark = release.spark

    def stage_panels(panels: Iterable[DataFrame]) -> dict[str, DataFrame]:
        staged = run_concurrently(spark, [partial(stage, panel) for panel in panels])
        return dict(zip(DATASETS, staged, strict=True))

    # Stage the inputs because the merge and the silver build both read them several times.
    stale_panels = stage_panels(place_filter.matched(raw[name]) for name in DATASETS)
    revised = _apply_revisions({**raw, **stale_panels}, spark, data_dir, reread=False)
    amendment = silver.Amendment(unrevised, place_filter, rebuilt=Lake(spark))
    silver.build(amendment.rebuilt, stage_panels(revised[name] for name in DATASETS))
    silver.build(release, {INDEX: revised[INDEX]})
    silver.amend(release, amendment)
    gold.build(release, amendment)


def _apply_revisions(
    raw: Mapping[str, DataFrame],
    spark: SparkSession,
    data_dir: str,
    reread: bool = True,
) -> dict[str, DataFrame]:
    figure_updates = read_input(spark, data_dir, "figure_updates")
    rate_updates = get_latest_rate_updates(read_input(spark, data_dir, "index_updates"))
    merges = [
        partial(merge_updates, raw[name], figure_updates, name, reread=reread)
        for name in DATASETS
    ]
    panels = dict(zip(DATASETS, run_concurrently(spark, merges), strict=True))
    return {**panels, INDEX: apply_rate_updates(raw[INDEX], rate_updates)}


def _unpivot_summary(release: Lake, name: str) -> DataFrame:
    """Unpivot a release's summary to one row per place and non-null metric."""
    summary = release.read("summary", SUMMARY_SCHEMA)
    return summary.unpivot(list(PLACE_KEYS), None, "measure", name).where(
        F.col(name).isNotNull()
    )
