"""Registry of jobs and reports, by topic and by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthstat.plans import (
    bronze,
    city,
    downloads,
    feeds,
    gold,
    homes,
    models,
    panels,
    quality,
    refresh,
    releases,
    rents,
    revisions,
    silver,
    supply,
)

Job = Callable[..., DataFrame]

TOPICS: dict[str, list[Job]] = {
    "Layers": [
        refresh.refresh_from_sources,
        refresh.full_refresh,
        bronze.bronze_load,
        bronze.bronze_indicator_records,
        bronze.bronze_neighbourhood_names,
        bronze.bronze_index_series,
        silver.silver_load,
        silver.silver_from_bronze,
        silver.silver_annual_rent,
        silver.silver_annual_homes,
        silver.type_index_in_place,
        gold.gold_report,
        gold.gold_from_silver,
        releases.publish_release,
        releases.release_changes,
        releases.gold_release_changes,
    ],
    "The three questions": [
        city.single_city_study,
        gold.homes_started_vs_finished,
        gold.homes_before_after_crisis,
        gold.homes_timeline,
        gold.rent_timeline,
        gold.supply_rent_correlation_by_position,
        gold.year_end_inflation,
        gold.inflation_adjusted_rent,
    ],
    "Downloads": [
        downloads.download_sources,
        downloads.download_health,
        downloads.inspect_documents,
        downloads.code_lists_all_levels,
        downloads.reload_changes,
        downloads.index_series_yearly,
        downloads.index_rate_revisions,
    ],
    "Stored panels and revisions": [
        panels.partitioned_panel_store,
        panels.dedupe_panel,
        panels.upsert_panels,
        panels.merge_into_panels,
        panels.yearly_place_facts,
        revisions.incremental_adjusted_rent,
        revisions.revise_adjusted_rent,
        revisions.figure_history,
        revisions.figures_as_of,
        revisions.revision_bias,
    ],
    "Data quality": [
        quality.validate_panels,
        quality.annual_total_conflicts,
        quality.conflicting_figures,
        quality.series_gaps,
        quality.place_code_audit,
        quality.rent_outliers,
    ],
    "Home building": [
        homes.annual_homes_prefer_reported,
        homes.provisional_annual_homes,
        homes.construction_backlog,
        homes.homes_moving_average,
        homes.best_break_year,
        homes.quarterly_seasonality,
        homes.quarters_scaled_to_annual,
        homes.completion_lag,
        homes.homes_county_totals,
        homes.child_parent_reconciliation,
    ],
    "Rents": [
        rents.interpolated_rent,
        rents.rent_slumps,
        rents.adjusted_rent_timeline,
        rents.real_rent,
        rents.inflation_tracking,
        rents.inflation_capped_rent,
        rents.top_rent_rises,
        rents.rent_quintile_moves,
        rents.neighbourhood_rent_premium,
        rents.rent_inequality,
        rents.rent_quantiles_approx,
        rents.reporting_places_approx,
        rents.label_place_events,
        rents.event_rent_impact,
        rents.rent_cap_effect,
    ],
    "Supply and rent": [
        supply.align_series_by_position,
        supply.supply_rent_correlation_by_year,
        supply.lagged_supply_rent_correlation,
        supply.supply_rent_rank_correlation,
        supply.correlation_permutation_test,
        supply.supply_effect_two_way,
    ],
    "Models": [
        models.similar_places_approx,
        models.rent_path_clusters,
        models.rent_forecast,
        models.outpace_inflation_model,
        models.missing_rent_estimates,
        models.repeat_rent_index,
        models.rent_cap_synthetic_control,
    ],
    "Streams": [
        feeds.update_record_history,
        feeds.update_current_figures,
        feeds.update_annual_homes,
        feeds.update_adjusted_rent,
        feeds.update_index_revisions,
        feeds.update_daily_counts,
        feeds.update_revision_alerts,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}


def get_job_summary(job: Callable) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
