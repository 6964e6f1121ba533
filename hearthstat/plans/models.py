"""Reports from models fitted across places."""

from pyspark.sql import DataFrame, SparkSession

from hearthstat.domain import FINISHED, RENT
from hearthstat.models.clusters import cluster_paths
from hearthstat.models.forecast import forecast_rents
from hearthstat.models.imputation import estimate_missing_rents
from hearthstat.models.neighbours import find_nearest_paths
from hearthstat.models.outpace import outpace_probabilities
from hearthstat.models.paths import rent_paths
from hearthstat.models.repeat_index import repeat_rent_indexes
from hearthstat.models.synthetic_control import synthetic_controls
from hearthstat.plans.series import read_rates, read_rents, read_yearly
from hearthstat.sources.inputs import read_input


def similar_places_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's five nearest neighbours by rent trajectory within its geographic level.

    Only places with a rent in every year of the study period are included. The approximate search
    may miss a few true neighbours, but the distances are exact.
    """
    return find_nearest_paths(rent_paths(read_rents(spark, data_dir)))


def rent_path_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group places into five clusters by rent trajectory.

    Only places with a rent in every year of the study period are included. A large ``distance``
    indicates a place that is atypical of its cluster.
    """
    return cluster_paths(rent_paths(read_rents(spark, data_dir)))


def rent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-year-ahead rent forecasts against the inflation baseline.

    No prediction is trained on its target year, so the errors reflect out-of-sample performance.
    """
    yearly = read_yearly(spark, data_dir, RENT, FINISHED)
    return forecast_rents(yearly, read_rates(spark, data_dir))


def outpace_inflation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that rent growth exceeds inflation, given the previous two years.

    Rows that are ``held_out`` were not used for fitting, and can be used to evaluate the model.
    """
    return outpace_probabilities(
        read_rents(spark, data_dir), read_rates(spark, data_dir)
    )


def missing_rent_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed or unpublished rents from all observed rents.

    One row per missing year of the study period, for places with at least three rents in it.
    """
    return estimate_missing_rents(read_rents(spark, data_dir))


def repeat_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly repeat-rent index for each city and county from within-place changes.

    The index starts at 100 and does not move when a high- or low-rent place starts or stops
    reporting. A low ``pairs`` count indicates a quarter estimated from few observations.
    """
    panel, places = (
        read_input(spark, data_dir, name) for name in ("rent_prices", "place_names")
    )
    return repeat_rent_indexes(panel, places)


def rent_cap_synthetic_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each capped place's rents with a synthetic control built from uncapped places.

    The control estimates the counterfactual rents without the cap. An ``effect`` below 1 means
    that actual rents were lower, and ``p_value`` is how often uncapped places deviate as much.
    """
    yearly = read_yearly(spark, data_dir, RENT, FINISHED)
    return synthetic_controls(yearly, read_input(spark, data_dir, "place_events"))
