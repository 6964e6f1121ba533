"""Analysis of the three housing questions for a single place."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.domain import CITY, DATASETS, STUDIED_CITY
from hearthstat.operators.construction import before_after_means
from hearthstat.operators.correlation import correlate_by_position
from hearthstat.operators.inflation import adjust_for_inflation, year_end_rates
from hearthstat.operators.panels import select_place, union_all
from hearthstat.plans import silver
from hearthstat.sources.lake import Lake


def single_city_study(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    area: str = CITY,
    code: str = STUDIED_CITY,
) -> DataFrame:
    """Return one place's chart data for the three questions as (measure, year, value) rows.

    The place's silver tables are written without place columns to
    ``<root>/places/<area>-<code>``, and processed by the same operators used for all places.
    The two means and the correlation have a null year.
    """
    raw_tables = silver.read_raw(spark, data_dir)
    raw_tables.update(
        {dataset: select_place(raw_tables[dataset], area, code) for dataset in DATASETS}
    )
    place_dir = quote(f"{area}-{code}", safe="")
    lake = Lake(spark, Lake(spark, root).path(f"places/{place_dir}"))
    silver.build(lake, raw_tables, keys=())

    rent, started, finished, index = (
        silver.read(lake, name, keys=()) for name in silver.TABLES
    )
    means = before_after_means(finished, keys=())
    return union_all(
        [
            _select_measure_points("started", started, "quantity"),
            _select_measure_points("finished", finished, "quantity"),
            _select_measure_points("mean_before", means, "mean_before"),
            _select_measure_points("mean_after", means, "mean_after"),
            _select_measure_points("rent", rent, "amount"),
            _select_measure_points(
                "correlation", correlate_by_position(finished, rent, keys=()), "r"
            ),
            _select_measure_points("inflation", year_end_rates(index), "value"),
            _select_measure_points(
                "adjusted_price",
                adjust_for_inflation(rent, index, keys=()),
                "adjusted_price",
            ),
        ]
    )


def _select_measure_points(measure: str, df: DataFrame, value_column: str) -> DataFrame:
    year = F.col("year") if "year" in df.columns else F.lit(None).cast("int")
    value = F.col(value_column).cast("double")
    return df.select(
        F.lit(measure).alias("measure"), year.alias("year"), value.alias("value")
    )
