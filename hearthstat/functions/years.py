"""Time series helpers for tables with one row per place and year.

A window partition over such a table has one row per calendar year, regardless of how many raw
rows the place has, so no skew handling is needed.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthstat.domain import PLACE_KEYS, Period

# Year limit for operations that hold one value per year, or per pair of years, in a single task.
MAX_YEARS = 1000


def collect_distinct_years(df: DataFrame, most: int = MAX_YEARS) -> list[int]:
    """Return the sorted distinct non-null years, raising if there are more than ``most``."""
    year_rows = (
        df.select("year").where(F.col("year").isNotNull()).distinct().take(most + 1)
    )
    if len(year_rows) > most:
        raise ValueError(
            f"The table has more than {most} different years; validate it first"
        )
    return sorted(year for (year,) in year_rows)


def year_as_long(column: str = "year") -> Column:
    """Cast a year column to long so that arithmetic on a mistyped year cannot overflow."""
    return F.col(column).cast("long")


def year_window(keys: Sequence[str] = PLACE_KEYS) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by year."""
    return Window.partitionBy(*keys).orderBy(year_as_long())


def lag_by_years(
    value: Column, years: int = 1, keys: Sequence[str] = PLACE_KEYS
) -> Column:
    """Return ``value`` lagged by ``years`` calendar years, or null if that year is missing."""
    return F.first(value).over(year_window(keys).rangeBetween(-years, -years))


def yearly_growth(value: Column) -> Column:
    """Return the year-over-year ratio of ``value``, which must be positive."""
    return value / lag_by_years(value)


def values_by_year(value: Column) -> Column:
    """Aggregate: collect a series into a map from year to value."""
    return F.map_from_entries(F.collect_list(F.struct(year_as_long(), value)))


def period_labels(year: Column, periods: Iterable[Period]) -> Column:
    """Return the sorted, '|'-delimited labels of periods containing ``year``, or null if none."""
    matching_labels = [
        F.when(year.between(period.first_year, period.last_year), period.label)
        for period in sorted(periods)
    ]
    return F.nullif(F.concat_ws("|", *matching_labels), F.lit(""))
