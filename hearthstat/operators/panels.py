"""Raw panels: long-format tables of (area, sub_area, year, quarter) and a figure, all strings."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.domain import MEASURES, PLACE_KEYS, QUARTERS, WHOLE_YEAR
from hearthstat.functions.numbers import to_double, to_int, to_year

_COLUMN_PARSERS = {
    "year": to_year,
    "amount": to_double,
    "quantity": lambda text: to_int(text).cast("long"),
}


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "dataset"
) -> DataFrame:
    """Union tables, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in tables.items()
    )


def union_panel_figures(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union panels, labelled by dataset, renaming their amount or quantity to ``figure``."""
    return union_with_label(
        {
            name: panel.withColumnRenamed(MEASURES[name], "figure")
            for name, panel in panels.items()
        }
    )


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(lambda acc, name: acc & F.col(name).isNotNull(), columns, F.lit(True))


def is_annual() -> Column:
    """Check whether a row covers a whole year; null if its quarter is null."""
    return F.col("quarter") == WHOLE_YEAR


def is_quarterly() -> Column:
    """Check whether a row covers one of the four calendar quarters."""
    return F.col("quarter").isin(*QUARTERS)


def select_place(panel: DataFrame, area: str, sub_area: str) -> DataFrame:
    """Filter to one place and drop the place key columns."""
    return panel.where((F.col("area") == area) & (F.col("sub_area") == sub_area)).drop(
        *PLACE_KEYS
    )


def cast_panel(panel: DataFrame, keys: Sequence[str] = PLACE_KEYS) -> DataFrame:
    """Drop rows with null ``keys`` and cast year and figure to numbers, or null if unparseable."""
    casts = {
        name: parse(F.col(name))
        for name, parse in _COLUMN_PARSERS.items()
        if name in panel.columns
    }
    return panel.where(all_not_null(*keys)).withColumns(casts)


def cast_panel_with_valid_year(panel: DataFrame) -> DataFrame:
    """Cast a panel, keeping only rows with non-null place keys and a valid year."""
    numeric_cols = [name for name in panel.columns if name in _COLUMN_PARSERS]
    string_cols = [name for name in panel.columns if name not in _COLUMN_PARSERS]
    # The generator stops Spark from inlining the parsing into every filter on a numeric column.
    parsed = cast_panel(panel).select(
        *string_cols, F.stack(F.lit(1), *numeric_cols).alias(*numeric_cols)
    )
    return parsed.where(all_not_null("year")).select(*panel.columns)
