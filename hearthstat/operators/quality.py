"""Data quality checks for what the analyses assume: valid rows, one figure per period, no gaps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.domain import CELL_KEYS, MEASURES, PLACE_KEYS, QUARTERS, RENT
from hearthstat.functions.numbers import integer_divide, to_double, to_int, to_year
from hearthstat.functions.years import year_window, year_as_long
from hearthstat.operators.groups import SkewAwareGroups, group_window
from hearthstat.operators.panels import (
    cast_panel_with_valid_year,
    is_annual,
    is_quarterly,
    all_not_null,
    union_with_label,
    union_panel_figures,
    cast_panel,
    union_all,
)
from hearthstat.operators.parts import aggregate_in_parts

# Matches a blank string or the publisher's marker for a suppressed figure ("..").
_MISSING_FIGURE_PATTERN = r"\A\s*+(?:\.\.)?\s*+\z"


def accepted_rows(panel: DataFrame, dataset: str) -> DataFrame:
    """Return the raw panel rows that pass validation, with numeric year, quarter and figure."""
    valid_periods = cast_panel_with_valid_year(
        panel.where(is_annual() | is_quarterly())
    )
    accepted = valid_periods.where(_in_range(F.col(MEASURES[dataset]), dataset))
    return accepted.withColumn("quarter", F.col("quarter").cast("int"))


def rejected_rows(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Return the raw rows that ``accepted_rows`` drops, each with its first failed check."""
    validated = {
        name: panel.withColumn("reason", _rejection_reason(name))
        for name, panel in panels.items()
    }
    return union_panel_figures(validated).where(all_not_null("reason"))


def find_total_conflicts(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Find years whose maximum reported total of homes differs from the sum of their quarters."""
    return aggregate_in_parts(
        union_with_label(panels), ["dataset", *PLACE_KEYS], _find_conflicting_years
    )


def _find_conflicting_years(homes: DataFrame) -> DataFrame:
    quantity, annual = F.col("quantity"), is_annual()
    # Distinct-count only the rare non-standard quarters, so partial aggregation stays effective.
    quarter_count = F.count_distinct(
        F.when(~annual & ~is_quarterly(), F.col("quarter"))
    )
    quarter_count += sum(
        F.bool_or(F.col("quarter") == code).cast("int") for code in QUARTERS
    )
    reported = F.max(F.when(annual, quantity))
    summed = F.sum(F.when(~annual, quantity))
    return (
        cast_panel_with_valid_year(homes)
        .where(all_not_null("quarter", "quantity"))
        .groupBy("dataset", *PLACE_KEYS, "year")
        .agg(
            reported.alias("reported"),
            summed.alias("summed"),
            (reported - summed).alias("difference"),
            F.count_if(~annual).alias("quarter_rows"),
            quarter_count.alias("quarters"),
        )
        .where(F.col("difference") != 0)
    )


def find_figure_conflicts(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Find periods for which a place has numerically different figures."""
    figures = union_panel_figures(
        {name: cast_panel_with_valid_year(panel) for name, panel in panels.items()}
    ).where(all_not_null("quarter", "figure"))
    # Estimate cell sizes from the keys alone to avoid parsing the figures.
    cells = union_with_label(
        {name: cast_panel(panel).drop(MEASURES[name]) for name, panel in panels.items()}
    )
    return aggregate_in_parts(
        figures,
        CELL_KEYS,
        _find_conflicts_by_sort,
        undealt=_find_conflicts_by_aggregation,
        sized_by=cells,
    )


def _find_conflicts_by_sort(figures: DataFrame) -> DataFrame:
    """Find conflicts with one sort, which uses less memory than hashing at about a row per cell."""
    window = group_window(["dataset", "quarter", "year", *PLACE_KEYS]).orderBy("figure")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Adding zero normalises -0.0 to 0.0, matching ``groupBy``.
    normalised = figures.withColumn("figure", F.col("figure").cast("double") + 0.0)
    ranked = normalised.select(
        *CELL_KEYS,
        F.count("*").over(full_window).alias("row_count"),
        F.dense_rank().over(window).cast("long").alias("figures"),
        F.min("figure").over(full_window).alias("low"),
        F.col("figure").alias("high"),
        F.row_number().over(window).alias("position"),
    )
    is_last = F.col("position") == F.col("row_count")
    return ranked.where(is_last & (F.col("figures") > 1)).drop("position")


def _find_conflicts_by_aggregation(figures: DataFrame) -> DataFrame:
    """Find the same conflicts by aggregation, for cells that may be too large to sort in a task."""
    return (
        figures.groupBy(*CELL_KEYS, F.col("figure").cast("double").alias("figure"))
        .agg(F.count("*").alias("copies"))
        .groupBy(*CELL_KEYS)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("figures"),
            F.min("figure").alias("low"),
            F.max("figure").alias("high"),
        )
        .where(F.col("figures") > 1)
    )


def find_year_gaps(yearly: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Find ranges of missing years between two years with figures, for each of ``datasets``."""
    preceding_window = year_window().rowsBetween(Window.unboundedPreceding, -1)
    last_known = [
        F.when(
            all_not_null(name),
            F.max(F.when(all_not_null(name), F.col("year"))).over(preceding_window),
        ).alias(name)
        for name in datasets
    ]
    missing_years = year_as_long() - year_as_long("last_known") - 1
    return (
        yearly.select(*PLACE_KEYS, "year", *last_known)
        .unpivot([*PLACE_KEYS, "year"], list(datasets), "dataset", "last_known")
        .where(missing_years > 0)
        .select(
            "dataset",
            *PLACE_KEYS,
            (F.col("last_known") + 1).alias("first_missing"),
            (F.col("year") - 1).alias("last_missing"),
            missing_years.alias("missing_years"),
        )
    )


def audit_codes(panels: Mapping[str, DataFrame], places: DataFrame) -> DataFrame:
    """Find place codes missing from ``places`` ('unlisted') or from all panels ('unused').

    An unlisted code gets a ``suggestion`` if it matches after trimming spaces and leading zeros.
    """
    used_codes = (
        union_all(panel.select(*PLACE_KEYS) for panel in panels.values())
        .where(all_not_null(*PLACE_KEYS))
        .groupBy("area", F.col("sub_area").alias("code"))
        .agg(F.count("*").alias("panel_rows"))
    )
    listed_codes = places.select("area", "code").distinct()
    is_unlisted = F.col("is_listed").isNull()
    is_unused = F.col("panel_rows").isNull()
    unpadded = F.regexp_replace(F.trim("code"), r"(?s)\A0+(?=.)", "")
    unmatched = (
        used_codes.join(
            listed_codes.withColumn("is_listed", F.lit(True)), ["area", "code"], "full"
        )
        .where(is_unlisted | is_unused)
        .withColumn("unpadded", unpadded)
    )
    suggestions = listed_codes.select(
        "area", F.col("code").alias("unpadded"), F.lit(True).alias("is_repair")
    )
    return unmatched.join(suggestions, ["area", "unpadded"], "left").select(
        "area",
        "code",
        F.when(is_unlisted, "unlisted").otherwise("unused").alias("problem"),
        F.zeroifnull("panel_rows").alias("panel_rows"),
        F.when(is_unlisted & F.col("is_repair"), F.col("unpadded")).alias("suggestion"),
    )


def find_rent_outliers(
    panel: DataFrame, factor: float = 4.0, min_figures: int = 3
) -> DataFrame:
    """Find rents over ``factor`` times above or below the lower median for their place and year."""
    amount, median = F.col("amount"), F.col("typical")
    is_median = F.col("position") == integer_divide(F.col("n") + 1, F.lit(2))
    figures = (
        SkewAwareGroups.of(
            cast_panel_with_valid_year(panel).where(amount > 0), [*PLACE_KEYS, "year"]
        )
        .totals(n=F.count("*"), low=F.min(amount), high=F.max(amount))
        # Most years have too narrow a range to contain an outlier, so skip their medians.
        .where((F.col("n") >= min_figures) & (F.col("high") > factor * F.col("low")))
        .row_number(["amount"], "position")
        .totals(typical=F.max(F.when(is_median, amount)))
        .rows()
    )
    outliers = figures.where((amount > median * factor) | (amount < median / factor))
    return outliers.select(*PLACE_KEYS, "year", "quarter", "amount", "typical")


def _in_range(figure: Column, dataset: str) -> Column:
    return figure > 0 if dataset == RENT else figure >= 0


def _rejection_reason(dataset: str) -> Column:
    raw_figure = F.col(MEASURES[dataset])
    figure = to_double(raw_figure) if dataset == RENT else to_int(raw_figure)
    return (
        F.when(~all_not_null(*PLACE_KEYS), "place")
        .when(to_year(F.col("year")).isNull(), "year")
        .when(~(is_annual() | is_quarterly()).eqNullSafe(True), "quarter")
        .when(_in_range(figure, dataset), None)
        .when(
            raw_figure.isNull() | raw_figure.rlike(_MISSING_FIGURE_PATTERN), "missing"
        )
        .when(figure.isNull(), "unreadable")
        .otherwise("range")
    )
