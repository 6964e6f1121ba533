"""Inflation-adjusted rents, maintained incrementally from the stream of price index revisions.

A December rate affects every place but only a few years, so these tables are bucketed by year.
Revising a rate rewrites only that year. Inserting or deleting a December rate also changes which
earlier rent each place's next adjustment is based on, so later years are rewritten too. Updates
to other months trigger no recomputation.
"""

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.domain import PLACE_KEYS
from hearthstat.functions.years import year_window
from hearthstat.operators.inflation import adjust_for_inflation, select_month
from hearthstat.operators.lookups import join_lookup
from hearthstat.operators.panels import all_not_null, union_with_label
from hearthstat.operators.revisions import (
    MONTH_KEYS,
    apply_rate_updates,
    get_latest_rate_updates,
)
from hearthstat.sources.inputs import SCHEMAS
from hearthstat.sources.lake import run_concurrently
from hearthstat.sources.scratch import stage
from hearthstat.sources.upserts import UpsertTable
from hearthstat.streaming.job import StreamJob

_RENTS_SCHEMA = "area string, sub_area string, year int, amount double"


def index_revisions(
    updates: DataFrame, folder: str, rents: DataFrame, index: DataFrame
) -> StreamJob:
    """Build a job that maintains ``<folder>/index`` and the adjusted rents in ``<folder>/table``.

    The annual ``rents`` and the ``index`` are snapshotted on the first run in ``folder``, and the
    inputs are not read again. After reloading either one, use a new ``folder``.
    """
    tables = _StateTables(updates.sparkSession, folder)
    if tables.adjusted.next_batch() == 0:
        tables.initialise(rents, index)
    return StreamJob(
        folder, get_latest_rate_updates(updates), tables.revise, tables.adjusted.read
    )


class _StateTables:
    """The job's state tables. Batch 0 holds the initial state, before any updates."""

    def __init__(self, spark: SparkSession, folder: str):
        def open_table(name: str, keys: list[str], schema: str) -> UpsertTable:
            return UpsertTable(
                spark, posixpath.join(folder, name), keys, schema, keys[:1]
            )

        self.index = open_table("index", list(MONTH_KEYS), SCHEMAS["consumer_index"])
        self.rents = open_table("rents", ["year"], _RENTS_SCHEMA)
        self.years = open_table("years", ["year"], "year int")
        # The last (highest) rent per place and year, keyed by the place's next year with rents.
        self.handovers = open_table(
            "handovers", ["next_year"], f"{_RENTS_SCHEMA}, next_year int"
        )
        self.adjusted = open_table(
            "table", ["year"], f"{_RENTS_SCHEMA}, rate double, adjusted_price double"
        )

    def initialise(self, rents: DataFrame, index: DataFrame) -> None:
        spark = rents.sparkSession
        inputs = {self.rents: rents.where(all_not_null("year")), self.index: index}
        run_concurrently(
            spark, [partial(table.upsert, 0, df) for table, df in inputs.items()]
        )
        rents = self.rents.read()
        index = self.index.read()
        last_rents = rents.groupBy(*PLACE_KEYS, "year").agg(
            F.max("amount").alias("amount")
        )
        with_next_year = last_rents.withColumn(
            "next_year", F.lead("year").over(year_window())
        )
        derived = {
            self.years: rents.select("year").distinct(),
            self.handovers: with_next_year.where(all_not_null("next_year")),
        }
        run_concurrently(
            spark, [partial(table.upsert, 0, df) for table, df in derived.items()]
        )
        self.adjusted.upsert(0, adjust_for_inflation(rents, index, with_rate=True))

    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. The index is committed last, so a retry detects the same changes."""
        batch_df = stage(batch_df)
        old_index = self.index.read()
        new_index = apply_rate_updates(old_index, batch_df)
        years = stage(_compare_years(self.years.read(), old_index, new_index))
        affected_years = years.where("affected").select("year")
        if not affected_years.isEmpty():
            # An affected year depends on the prior year's rent, skipping years with no December rate.
            lookup_years = years.where("affected OR NOT paired").select(
                F.col("year").alias("next_year")
            )
            unaffected_years = years.where("NOT affected").select("year")
            prior_rents = join_lookup(
                self.handovers.read(lookup_years), unaffected_years, ["year"]
            )
            rents = self.rents.read(affected_years).unionByName(
                prior_rents.drop("next_year")
            )
            adjusted = adjust_for_inflation(rents, new_index, with_rate=True)
            self.adjusted.replace(
                batch_id + 1,
                affected_years,
                join_lookup(adjusted, affected_years, ["year"]),
            )
        self.index.upsert(batch_id + 1, batch_df, remove=F.col("withdrawn"))


def _compare_years(
    rent_years: DataFrame, old_index: DataFrame, new_index: DataFrame
) -> DataFrame:
    """Flag rent years that now have a December rate (``paired``) or need recomputing (``affected``)."""
    combined = union_with_label(
        {
            "rents": rent_years,
            "before": select_month(old_index),
            "after": select_month(new_index),
        }
    )

    def collect_rates(label: str):
        rate = F.when(F.col("dataset") == label, F.struct("value"))
        return F.sort_array(F.collect_list(rate)).alias(label)

    years = combined.groupBy("year").agg(
        *map(collect_rates, ("rents", "before", "after"))
    )
    years = years.where(F.size("rents") > 0).withColumn("paired", F.size("after") > 0)
    first_coverage_change = (
        years.where(F.col("paired") != (F.size("before") > 0))
        .agg(F.min("year"))
        .scalar()
    )
    is_after_coverage_change = F.coalesce(
        F.col("year") > first_coverage_change, F.lit(False)
    )
    is_affected = (F.col("before") != F.col("after")) | is_after_coverage_change
    return years.select("year", "paired", is_affected.alias("affected"))
