"""Skew-aware sorting and window functions for groups that may be too large for one task.

A window sends an entire group to one task, but a single place, city or cell can account for a
large share of all rows. ``SkewAwareGroups`` returns the same results without that bottleneck:
small groups use a regular window, while large groups are range-partitioned into sorted slices.
Each slice is processed by its own task, and a summary table with one row per slice propagates
counts and boundary values between slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import methodcaller

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthstat.operators.lookups import BROADCAST_ROWS, BROADCAST_SETTING
from hearthstat.sources.scratch import checkpoint_reliably

LARGE_GROUP_SETTING = "spark.hearthstat.largeGroupRows"
LARGE_GROUP_ROWS = 100_000

# Expected number of sampled rows for a group whose size is exactly at the threshold.
_SAMPLES_PER_LARGE_GROUP = 200
_SLICE = "_slice"
_ROW_ID = "_serial"

Transform = Callable[[DataFrame], DataFrame]


def group_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``, given from coarse to fine (e.g. level, code).

    The keys are reversed because sorting is only fast with a high-cardinality leading column.
    """
    return Window.partitionBy(*keys[::-1])


def sort_skew_aware(
    df: DataFrame, *columns: str, partitions: int | None = None
) -> DataFrame:
    """Sort with nulls first. Unlike ``orderBy``, this can split a hot key across partitions.

    Ties are broken by input position. For a retried task to partition rows the same way, ``df``
    must have a deterministic row order, as it does when read from files or a checkpoint.
    """
    partition_args = [] if partitions is None else [partitions]
    indexed = df.withColumn("_origin", F.monotonically_increasing_id())
    partitioned = indexed.repartitionByRange(*partition_args, *columns, "_origin").drop(
        "_origin"
    )
    return partitioned.sortWithinPartitions(*columns)


@dataclass(frozen=True)
class LargeGroupKeys:
    """The keys of any groups above the size threshold; ``few`` means they can be broadcast.

    Every summary table in ``SkewAwareGroups`` has at most two rows per large group plus two per
    shuffle partition, so it can be broadcast when there are few large groups.
    """

    table: DataFrame | None
    few: bool = True

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> LargeGroupKeys:
        """Eagerly detect the large groups in ``df``, for reuse across ``SkewAwareGroups``.

        Sizes are estimated from a sample to avoid shuffling all keys. The estimate only selects a
        group's execution path; both paths process every row and return the same result.
        """
        spark = df.sparkSession
        threshold = int(spark.conf.get(LARGE_GROUP_SETTING, str(LARGE_GROUP_ROWS)))
        broadcast_limit = int(spark.conf.get(BROADCAST_SETTING, str(BROADCAST_ROWS)))
        fraction = min(1.0, _SAMPLES_PER_LARGE_GROUP / threshold)
        sizes = (
            df.sample(fraction, seed=0).groupBy(*keys).agg(F.count("*").alias("_rows"))
        )
        large = sizes.where(F.col("_rows") > threshold * fraction)
        largest = large.orderBy(F.desc("_rows")).limit(broadcast_limit + 1).toArrow()
        if largest.num_rows > broadcast_limit:
            return cls(checkpoint_reliably(large.drop("_rows")), few=False)
        return cls(
            spark.createDataFrame(largest).drop("_rows") if largest.num_rows else None
        )


@dataclass(frozen=True)
class SkewAwareGroups:
    """A DataFrame grouped by non-null ``keys`` and split into small and large groups.

    Methods add columns and can be chained; ``rows`` returns the combined DataFrame. Sort orders
    are lists of column names, ascending with nulls first::

        SkewAwareGroups.of(rents, PLACE_KEYS).lag("amount", ["year", "amount"], "previous").rows()
    """

    keys: list[str]
    small: DataFrame
    # Read from a checkpoint; every method keeps the row order deterministic.
    large: DataFrame | None
    few_large: bool = True

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], large: LargeGroupKeys | None = None
    ) -> SkewAwareGroups:
        """Split ``df`` into small and large groups.

        Detecting large groups scans ``df`` eagerly, so materialise expensive inputs first, or pass
        the ``large`` keys of a cheaper table with similar group sizes.
        """
        keys = list(keys)
        large = large or LargeGroupKeys.of(df, keys)
        if large.table is None:
            return cls(keys, df, None)
        if not keys:
            return cls(keys, df.where(F.lit(False)), checkpoint_reliably(df))
        large_keys = F.broadcast(large.table) if large.few else large.table
        large_df = checkpoint_reliably(df.join(large_keys, keys, "semi"))
        return cls(keys, df.join(large_keys, keys, "anti"), large_df, large.few)

    def rows(self, then: Transform = lambda df: df) -> DataFrame:
        """Return all rows, including the columns added so far.

        ``then`` is a final transform that processes each group independently. Passing an
        aggregation here, instead of applying it afterwards, reuses the window partitioning of the
        small groups.
        """
        small = then(self.small)
        return small if self.large is None else small.unionByName(then(self.large))

    def sorted_rows(self, order_by: Sequence[str]) -> DataFrame:
        """Return all rows with each group contiguous and sorted. Group order is unspecified."""
        partitioned = (
            self.small.repartition(*self.keys)
            if self.keys
            else self.small.repartition(1)
        )
        small = partitioned.sortWithinPartitions(*self.keys[::-1], *order_by)
        if self.large is None:
            return small
        return small.unionByName(sort_skew_aware(self.large, *self.keys, *order_by))

    def where(self, condition: Column) -> SkewAwareGroups:
        """Keep the rows that meet ``condition``."""
        apply_filter = methodcaller("where", condition)
        return self._apply(apply_filter, apply_filter)

    def totals(self, **aggregates: Column) -> SkewAwareGroups:
        """Add group-level aggregates to every row of each group."""

        def transform_small(df: DataFrame) -> DataFrame:
            window = group_window(self.keys)
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )

        def transform_large(df: DataFrame) -> DataFrame:
            agg_exprs = [
                aggregate.alias(name) for name, aggregate in aggregates.items()
            ]
            totals = df.groupBy(*self.keys).agg(*agg_exprs)
            if not self.keys:
                return df.withColumns(
                    {name: totals.select(name).scalar() for name in aggregates}
                )
            return self._join(df, totals, self.keys)

        return self._apply(transform_small, transform_large)

    def row_number(self, order_by: Sequence[str], output_col: str) -> SkewAwareGroups:
        """Add a 1-based row number within each group."""

        def transform_small(df: DataFrame) -> DataFrame:
            window = group_window(self.keys).orderBy(*order_by)
            return df.withColumn(output_col, F.row_number().over(window).cast("long"))

        def transform_large(df: DataFrame) -> DataFrame:
            return self._numbered(self._slices(df, order_by), output_col).drop(
                _SLICE, _ROW_ID
            )

        return self._apply(transform_small, transform_large)

    def lag(
        self, column: str, order_by: Sequence[str], output_col: str
    ) -> SkewAwareGroups:
        """Add the previous row's ``column``; null for a group's first row."""
        return self._neighbour("lag", F.max_by, column, order_by, output_col)

    def lead(
        self, column: str, order_by: Sequence[str], output_col: str
    ) -> SkewAwareGroups:
        """Add the next row's ``column``; null for a group's last row."""
        return self._neighbour("lead", F.min_by, column, order_by, output_col)

    def rank(self, column: str, below_col: str, ties_col: str) -> SkewAwareGroups:
        """Count the group's rows with a lower and with an equal value in non-null ``column``."""

        def transform_small(df: DataFrame) -> DataFrame:
            window = group_window(self.keys).orderBy(column)
            lower = F.rank().over(window).cast("long") - 1
            return df.withColumns(
                {below_col: lower, ties_col: F.count("*").over(window) - lower}
            )

        def transform_large(df: DataFrame) -> DataFrame:
            numbered = self._numbered(self._slices(df, [column]), "_number")
            boundary_values = self._edge_values(numbered, column)
            boundary_stats = (
                self._join(numbered, boundary_values, [*self.keys, column], "semi")
                .groupBy(*self.keys, column)
                .agg(F.min("_number").alias("_first"), F.count("*").alias("_ties"))
            )
            ties_window = (
                Window.partitionBy(*self.keys, _SLICE, column)
                .orderBy(_ROW_ID)
                .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
            counts = {
                below_col: F.coalesce("_first", F.min("_number").over(ties_window)) - 1,
                ties_col: F.coalesce("_ties", F.count("*").over(ties_window)),
            }
            return (
                _repartition_by_slice(
                    self._join(numbered, boundary_stats, [*self.keys, column], "left")
                )
                .withColumns(counts)
                .drop(_SLICE, _ROW_ID, "_number", "_first", "_ties")
            )

        return self._apply(transform_small, transform_large)

    def _apply(
        self, transform_small: Transform, transform_large: Transform
    ) -> SkewAwareGroups:
        large = None if self.large is None else transform_large(self.large)
        return SkewAwareGroups(
            self.keys, transform_small(self.small), large, self.few_large
        )

    def _join(
        self, df: DataFrame, summary: DataFrame, on: list[str], how: str = "inner"
    ) -> DataFrame:
        """Join a summary table to the large groups, keeping the row order deterministic.

        With many groups, this falls back to a shuffle join, in which AQE splits the hot keys.
        """
        if self.few_large:
            return df.join(F.broadcast(summary), on, how)
        return checkpoint_reliably(df.join(checkpoint_reliably(summary), on, how))

    def _slices(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Sort the rows into numbered slices, with consecutive ``_serial`` row IDs within each.

        Checkpointing gives every consumer the same boundaries and IDs, even after executor loss.
        """
        sorted_df = sort_skew_aware(
            df, *self.keys, *order_by, partitions=_slice_count(df)
        )
        id_columns = {
            _SLICE: F.spark_partition_id(),
            _ROW_ID: F.monotonically_increasing_id(),
        }
        return checkpoint_reliably(sorted_df.withColumns(id_columns))

    def _numbered(self, slices: DataFrame, output_col: str) -> DataFrame:
        """Convert row IDs to row numbers, offset by the sizes of the group's preceding slices."""
        slice_keys = [*self.keys, _SLICE]
        running_count = F.sum("_rows").over(
            Window.partitionBy(*self.keys).orderBy(_SLICE)
        )
        offsets = (
            slices.groupBy(*slice_keys)
            .agg(F.count("*").alias("_rows"), F.max(_ROW_ID).alias("_last"))
            .select(*slice_keys, (running_count - F.col("_last")).alias("_offset"))
        )
        joined = self._join(slices, offsets, slice_keys)
        return joined.withColumn(output_col, F.col(_ROW_ID) + F.col("_offset")).drop(
            "_offset"
        )

    def _edge_values(self, slices: DataFrame, column: str) -> DataFrame:
        """Return each slice's min and max of ``column``, the only values that can span slices."""
        bounds = slices.groupBy(*self.keys, _SLICE).agg(
            F.array(F.min(column), F.max(column)).alias("_edges")
        )
        return bounds.select(*self.keys, F.explode("_edges").alias(column))

    def _neighbour(
        self,
        func_name: str,
        boundary_agg: Callable[..., Column],
        column: str,
        order_by: Sequence[str],
        output_col: str,
    ) -> SkewAwareGroups:
        def shift(
            partition_by: Sequence[str], sort_by: Sequence[str], default: Column
        ) -> Column:
            shifted = F.call_function(func_name, F.col(column), F.lit(1), default)
            return shifted.over(group_window(partition_by).orderBy(*sort_by))

        def transform_small(df: DataFrame) -> DataFrame:
            return df.withColumn(output_col, shift(self.keys, order_by, F.lit(None)))

        def transform_large(df: DataFrame) -> DataFrame:
            slice_keys = [*self.keys, _SLICE]
            slices = self._slices(df, order_by)
            boundary_values = (
                slices.groupBy(*slice_keys)
                .agg(boundary_agg(column, _ROW_ID).alias(column))
                .select(
                    *slice_keys,
                    shift(self.keys, [_SLICE], F.lit(None)).alias("_across"),
                )
            )
            return (
                _repartition_by_slice(self._join(slices, boundary_values, slice_keys))
                .withColumn(output_col, shift(slice_keys, [_ROW_ID], F.col("_across")))
                .drop(_SLICE, _ROW_ID, "_across")
            )

        return self._apply(transform_small, transform_large)


def _slice_count(df: DataFrame) -> int:
    """Return an explicit slice count, so AQE cannot coalesce slices of compressible duplicates."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_by_slice(slices: DataFrame) -> DataFrame:
    return slices.repartitionById(_slice_count(slices), _SLICE)
