"""Column expressions and small DataFrame helpers shared by the text operators."""

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.groups import LargeGroupKeys
from hearthstat.operators.lookups import BROADCAST_ROWS, BROADCAST_SETTING
from hearthstat.sources.scratch import stage

SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"


def text_or_empty(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the leftmost, non-overlapping regex matches as an array."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of non-overlapping regex matches as a long."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression used inside the lambda of an array function would otherwise be
    re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], which is empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the running sums (or maxima, with ``F.greatest``) of an array of non-negative numbers.

    Doubling the stride on each pass takes O(n log n) time, whereas appending to an array in
    ``aggregate`` would take O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        n_passes = F.length(F.bin(F.size(values)))
        return F.aggregate(indices(n_passes), values, scan_step)

    return let(numbers, scan)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Count a narrow, materialised DataFrame and add a broadcast hint if it fits the row limit.

    Larger DataFrames use a shuffle join, where adaptive query execution splits skewed keys.
    """
    return (
        F.broadcast(staged_df)
        if staged_df.count() <= _get_broadcast_row_limit(staged_df)
        else staged_df
    )


def find_large_keys(df: DataFrame, key: str, max_rows: int) -> LargeGroupKeys:
    """Find the values of ``key`` that occur in more than ``max_rows`` rows, by exact count."""
    keys_df = stage(
        df.groupBy(key).count().where(F.col("count") > max_rows).select(key)
    )
    n_keys = keys_df.count()
    return LargeGroupKeys(
        keys_df if n_keys else None, few=n_keys <= _get_broadcast_row_limit(keys_df)
    )


def _get_broadcast_row_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_ROWS)))
