"""Exact quantiles without shuffling all of a group's values into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lectern.operators.joins import broadcast_if_small, join_null_safe
from lectern.operators.skew import total_before
from lectern.session import materialize


def rank_values(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return one row per group and distinct non-null value, with counts that give its rank in the group.

    `rows_below` counts rows with a smaller value, `rows_equal` rows with this value, and `group_rows` all
    rows in the group.
    """
    histogram = materialize(
        df.groupBy(*keys, value_column).agg(count("*").alias("rows_equal"))
    )
    group_sizes = materialize(
        histogram.groupBy(*keys).agg(F.sum("rows_equal").alias("group_rows"))
    )
    ranked = total_before(histogram, keys, [value_column], col("rows_equal"))
    joined = join_null_safe(ranked, broadcast_if_small(group_sizes), keys)
    return joined.withColumnRenamed("total_before", "rows_below")


def quantile(value_column: str, numerator: int, denominator: int) -> Column:
    """Aggregate the output of `rank_values` to the value at rank ceil(n * numerator / denominator)."""
    reaches_rank = (col("rows_below") + col("rows_equal")) * denominator >= col(
        "group_rows"
    ) * numerator
    return F.min(when(reaches_rank, col(value_column)))
