"""Verify that the frequent-items pass detects an account exactly at the threshold."""

import pytest
from pyspark.sql.functions import col, when

from lectern.quality.profile import find_heavy_hitters
from tests.support.rows import assert_same_rows


@pytest.mark.parametrize("partitions", [1, 7])
def test_detects_heavy_hitter_at_threshold_among_one_time_users(spark, partitions):
    # The heavy hitter's rows come first, so later users decrement its frequent-items counter.
    user_id_col = (
        when(col("id") < 1000, -1).when(col("id") < 1999, -2).otherwise(col("id"))
    )
    enrollments_df = spark.range(200_000, numPartitions=partitions).select(
        user_id_col.alias("user_id")
    )
    assert_same_rows(find_heavy_hitters(enrollments_df), [(-1, 1000)])
