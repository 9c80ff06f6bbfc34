"""Test that the shared operators return exact results and mitigate data skew."""

import random
import re
from collections import Counter
from itertools import combinations, combinations_with_replacement

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from lectern.operators import dimensions, fixed_point, joins, skew
from lectern.operators.cooccurrence import count_item_pairs, find_frequent_itemsets
from lectern.operators.merge import drop_existing_keys, first_per_key, last_per_key
from lectern.operators.quantiles import quantile, rank_values
from lectern.session import materialize
from tests.support.rows import (
    assert_same_rows,
    to_multiset,
    create_df,
    get_physical_plan,
)

NUM_ROWS = 30_000


@pytest.fixture(scope="module", params=[7, None], ids=["hot key", "hot null"])
def crowded(request, spark) -> DataFrame:
    """Return skewed data: half the distinct rows share one key and time, and one of them is heavily duplicated."""
    is_hot = col("id") < NUM_ROWS / 2
    ids_df = spark.range(-NUM_ROWS, NUM_ROWS).union(spark.range(0, NUM_ROWS, 9))
    df = ids_df.select(greatest("id", lit(0)).alias("id"))
    return materialize(
        df.withColumns(
            {
                "key": when(is_hot, lit(request.param)).otherwise(
                    pmod(xxhash64("id"), lit(3000))
                ),
                "time": when(is_hot, 5).otherwise(pmod(F.hash("id"), lit(10))),
            }
        )
    )


def max_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[-1] for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_with_neighbor_values_matches_plain_windows_and_splits_hot_key(
    crowded, fixed_plans
):
    sparse_id = when(pmod(F.hash("id"), lit(1500)) == 0, col("id"))
    before = {"previous": col("id"), "last_rare": sparse_id}
    after = {"next": col("id"), "next_rare": sparse_id}
    result_df = skew.with_neighbor_values(
        crowded, ["key"], ["time", "id"], before, after
    )

    asc_window = Window.partitionBy("key").orderBy("time", "id")
    desc_window = Window.partitionBy("key").orderBy(desc("time"), desc("id"))
    neighbor_cols = {
        name: last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        for window, values in ((asc_window, before), (desc_window, after))
        for name, value in values.items()
    }
    expected_df = crowded.distinct().withColumns(neighbor_cols)
    assert_same_rows(result_df, expected_df)
    assert (
        max_partition_share(result_df) < 0.25 < 0.5 < max_partition_share(expected_df)
    )


def test_total_before_matches_plain_window_and_splits_hot_key(crowded, fixed_plans):
    df = crowded.distinct()
    result_df = skew.total_before(df, ["key"], ["time", "id"], col("time"))
    running_total = F.sum("time").over(Window.partitionBy("key").orderBy("time", "id"))
    assert_same_rows(
        result_df, df.withColumn("total_before", running_total - col("time"))
    )
    assert max_partition_share(result_df) < 0.25


def test_salted_join_matches_plain_join_and_splits_hot_key(spark, crowded, fixed_plans):
    lookup_df = (
        spark.range(2000).union(spark.range(10)).selectExpr("id AS key", "-id AS x")
    )
    result_df = skew.salted_join(crowded, lookup_df, "key", "id", "left")
    assert_same_rows(
        result_df,
        crowded.distinct()
        .join(lookup_df.distinct(), "key", "left")
        .select(result_df.columns),
    )
    assert max_partition_share(result_df) < 0.25


def test_salted_join_splits_hot_key_with_precomputed_sample(
    spark, crowded, fixed_plans
):
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS x")
    sample_df = materialize(crowded.sample(0.01, 0))
    result_df = skew.salted_join(
        crowded, lookup_df, "key", "id", "left", probe_pool=sample_df
    )
    assert_same_rows(
        result_df,
        crowded.distinct().join(lookup_df, "key", "left").select(result_df.columns),
    )
    assert max_partition_share(result_df) < 0.25


@pytest.mark.parametrize("most", [0, 1, 3])
def test_with_neighbor_values_is_exact_regardless_of_sample_size(
    crowded, monkeypatch, most
):
    monkeypatch.setattr(skew, "MAX_PROBES", most)
    result_df = skew.with_neighbor_values(
        crowded, ["key"], ["time", "id"], {"previous": col("id")}
    )
    previous_id = lag("id").over(Window.partitionBy("key").orderBy("time", "id"))
    assert_same_rows(result_df, crowded.distinct().withColumn("previous", previous_id))


def test_only_small_file_backed_tables_are_broadcast(school, fixed_plans, monkeypatch):
    def get_join_plan(courses):
        return get_physical_plan(
            school.enrollments.join(joins.broadcast_if_small(courses), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(school.courses)
    assert "Broadcast" not in get_join_plan(school.spark.range(3))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_join_plan(school.courses)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    history_df = spark.range(NUM_ROWS).union(create_df(spark, "id long", [(None,)]))
    incoming_df = create_df(
        spark, "id int", [(None,), *((key,) for key in range(0, NUM_ROWS, 30))]
    )
    candidate_rows = to_multiset(
        joins.apply_bloom_filter(history_df, incoming_df, ["id"])
    )
    assert not to_multiset(incoming_df) - candidate_rows
    assert candidate_rows.total() < 1.01 * incoming_df.count()


@pytest.mark.parametrize(
    "filter_words_log2", [4, joins.FILTER_WORDS_LOG2], ids=["overfull", "roomy"]
)
def test_semi_and_anti_joins_are_exact_when_keys_are_not_broadcast(
    spark, crowded, monkeypatch, filter_words_log2
):
    monkeypatch.setattr(joins, "FILTER_WORDS_LOG2", filter_words_log2)
    keys_df = create_df(spark, "key long", [(None,), *((key,) for key in range(500))])
    is_match = isnull("key") | (col("key") < 500)
    assert_same_rows(joins.matching(crowded, keys_df), crowded.filter(is_match))
    assert_same_rows(joins.not_matching(crowded, keys_df), crowded.filter(~is_match))


@pytest.mark.parametrize(
    ("n_keys", "filtered"),
    [(500, True), (NUM_ROWS, False)],
    ids=["few keys", "many keys"],
)
def test_large_key_files_are_shuffled_and_use_bloom_filter_only_for_few_keys(
    spark, crowded, monkeypatch, n_keys, filtered
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    keys_df = materialize(
        spark.range(-1, n_keys).selectExpr("2 * nullif(id, -1) AS key")
    )
    is_match = expr(f"key IS NULL OR key % 2 = 0 AND key < {2 * n_keys}")
    for join_fn, condition in (
        (joins.matching, is_match),
        (joins.not_matching, ~is_match),
    ):
        result_df = join_fn(crowded, keys_df)
        plan = get_physical_plan(result_df)
        assert "SortMergeJoin" in plan
        assert ("BroadcastExchange" in plan) == filtered
        assert_same_rows(result_df, crowded.filter(condition))


def test_bloom_filter_sized_by_key_count_is_compact_and_selective(spark):
    history_df = spark.range(NUM_ROWS)
    keys_df = spark.range(0, NUM_ROWS, 30)
    plan = get_physical_plan(joins.not_matching(history_df, keys_df))
    (shift,) = set(re.findall(r"shiftrightunsigned\(xxhash64\(.*?\), (\d+)\)", plan))
    words_log2 = 64 - int(shift)
    assert 2**words_log2 < keys_df.count() / 2
    assert (
        joins.apply_bloom_filter(history_df, keys_df, ["id"], words_log2).count()
        < keys_df.count() + NUM_ROWS / 50
    )


def test_drop_existing_keys_avoids_broadcast_for_table_sized_batch(spark, crowded):
    incoming_df = spark.range(NUM_ROWS // 2, 2 * NUM_ROWS).union(
        create_df(spark, "id long", [(None,)])
    )
    new_df = drop_existing_keys(incoming_df, crowded, ["id"])
    assert "Broadcast" not in get_physical_plan(new_df)
    assert_same_rows(new_df, incoming_df.filter(f"id IS NULL OR id >= {NUM_ROWS}"))


def test_first_and_last_per_key_preserve_whole_rows_including_nulls(spark):
    df = create_df(
        spark,
        "id long, a int, b int, x string",
        [(1, 1, 9, None), (1, 2, 1, "x"), (1, 2, 2, None)],
    )
    assert_same_rows(first_per_key(df, ["id"], ["a", "b"]), [(1, 1, 9, None)])
    assert_same_rows(last_per_key(df, ["id"], ["a", "b"]), [(1, 2, 2, None)])


def test_quantiles_match_exact_nearest_rank(spark):
    rng = random.Random(1)
    groups = {
        None: [4],
        "ties": [1, 1, 1, 2] * 5,
        "wide": [rng.randrange(10**6) for _ in range(4001)],
    }
    df = create_df(
        spark,
        "name string, x long",
        [(name, x) for name, xs in groups.items() for x in xs],
    )
    quartiles = (1, 2, 3, 4)
    result_df = (
        rank_values(df, ["name"], "x")
        .groupBy("name")
        .agg(*(quantile("x", k, 4) for k in quartiles))
    )
    expected = [
        (name, *(sorted(xs)[(k * len(xs) - 1) // 4] for k in quartiles))
        for name, xs in groups.items()
    ]
    assert_same_rows(result_df, expected)


def test_count_item_pairs_matches_brute_force(spark):
    rng = random.Random(2)
    items = [-(2**63), *range(60), 2**62 + 1]
    baskets = [items, [], *(rng.sample(items, rng.randrange(6)) for _ in range(3000))]
    pair_counts = Counter(
        pair
        for basket in baskets
        for pair in combinations_with_replacement(sorted(basket), 2)
    )
    result_df = count_item_pairs(
        create_df(spark, "basket array<long>", [(basket,) for basket in baskets]),
        "basket",
    )
    assert_same_rows(result_df, [(*pair, count) for pair, count in pair_counts.items()])


def test_find_frequent_itemsets_matches_brute_force(spark):
    rng = random.Random(3)
    baskets = [[], *(rng.sample(range(-2, 7), rng.randrange(9)) for _ in range(200))]
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 9)
        for itemset in combinations(sorted(basket), size)
    )
    result_df = find_frequent_itemsets(
        create_df(spark, "basket array<long>", [(basket,) for basket in baskets]),
        "basket",
        12,
    )
    assert_same_rows(
        result_df,
        [(itemset, count) for itemset, count in itemset_counts.items() if count >= 12],
    )


def solve_and_collect(
    spark, base_values: list[float], weighted_edges: list[tuple]
) -> list[float]:
    nodes_df = create_df(spark, "node long, base double", enumerate(base_values, 1))
    edges_df = create_df(spark, "node long, other long, weight double", weighted_edges)
    return [
        value for _, value in sorted(fixed_point.solve(nodes_df, edges_df).collect())
    ]


@pytest.mark.parametrize(
    "overhead",
    [0, fixed_point.STEP_OVERHEAD_ROWS],
    ids=["seldom doubled", "always doubled"],
)
def test_fixed_point(spark, monkeypatch, overhead):
    monkeypatch.setattr(fixed_point, "STEP_OVERHEAD_ROWS", overhead)
    values = solve_and_collect(
        spark,
        [0.5, 0.0, 0.0, 0.0],
        [(1, 2, 0.1), (2, 1, 0.2), (3, 3, 0.9), (1, 3, 0.4)],
    )
    assert values == pytest.approx([0.5 / 0.98, 0.1 / 0.98, 0, 0], rel=1e-11, abs=0)


def test_fixed_point_converges_with_near_zero_absorption_probability(spark):
    absorption_prob = 2**-24
    values = solve_and_collect(
        spark,
        [absorption_prob / 4, 0.0, 0.0],
        [(1, 2, 1 - absorption_prob), (2, 3, 1.0), (3, 1, 1.0)],
    )
    assert values == pytest.approx([0.25] * 3, rel=1e-7)


def test_join_lookup_splits_hot_key_without_duplicating_facts(
    spark, fixed_plans, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    facts_df = spark.range(NUM_ROWS).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = materialize(
        facts_df.filter("key < 1000")
        .groupBy("key")
        .agg(F.count("*").alias("n_rows"), F.max("id").alias("last"))
    )
    joined_df = joins.join_lookup(facts_df, lookup_df, "key", col("id"))
    assert_same_rows(joined_df, facts_df.join(lookup_df.drop("n_rows"), "key", "left"))
    assert (
        max(
            to_multiset(
                joined_df.select(spark_partition_id(), col("last") * 0)
            ).values()
        )
        < NUM_ROWS / 4
    )


def test_join_lookup_returns_all_matches_for_hot_key(spark, fixed_plans, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    facts_df = spark.range(NUM_ROWS).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    rows = [(0, NUM_ROWS // 2, "a"), (0, NUM_ROWS // 2, "b"), (1, 1, "c")]
    lookup_df = materialize(
        create_df(spark, "key long, n_rows long, name string", rows)
    )
    joined_df = joins.join_lookup(facts_df, lookup_df, "key", col("id"))
    assert_same_rows(joined_df, facts_df.join(lookup_df.drop("n_rows"), "key", "left"))
    assert max_partition_share(joined_df) < 1 / 3


def test_dimension_join_avoids_skew_when_too_large_to_broadcast(
    spark, crowded, fixed_plans, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    facts_df = materialize(crowded.distinct().withColumnRenamed("key", "course_id"))
    courses = materialize(spark.range(2000).selectExpr("id", "id * 2 AS price"))
    prices_df = courses.selectExpr("id AS course_id", "price")
    result_df = dimensions.with_price(facts_df, courses)
    expected_df = facts_df.join(prices_df, "course_id", "left").withColumn(
        "in_catalog", isnotnull("price")
    )
    assert_same_rows(result_df, expected_df)
    assert max_partition_share(result_df) < 1 / 3
    assert_same_rows(
        dimensions.in_catalog(facts_df, courses),
        facts_df.join(prices_df, "course_id", "left_semi"),
    )
