"""Tests that joins and running totals stay correct while distributing hot keys across tasks."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_rows,
    collect_column,
)
from tillhouse.operators.joins import (
    compute_hot_key_salt_counts,
    join_lookup,
    flag_bloom_filter_matches,
    find_new_rows,
)
from tillhouse.operators.ranking import running_totals, top_k_per_group
from tillhouse.session import session_settings
from tillhouse.sources.sizing import SMALL_INPUT_BYTES, repartition_if_small


def create_skewed_df(spark, hot_key, num_rows=3000, tasks=30):
    """Create a DataFrame in which one third of the rows have ``hot_key`` as their key."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 500)
    return spark.range(0, num_rows, 1, tasks).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [7, None])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how, hot):
    skewed_df = create_skewed_df(spark, hot, tasks=4)
    lookup_df = create_df(
        spark, "key bigint, name string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    assert_rows_equal(
        join_lookup(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("hot", [7, None])
def test_hot_key_is_distributed_across_partitions(spark, no_broadcast, hot):
    settings = {
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        joined_df = join_lookup(
            create_skewed_df(spark, hot), spark.range(500).toDF("key"), "key"
        )
        partition_sizes = collect_column(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 500


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert compute_hot_key_salt_counts(spark.range(1000), ["id"]) == {}


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    df = spark.range(2_000_000).select((F.col("id") % 10).alias("id"))
    assert "Broadcast" in get_physical_plan(join_lookup(df, spark.range(10), "id"))
    assert "Broadcast" not in get_physical_plan(
        join_lookup(df, spark.range(10**10), "id")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, no_broadcast
):
    flagged_df = flag_bloom_filter_matches(
        spark.range(100_000), spark.range(20_000), "id", "maybe"
    )
    counts = dict(
        collect_rows(flagged_df.groupBy(F.col("id") < 20_000).agg(F.count_if("maybe")))
    )
    assert counts[True] == 20_000 and counts[False] < 100
    assert "SortMergeJoin" not in get_physical_plan(flagged_df)


def test_find_new_rows_is_null_safe_and_handles_hash_collisions(spark, either_join):
    schema = "left bigint, right bigint"
    incoming_df = create_df(
        spark, schema, [(1, None), (None, 1), (None, None), (0, 0), (2, 2)]
    )
    existing_df = create_df(spark, schema, [(1, None), (None, None), (2, 2), (3, 3)])
    assert_rows_equal(find_new_rows(incoming_df, existing_df), [(None, 1), (0, 0)])


def test_only_small_input_is_repartitioned(spark):
    small_df = spark.range(SMALL_INPUT_BYTES // 16)
    large_df = spark.range(SMALL_INPUT_BYTES)
    assert "Exchange" in get_physical_plan(repartition_if_small(small_df, "id"))
    assert "Exchange" not in get_physical_plan(repartition_if_small(large_df, "id"))


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aaabc"), step, rng.randrange(-5, 9)) for step in range(600)]
    group_totals = defaultdict(int)
    cumulative_sums = []
    for group, _, weight in rows:
        group_totals[group] += weight
        cumulative_sums.append(group_totals[group])
    expected = [
        (*row, total, group_totals[row[0]]) for row, total in zip(rows, cumulative_sums)
    ]

    weighted_df = create_df(
        spark, "shop string, step int, weight int", rng.sample(rows, len(rows))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = running_totals(
            weighted_df, ["step"], {"weight": F.col("weight")}, ["shop"]
        )
        assert_rows_equal(totals_df, expected)


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        create_skewed_df(spark, 7, tasks=4), ["key"], [F.desc("id")], 2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)
    assert collect_rows(top_k_df.filter("key = 7").orderBy("place")) == [
        (2997, 7, 1),
        (2994, 7, 2),
    ]
