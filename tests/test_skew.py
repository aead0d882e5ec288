import pytest
from pyspark.sql import functions as F

from lodgemart.operators.dedupe import deduplicate
from lodgemart.operators.lookups import flag_members, join_lookup
from lodgemart.operators.running import sum_before, with_running_aggregates
from lodgemart.operators.skew import find_hot_keys, skew_join
from tests.support import assert_same_rows, get_physical_plan, table

ROW_COUNT = 24_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    id_col = F.col("id")
    key_col = F.when(id_col % 3 == 0, 0).when(id_col % 6 != 1, id_col)
    return spark.range(ROW_COUNT, numPartitions=16).withColumn("key", key_col)


@pytest.fixture
def lookup(spark):
    return spark.range(0, ROW_COUNT, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE so Spark does not coalesce the small partitions being measured for skew."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def get_largest_partition_share(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts().max() / ROW_COUNT


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(as_if_large, skewed, lookup, how):
    joined_df = skew_join(skewed, lookup, ["key"], how)
    assert_same_rows(joined_df.collect(), skewed.join(lookup, "key", how).collect())


def test_skew_join_splits_hot_keys(as_if_large, fixed_partitions, skewed, lookup):
    assert get_largest_partition_share(skewed.join(lookup, "key", "left")) > 1 / 3
    assert get_largest_partition_share(skew_join(skewed, lookup, ["key"])) < 1 / 4


def test_running_sum_splits_hot_keys(as_if_large, fixed_partitions, skewed):
    result_df = with_running_aggregates(
        skewed, ["key"], ["id"], earlier=sum_before(F.lit(1))
    )
    assert get_largest_partition_share(result_df) < 1 / 4


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, lookup):
    large_lookup_df = spark.range(10**9).withColumnRenamed("id", "key")
    assert "BroadcastHashJoin" in get_physical_plan(skew_join(skewed, lookup, ["key"]))
    assert "BroadcastHashJoin" not in get_physical_plan(
        skew_join(skewed, large_lookup_df, ["key"])
    )


def test_find_hot_keys_detects_only_skewed_keys(as_if_large, skewed):
    assert find_hot_keys(skewed, ["key"]).count() == 2
    assert find_hot_keys(skewed, ["id"]) is None


def test_deduplicate_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        deduplicate(skewed, ["key"], ["id"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_join_lookup_uses_default_for_null_and_unmatched_keys(spark, at_any_size):
    df = table(spark, "code string", [("a",), ("a",), ("b",), (None,)])
    lookup_df = table(
        spark, "code string, label string", [("a", "found"), (None, "null's own")]
    )
    assert_same_rows(
        join_lookup(df, "code", lookup_df, "label", F.lit("other")).collect(),
        [("a", "found"), ("a", "found"), ("b", "other"), (None, "other")],
    )


def test_flag_members_is_consistent_across_strategies(at_any_size, skewed, lookup):
    flagged_rows = flag_members(
        skewed, "key", lookup.select("key"), "member", skewed.select
    ).collect()
    assert len(flagged_rows) == ROW_COUNT
    assert all(
        row.member == (row.key is not None and row.key % 2 == 0) for row in flagged_rows
    )


def test_flag_members_avoids_shuffle_with_many_members_and_few_unmatched_keys(
    spark, skewed
):
    members_df = spark.range(5, 2_000_000)
    flagged_df = flag_members(skewed, "key", members_df, "member", skewed.select)
    assert "hashpartitioning" not in get_physical_plan(flagged_df)
    assert {row.key for row in flagged_df.where("NOT member").collect()} == {
        None,
        0,
        2,
        4,
    }
