"""Fuzzy name matching: find customers in the same city whose names are within edit distance 1."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.text import empty_to_null
from lodgemart.marts.dimensions import best_profiles
from lodgemart.operators.near_texts import find_single_edit_pairs
from lodgemart.operators.skew import get_shuffle_partitions, skew_join
from lodgemart.sources.scratch import materialize
from lodgemart.staging.layer import Staging, is_personal_id

_NAME_KEY_COLUMNS = ("city", "name")


def normalize_profiles(staging: Staging) -> DataFrame:
    """Return each known customer's lowercased ``name``, ``city`` and ``nationality`` (nullable)."""
    profiles = best_profiles(staging.customers().filter(is_personal_id()))
    return materialize(
        profiles.select(
            "customer_id",
            F.lower(empty_to_null(F.col("full_name"))).alias("name"),
            F.lower("city").alias("city"),
            F.lower("nationality").alias("nationality"),
        )
    )


def group_by_name_and_city(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group customers by name and city, using each group's smallest id as its ``leader``.

    Returns the mapping of ``customer_id`` to leader, and the leader pairs ``a`` and ``b`` whose
    names are one edit apart. Each spelling is compared once, however many customers share it.
    """
    eligible = profiles.dropna(subset=list(_NAME_KEY_COLUMNS))
    name_groups = materialize(
        eligible.groupBy(*_NAME_KEY_COLUMNS).agg(F.min("customer_id").alias("leader"))
    )
    members = skew_join(eligible, name_groups, _NAME_KEY_COLUMNS, "inner").select(
        "leader", "customer_id"
    )
    return materialize(members), find_single_edit_pairs(
        name_groups, "leader", ["city"], "name"
    )


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all customer pairs in the same city whose names differ by at most one code point."""
    return find_similar_name_pairs(normalize_profiles(Staging.of(spark, data_dir)))


def find_similar_name_pairs(profiles: DataFrame) -> DataFrame:
    """Return same-city pairs ``customer_a`` < ``customer_b`` with name edit ``distance`` 0 or 1."""
    members, fuzzy_pairs = group_by_name_and_city(profiles)
    leader = F.col("leader")
    exact_pairs = (
        members.filter(leader != F.col("customer_id")).select(leader, leader).distinct()
    )
    group_pairs = fuzzy_pairs.withColumn("distance", F.lit(1)).union(
        exact_pairs.withColumn("distance", F.lit(0))
    )
    left_members = skew_join(
        members.toDF("a", "one"), materialize(group_pairs), ["a"], "inner"
    )
    # Repartition to spread large groups across tasks before the join expands them into pairs.
    repartitioned = materialize(
        left_members.repartition(
            get_shuffle_partitions(left_members.sparkSession), "one"
        )
    )
    return (
        skew_join(repartitioned, members.toDF("b", "other"), ["b"], "inner")
        .filter((F.col("distance") == 1) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("customer_a"),
            F.greatest("one", "other").alias("customer_b"),
            "distance",
        )
    )
