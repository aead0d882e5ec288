"""Market basket analysis of products that are ordered together.

A basket is the set of items that one known customer bought at one outlet on one day.
"""

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.text import has_text
from lodgemart.operators.skew import get_shuffle_partitions, skew_join
from lodgemart.sources.scratch import materialize
from lodgemart.staging.layer import Staging

BASKET_KEYS = ("customer_id", "outlet_name", "transaction_date")
# Target items per basket slice. Slicing avoids skew from large baskets, such as house accounts.
SLICE_ITEMS = 64
MIN_PAIR_BASKETS = 2
MIN_ITEMSET_BASKETS = 3
# The minimum support for a frequent itemset is 1 / MIN_SUPPORT_DENOMINATOR.
MIN_SUPPORT_DENOMINATOR = 500


@dataclass(frozen=True)
class Baskets:
    """Basket ``contents``, one row per basket and ``item``, and the total basket ``count``."""

    contents: DataFrame
    count: int

    def of_common_items(self, min_baskets: int) -> tuple[DataFrame, DataFrame]:
        """Return items in at least ``min_baskets`` baskets, and the contents filtered to them."""
        counts_df = self.contents.groupBy("item").agg(F.count("*").alias("baskets"))
        frequent_items_df = materialize(
            counts_df.filter(F.col("baskets") >= min_baskets)
        )
        return frequent_items_df, skew_join(
            self.contents, frequent_items_df, ["item"], "left_semi"
        )


def get_purchases(staging: Staging, *extra_columns: str) -> DataFrame:
    """Return known customers' POS lines that have a date, an item name and a positive quantity."""
    lines_df = staging.pos(
        "customer_id", "transaction_date", "item_name", "quantity", *extra_columns
    ).filter(
        F.isnotnull("transaction_date")
        & has_text("item_name")
        & (F.col("quantity") > 0)
    )
    return staging.of_known_customers(
        lines_df.drop("quantity"), staging.pos_with_repeats
    )


def build_baskets(purchases_df: DataFrame) -> Baskets:
    """Group purchases into baskets, deduplicating each basket's items first."""
    items_df = purchases_df.filter(has_text("outlet_name")).select(
        *BASKET_KEYS, F.col("item_name").alias("item")
    )
    contents_df = materialize(items_df.distinct())
    return Baskets(contents_df, contents_df.select(*BASKET_KEYS).distinct().count())


def generate_item_pairs(contents_df: DataFrame) -> DataFrame:
    """Generate all item pairs within each basket, with ``item_a`` < ``item_b``.

    A basket's items are hash-partitioned into slices, and pairs are generated per tile (a pair of
    slices). This bounds the work per tile regardless of basket size.
    """
    slice_counts_df = contents_df.groupBy(*BASKET_KEYS).agg(
        F.ceil(F.count("*") / SLICE_ITEMS).alias("slices")
    )
    num_slices = F.coalesce("slices", F.lit(1))
    item_slice = F.col("own")
    other_slice = F.col("other")
    tiles_df = (
        skew_join(
            contents_df, materialize(slice_counts_df.filter("slices > 1")), BASKET_KEYS
        )
        .withColumn("own", F.pmod(F.xxhash64("item"), num_slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .groupBy(
            *BASKET_KEYS,
            F.least(item_slice, other_slice).alias("i"),
            F.greatest(item_slice, other_slice).alias("j"),
        )
        .agg(
            F.collect_list(F.when(item_slice <= other_slice, F.col("item"))).alias(
                "left"
            ),
            F.collect_list(F.when(item_slice >= other_slice, F.col("item"))).alias(
                "right"
            ),
        )
    )
    return (
        tiles_df.withColumn("a", F.explode("left"))
        .withColumn("b", F.explode("right"))
        .filter("i < j OR a < b")
        .select(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b"))
    )


def compute_pair_lift(baskets: Baskets) -> DataFrame:
    """Compute the lift of item pairs that occur in at least ``MIN_PAIR_BASKETS`` baskets.

    Items below that threshold cannot be in a qualifying pair, so they are pruned before pairing.
    """
    frequent_items_df, contents_df = baskets.of_common_items(MIN_PAIR_BASKETS)
    pairs_df = (
        generate_item_pairs(contents_df)
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )
    pairs_df = pairs_df.filter(F.col("baskets") >= MIN_PAIR_BASKETS)
    for side in "ab":
        pairs_df = pairs_df.join(
            frequent_items_df.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    lift = F.col("baskets") / F.col("baskets_a") * baskets.count / F.col("baskets_b")
    return pairs_df.select(
        "item_a", "item_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )


def find_frequent_itemsets(baskets: Baskets) -> DataFrame:
    """Find frequent itemsets of any size using parallel FP-growth.

    Only frequent items are collected per basket. Few items qualify, so the arrays stay small.
    """
    min_baskets = max(
        MIN_ITEMSET_BASKETS, math.ceil(baskets.count / MIN_SUPPORT_DENOMINATOR)
    )
    _, contents_df = baskets.of_common_items(min_baskets)
    transactions_df = contents_df.groupBy(*BASKET_KEYS).agg(
        F.collect_list("item").alias("items")
    )
    transactions_df = materialize(transactions_df.select("items"))
    fp_growth = FPGrowth(
        # FPGrowth uses ceil(minSupport * count), so subtracting 0.5 yields exactly min_baskets.
        minSupport=min(1.0, (min_baskets - 0.5) / max(transactions_df.count(), 1)),
        numPartitions=get_shuffle_partitions(transactions_df.sparkSession),
    )
    return (
        fp_growth.fit(transactions_df)
        .freqItemsets.filter(F.col("freq") >= min_baskets)
        .select(
            F.sort_array("items").alias("item_names"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("baskets"),
            (F.col("freq") / baskets.count).alias("support"),
        )
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs and their lift, for planning menu bundles."""
    return compute_pair_lift(
        build_baskets(get_purchases(Staging.of(spark, data_dir), "outlet_name"))
    )


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product combinations that are frequently ordered together."""
    return find_frequent_itemsets(
        build_baskets(get_purchases(Staging.of(spark, data_dir), "outlet_name"))
    )
