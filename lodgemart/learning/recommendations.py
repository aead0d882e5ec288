"""Product recommendations using cluster-based collaborative filtering.

Customers are clustered by purchase history and recommended their cluster's top-scoring items.
This avoids both pairwise customer comparisons and a customer-product cross join.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.dates import date_literal
from lodgemart.learning.metrics import report_metrics
from lodgemart.operators.dedupe import top_n_per_group
from lodgemart.operators.running import sum_before, with_running_aggregates
from lodgemart.operators.skew import skew_join
from lodgemart.parallel import run_concurrently
from lodgemart.reports.baskets import get_purchases
from lodgemart.sources.scratch import materialize
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.layer import Staging

RECOMMENDATIONS = "recommendations"
HELD_OUT_FROM = date(2024, 7, 1)
RECOMMENDATIONS_PER_CUSTOMER = 5
NUM_TASTE_CLUSTERS = 8
# Hashing items into buckets bounds the feature vector size regardless of purchase history.
ITEM_HASH_BUCKETS = 4096
# Weight, in customers, of the prior that shrinks a cluster's item score towards the global rate.
PRIOR_CUSTOMERS = 5

_PURCHASE_KEY = ["customer_id", "item_name"]


def _build_customer_features(purchases: DataFrame) -> DataFrame:
    """Return each customer's purchased item count (``tried``) and item hash buckets (``slots``)."""
    return materialize(
        purchases.groupBy("customer_id").agg(
            F.count("*").alias("tried"),
            F.collect_set(F.pmod(F.hash("item_name"), F.lit(ITEM_HASH_BUCKETS))).alias(
                "slots"
            ),
        )
    )


def _assign_taste_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customers with cosine k-means, replacing ``slots`` with the cluster id ``taste``."""
    if customers.isEmpty():
        return customers.select("customer_id", "tried", F.lit(0).alias("taste"))
    hashing_tf = HashingTF(
        inputCol="slots", outputCol="features", numFeatures=4 * ITEM_HASH_BUCKETS
    )
    features_df = hashing_tf.transform(customers)
    kmeans = KMeans(
        k=NUM_TASTE_CLUSTERS,
        distanceMeasure="cosine",
        seed=1,
        maxIter=12,
        predictionCol="taste",
    )
    return materialize(
        kmeans.fit(features_df)
        .transform(features_df)
        .select("customer_id", "tried", "taste")
    )


def score_items_by_cluster(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Score each item per cluster as the smoothed share of the cluster's customers who bought it."""
    cluster_sizes = dict(customers.groupBy("taste").count().collect()) or {0: 1}
    buyer_counts = (
        skew_join(purchases, customers, ["customer_id"], "inner")
        .groupBy("item_name")
        .agg(
            (F.count("*") / sum(cluster_sizes.values())).alias("overall"),
            *[
                F.count_if(F.col("taste") == cluster).alias(f"buyers_{cluster}")
                for cluster in cluster_sizes
            ],
        )
    )
    prior = F.col("overall") * PRIOR_CUSTOMERS
    scores = [
        F.struct(
            F.lit(cluster),
            (F.col(f"buyers_{cluster}") + prior) / (size + PRIOR_CUSTOMERS),
        )
        for cluster, size in cluster_sizes.items()
    ]
    return buyer_counts.select(
        "item_name", F.inline(F.array(*scores)).alias("taste", "score")
    )


def recommend_new_items(
    customers: DataFrame, scores: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return each customer's top N items by score, excluding those already purchased.

    At most ``tried`` items are excluded, so only the cluster's top ``tried`` + N are candidates.
    """
    ranked_items = with_running_aggregates(
        scores.withColumn("worse", -F.col("score")),
        ["taste"],
        ["worse", "item_name"],
        place=sum_before(F.lit(1)),
    )
    ranks = F.explode(
        F.sequence(F.lit(0), F.col("tried") + (RECOMMENDATIONS_PER_CUSTOMER - 1))
    )
    candidates = skew_join(
        customers.withColumn("place", ranks),
        materialize(ranked_items),
        ["taste", "place"],
        "inner",
    )
    new_items = candidates.join(purchases, _PURCHASE_KEY, "left_anti")
    return top_n_per_group(
        new_items, ["customer_id"], ["place"], RECOMMENDATIONS_PER_CUSTOMER, "item_rank"
    ).select("customer_id", "item_rank", "item_name", "score")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    held_out_from: date = HELD_OUT_FROM,
) -> DataFrame:
    """Recommend five new products per customer, training on purchases before ``held_out_from``.

    Reports hit counts on the held-out purchases for both the model and a popularity baseline.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    is_before_cutoff = F.col("transaction_date") < date_literal(held_out_from)
    history = materialize(
        get_purchases(Staging.of(spark, data_dir))
        .groupBy(_PURCHASE_KEY)
        .agg(
            F.bool_or(is_before_cutoff).alias("earlier"),
            F.bool_or(~is_before_cutoff).alias("later"),
        )
    )
    train_df, holdout_df = (
        history.filter(split).select(_PURCHASE_KEY) for split in ("earlier", "later")
    )
    customers = _build_customer_features(train_df)

    def run_model() -> int:
        clustered_df = _assign_taste_clusters(customers)
        warehouse.replace(
            RECOMMENDATIONS,
            recommend_new_items(
                clustered_df, score_items_by_cluster(train_df, clustered_df), train_df
            ),
        )
        return warehouse.read(RECOMMENDATIONS).join(holdout_df, _PURCHASE_KEY).count()

    def run_baseline() -> int:
        single_cluster = F.lit(0).alias("taste")
        popularity = train_df.groupBy("item_name").agg(
            single_cluster, F.count("*").alias("score")
        )
        pooled_df = customers.select("customer_id", "tried", single_cluster)
        return (
            recommend_new_items(pooled_df, popularity, train_df)
            .join(holdout_df, _PURCHASE_KEY)
            .count()
        )

    model_hits, baseline_hits = run_concurrently(spark, run_model, run_baseline)
    report_metrics(
        warehouse, RECOMMENDATIONS, model_hits=model_hits, baseline_hits=baseline_hits
    )
    return warehouse.read(RECOMMENDATIONS)
