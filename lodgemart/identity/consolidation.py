"""Merge duplicate customer ids in the persisted star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.keys import surrogate_key
from lodgemart.functions.numbers import sum_or_zero
from lodgemart.identity.contacts import build_identity_clusters
from lodgemart.incremental.deliveries import open_table
from lodgemart.marts.design import BOOKINGS, CUSTOMER, POS
from lodgemart.marts.dimensions import profile_sort_key
from lodgemart.marts.star import Star
from lodgemart.operators.dedupe import deduplicate
from lodgemart.operators.frames import union_all
from lodgemart.operators.lookups import join_lookup
from lodgemart.operators.merge import with_keys_of, without_keys_of
from lodgemart.parallel import run_concurrently
from lodgemart.plans.build import BuildReport
from lodgemart.plans.refresh import DataTestsFailed
from lodgemart.quality.checks import run_checks
from lodgemart.quality.suite import KEY_TESTS
from lodgemart.sources.scratch import materialize
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.layer import Staging, is_personal_id

SURVIVORS = "customer_survivors"
_MERGED_TABLES = (CUSTOMER, BOOKINGS, POS)


def choose_survivors(staging: Staging) -> DataFrame:
    """Map each known ``customer_id`` to the ``survivor_id`` of its cluster's top-ranked profile."""
    clusters = build_identity_clusters(staging).filter(
        is_personal_id() & (F.col("cluster_size") > 1)
    )
    members = materialize(clusters.select("customer_id", "cluster_id"))
    profiles = deduplicate(staging.customers(), ["customer_id"], [profile_sort_key()])
    candidates = profiles.join(members, "customer_id")
    survivors = deduplicate(
        candidates, ["cluster_id"], [profile_sort_key(), "customer_id"]
    )
    id_mapping = join_lookup(
        members,
        "cluster_id",
        survivors.select("cluster_id", "customer_id"),
        "survivor_id",
    )
    return (
        staging.known_customers()
        .join(id_mapping, "customer_id", "left")
        .select(
            "customer_id", F.coalesce("survivor_id", "customer_id").alias("survivor_id")
        )
    )


def merge_customers(warehouse: Warehouse, survivors: DataFrame) -> None:
    """Atomically delete non-surviving ids from the dimension and remap their facts to survivors.

    Only files containing those ids are rewritten. Nothing is published if any fact would be left
    with a customer key that is missing from the dimension.
    """
    keys = [surrogate_key(F.col(name)) for name in ("customer_id", "survivor_id")]
    merged_keys = survivors.filter("customer_id != survivor_id").select(keys)
    key_mapping = materialize(merged_keys.toDF(CUSTOMER.key, "survivor_key"))
    join_keys = [CUSTOMER.key]

    def drop_merged(df: DataFrame) -> DataFrame:
        return without_keys_of(df, key_mapping, join_keys)

    def remap_keys(df: DataFrame) -> DataFrame:
        remapped = join_lookup(
            with_keys_of(df, key_mapping, join_keys),
            CUSTOMER.key,
            key_mapping,
            CUSTOMER.key,
        )
        return drop_merged(df).unionByName(
            remapped.withColumn("updated_at", F.current_timestamp())
        )

    with warehouse.all_or_nothing() as txn:
        updates = [
            partial(txn.revise, model.name, key_mapping.select(join_keys), transform)
            for model, transform in zip(
                _MERGED_TABLES, (drop_merged, remap_keys, remap_keys)
            )
        ]
        run_concurrently(
            txn.spark, partial(txn.replace, SURVIVORS, survivors), *updates
        )
        checks = [check for check in KEY_TESTS if check.column == CUSTOMER.key]
        results = run_checks(txn.spark, checks, lambda model, *_: txn.read(model))
        report = BuildReport(results, skipped={model.name for model in _MERGED_TABLES})
        if report.failed:
            raise DataTestsFailed(report)


def summarize_merged_customers(warehouse: Warehouse) -> DataFrame:
    """Return each surviving customer with their id count and totals from the stored fact tables."""
    key = CUSTOMER.key
    survivor_key = surrogate_key(F.col("survivor_id")).alias(key)
    sources = [
        warehouse.read(SURVIVORS).select(survivor_key, "survivor_id"),
        warehouse.read(BOOKINGS.name).select(key, BOOKINGS.key, "net_revenue_idr"),
        warehouse.read(POS.name).select(key, POS.key, "total_amount"),
    ]
    totals = (
        union_all(sources, fill_missing=True)
        .groupBy(key)
        .agg(
            F.count("survivor_id").alias("id_count"),
            F.count(BOOKINGS.key).alias("bookings"),
            F.count(POS.key).alias("pos_lines"),
            sum_or_zero("net_revenue_idr").alias("net_revenue"),
            sum_or_zero("total_amount").alias("fb_amount"),
        )
    )
    profile_columns = ["customer_id", key, "full_name", "email", "loyalty_tier"]
    joined = warehouse.read(CUSTOMER.name).join(totals.filter("id_count > 0"), key)
    return joined.select(*profile_columns, *totals.drop(key).columns)


def consolidate_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge each person's duplicate registrations into one id and remap their facts to it."""
    warehouse = Warehouse(spark, warehouse_dir)
    star = Star.of(spark, data_dir)
    open_tasks = [
        partial(open_table, warehouse, star, model) for model in _MERGED_TABLES
    ]
    survivors, *_ = run_concurrently(
        spark, lambda: materialize(choose_survivors(star.staging)), *open_tasks
    )
    merge_customers(warehouse, survivors)
    return summarize_merged_customers(warehouse)
