"""Customer updates (SCD Type 1) and history (SCD Type 2) from the profile change feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.business import UNKNOWN
from lodgemart.functions.numbers import sum_or_zero
from lodgemart.incremental.deliveries import (
    FEED_COLUMNS,
    get_latest_changes,
    merge_deliveries,
    read_merged_table,
    open_table,
)
from lodgemart.incremental.mart_changes import (
    add_rows,
    get_customer_facts,
    reassign_guest_facts,
)
from lodgemart.marts.design import CUSTOMER, POS
from lodgemart.marts.dimensions import best_profiles, to_customer_dimension_rows
from lodgemart.marts.star import Star
from lodgemart.operators.dedupe import deduplicate
from lodgemart.operators.lookups import join_lookup
from lodgemart.operators.merge import with_keys_of
from lodgemart.operators.running import (
    as_of_join,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from lodgemart.parallel import run_concurrently
from lodgemart.sources.scratch import materialize
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.customers import PROFILE_COLUMNS, stage_customers
from lodgemart.staging.layer import Staging, is_personal_id

HISTORY_TABLE = "dim_customer_history"
TRACKED_COLUMNS = ("email", "loyalty_tier")


def customer_changes(feed: DataFrame) -> DataFrame:
    """Convert feed rows with a personal id to dimension rows, retaining the ``FEED_COLUMNS``."""
    staged = stage_customers(feed, "customer_id", *PROFILE_COLUMNS, *FEED_COLUMNS)
    return to_customer_dimension_rows(staged.filter(is_personal_id()), *FEED_COLUMNS)


def customer_scd1_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest profiles into the stored customer dimension (SCD Type 1)."""
    warehouse = Warehouse(spark, warehouse_dir)
    star = Star.of(spark, data_dir)
    feed = star.staging.read("customer_changes")
    merge_deliveries(warehouse, star, CUSTOMER, feed, customer_changes)
    return read_merged_table(warehouse, CUSTOMER.name)


def build_customer_timeline(staging: Staging) -> DataFrame:
    """Return each customer's tracked values by ``valid_from`` (null for the initial profile).

    Changes are ordered by event time, regardless of how late they were delivered.
    """
    initial_profiles = best_profiles(staging.customers().filter(is_personal_id()))
    changes = get_latest_changes(
        customer_changes(staging.read("customer_changes")), "customer_id", "changed_at"
    )
    return changes.select(
        "customer_id", *TRACKED_COLUMNS, F.col("changed_at").alias("valid_from")
    ).unionByName(
        initial_profiles.select("customer_id", *TRACKED_COLUMNS),
        allowMissingColumns=True,
    )


def build_scd2_versions(
    timeline: DataFrame, key: str, tracked_cols: tuple[str, ...]
) -> DataFrame:
    """Build a numbered version for each change in tracked values, valid until the next starts."""
    state = F.struct(*tracked_cols)
    valid_from = F.col("valid_from")
    entries = with_running_aggregates(
        timeline,
        [key],
        ["valid_from"],
        previous=max_before(F.struct(valid_from, state.alias("state"))),
    )
    changes = entries.filter(~state.eqNullSafe(F.col("previous.state"))).drop(
        "previous"
    )
    return with_running_aggregates(
        changes,
        [key],
        ["valid_from"],
        earlier=sum_before(F.lit(1)),
        valid_to=min_after(valid_from),
    ).select(
        key,
        (F.col("earlier") + 1).alias("version"),
        *tracked_cols,
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def customer_scd2_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each customer's email address and loyalty tier."""
    warehouse = Warehouse(spark, warehouse_dir)
    timeline = build_customer_timeline(Staging.of(spark, data_dir))
    warehouse.replace(
        HISTORY_TABLE, build_scd2_versions(timeline, "customer_id", TRACKED_COLUMNS)
    )
    return warehouse.read(HISTORY_TABLE)


def revenue_by_tier_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate room revenue by the customer's loyalty tier at booking time and current tier."""
    staging = Staging.of(spark, data_dir)
    tiers = materialize(build_customer_timeline(staging).drop("email"))
    current_tiers = deduplicate(tiers, ["customer_id"], [F.desc("valid_from")]).select(
        "customer_id", F.col("loyalty_tier").alias("tier_now")
    )
    # Pre-aggregate by customer and day to limit skew from large accounts such as tour operators.
    daily_bookings = (
        staging.bookings("customer_id", "booking_created_at", "net_revenue_idr")
        .withColumn("booked_at", F.col("booking_created_at").cast("timestamp_ntz"))
        .groupBy("customer_id", "booked_at")
        .agg(
            F.count("*").alias("bookings"),
            F.sum("net_revenue_idr").alias("net_revenue"),
        )
    )
    return (
        as_of_join(daily_bookings, tiers, ["customer_id"], "booked_at", "valid_from")
        .join(current_tiers, "customer_id", "left")
        .groupBy(
            F.coalesce("loyalty_tier", F.lit(UNKNOWN)).alias("tier_then"),
            F.coalesce("tier_now", F.lit(UNKNOWN)).alias("tier_now"),
        )
        .agg(
            F.sum("bookings").alias("bookings"),
            sum_or_zero("net_revenue").alias("net_revenue"),
        )
    )


def get_late_arriving_customers(staging: Staging) -> DataFrame:
    """Return the latest change for each customer in the feed who has no registered profile.

    ``known_since`` is the date of the first delivery that included the customer.
    """
    changes = customer_changes(staging.read("customer_changes"))
    first_seen = changes.groupBy("customer_id").agg(
        F.min("delivered_on").alias("known_since")
    )
    late_customers = first_seen.join(
        staging.known_customers(), "customer_id", "left_anti"
    )
    return materialize(
        get_latest_changes(changes, "customer_id").join(late_customers, "customer_id")
    )


def late_customer_rekey(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rekey point-of-sale lines from the guest member to their late-arriving customers.

    The stored dimension and fact are updated atomically, and only for those customers. Returns
    their point-of-sale lines.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    star = Star.of(spark, data_dir).continuing(POS, warehouse)

    def get_late_customers_and_lines() -> tuple[DataFrame, DataFrame]:
        customers = get_late_arriving_customers(star.staging)
        return customers, get_customer_facts(star, POS, customers)

    init_tasks = [
        partial(open_table, warehouse, star, model) for model in (CUSTOMER, POS)
    ]
    (late_customers, lines), *_ = run_concurrently(
        spark, get_late_customers_and_lines, *init_tasks
    )
    stored = warehouse.read(CUSTOMER.name).select("customer_id")
    inserts = late_customers.join(
        with_keys_of(stored, late_customers, ["customer_id"]),
        "customer_id",
        "left_anti",
    )
    with warehouse.all_or_nothing() as txn:
        run_concurrently(
            spark,
            lambda: add_rows(txn, CUSTOMER, inserts.drop("known_since", *FEED_COLUMNS)),
            lambda: reassign_guest_facts(txn, POS, lines),
        )
    enriched = join_lookup(
        lines,
        "customer_id",
        late_customers.select("customer_id", "known_since"),
        "known_since",
    )
    return enriched.select(
        "pos_transaction_id",
        "customer_id",
        "customer_key",
        "known_since",
        "total_amount",
    )
