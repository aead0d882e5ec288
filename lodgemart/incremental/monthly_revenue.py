"""Monthly revenue per hotel, maintained incrementally by adding and retracting bookings."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.business import CALENDAR
from lodgemart.functions.dates import date_literal, year_month
from lodgemart.functions.numbers import MONEY
from lodgemart.incremental.bookings import booking_changes
from lodgemart.incremental.deliveries import (
    change_order,
    delivered_on,
    delivery,
    get_effective_changes,
    is_newer_than,
    get_pending_deliveries,
    get_stored_versions,
)
from lodgemart.operators.frames import alias_columns, union_all
from lodgemart.operators.merge import merge_totals
from lodgemart.operators.skew import skew_join
from lodgemart.parallel import run_concurrently
from lodgemart.sources.scratch import materialize
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.layer import Staging

REPORT_TABLE = "monthly_revenue"
CONTRIBUTIONS_TABLE = "monthly_revenue_bookings"
# Larger amounts must be data entry errors, but they still count and could overflow a decimal sum.
MAX_SUMMABLE_AMOUNT = 1e18
_GROUP_COLUMNS = ("hotel_name", "year_month", "outsize")
_AMOUNT_COLUMNS = {
    "gross_revenue": "gross_revenue_idr",
    "net_revenue": "net_revenue_idr",
}
_BOOKING_COLUMNS = (
    "booking_id",
    "hotel_name",
    "check_in_date",
    *_AMOUNT_COLUMNS.values(),
)


def _aggregate_signed_totals(bookings: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate bookings weighted by a ``sign`` of 1 (addition) or -1 (retraction).

    Retractions must cancel exactly, so amounts are summed as decimals and oversized ones are
    counted in separate rows, grouped by ``outsize``. ``valued`` counts the bookings with non-null
    amounts, which distinguishes a zero sum from a null sum.
    """
    sign = F.col("sign")
    is_oversized = (
        F.greatest(*map(F.abs, _AMOUNT_COLUMNS.values())) > MAX_SUMMABLE_AMOUNT
    )
    groups = {
        "year_month": year_month("check_in_date"),
        "outsize": F.when(is_oversized, F.struct(*_AMOUNT_COLUMNS.values())),
    }
    sums = {
        name: F.sum(F.when(~is_oversized, sign * F.col(amount)).cast(MONEY))
        for name, amount in _AMOUNT_COLUMNS.items()
    }
    return (
        bookings.filter(F.isnotnull("hotel_name") & CALENDAR.covers("check_in_date"))
        .groupBy(*group_cols, "hotel_name", *alias_columns(groups))
        .agg(
            F.sum(sign).alias("bookings"),
            F.sum(F.when(F.isnotnull("gross_revenue_idr"), sign)).alias("valued"),
            *alias_columns(sums),
        )
    )


def _compute_revenue_deltas(
    contributions: DataFrame, feed: DataFrame, days: Sequence[date]
) -> tuple[DataFrame, DataFrame]:
    """Return the effective booking changes and the revenue deltas for each given delivery.

    Only bookings in ``contributions`` that appear in the deliveries are considered.
    """
    key = "booking_id"
    delivered = booking_changes(feed.filter(delivered_on(*days)), *_BOOKING_COLUMNS)
    changes = materialize(get_effective_changes(delivered, key, days))
    stored = materialize(get_stored_versions(contributions, changes, key))
    latest_stored = stored.groupBy(key).agg(
        F.max(change_order()).alias("stored_change")
    )
    versions = materialize(
        changes.join(latest_stored, key, "left")
        .filter(is_newer_than("stored_change"))
        .withColumn(
            "replaced_in", F.lead("turn").over(Window.partitionBy(key).orderBy("turn"))
        )
    )
    first_updates = versions.groupBy(key).agg(F.min("turn").alias("replaced_in"))
    retractions = union_all(
        df.select(
            *_BOOKING_COLUMNS,
            F.col("replaced_in").alias("turn"),
            F.lit(-1).alias("sign"),
        )
        for df in (
            skew_join(stored, first_updates, [key], "inner"),
            versions.filter(F.isnotnull("replaced_in")),
        )
    )
    additions = versions.select(*_BOOKING_COLUMNS, "turn", F.lit(1).alias("sign"))
    return versions, materialize(
        _aggregate_signed_totals(additions.unionByName(retractions), "turn")
    )


def update_monthly_revenue(
    warehouse: Warehouse, snapshot: DataFrame, feed: DataFrame
) -> None:
    """Build the report from the snapshot if missing, then append a version per pending delivery.

    Each booking's contribution is stored alongside the report, so later runs need neither the
    snapshot nor the earlier deliveries.
    """
    if not warehouse.exists(REPORT_TABLE):
        warehouse.replace(CONTRIBUTIONS_TABLE, snapshot.select(*_BOOKING_COLUMNS))
        initial_totals = _aggregate_signed_totals(
            warehouse.read(CONTRIBUTIONS_TABLE).withColumn("sign", F.lit(1))
        )
        warehouse.replace(
            REPORT_TABLE,
            _with_version_columns(initial_totals, 0, F.lit(None).cast("date")),
        )
    pending = get_pending_deliveries(warehouse, REPORT_TABLE, feed)
    if not pending:
        return
    versions, deltas = _compute_revenue_deltas(
        warehouse.read(CONTRIBUTIONS_TABLE), feed, pending
    )
    upsert = warehouse.start_backlog(CONTRIBUTIONS_TABLE, versions.select("booking_id"))
    for delivery_index, day in enumerate(pending, start=1):
        in_delivery = F.col("turn") == delivery_index
        contributions = versions.filter(in_delivery).select(
            *_BOOKING_COLUMNS, "changed_at", "change_id"
        )
        with warehouse.all_or_nothing() as txn:
            run_concurrently(
                txn.spark,
                partial(upsert, contributions, within=txn),
                partial(_append_report_version, txn, day, deltas.filter(in_delivery)),
            )


def _append_report_version(warehouse: Warehouse, day: date, moves: DataFrame) -> None:
    last_version = len(warehouse.receipt(REPORT_TABLE).batches)
    parts = (warehouse.read(REPORT_TABLE).filter(F.col("turn") == last_version), moves)
    totals = merge_totals(
        [part.drop("turn", "delivered_on") for part in parts],
        _GROUP_COLUMNS,
        "bookings",
    )
    warehouse.append(
        REPORT_TABLE,
        _with_version_columns(totals, last_version + 1, date_literal(day)),
        delivery(day),
    )


def _with_version_columns(totals: DataFrame, version: int, day: Column) -> DataFrame:
    return totals.withColumns({"turn": F.lit(version), "delivered_on": day})


def monthly_revenue_history(warehouse: Warehouse) -> DataFrame:
    """Return the stored report as of each delivery."""

    def sum_revenue(name: str) -> Column:
        oversized_amount = F.col("outsize")[_AMOUNT_COLUMNS[name]] * F.col("bookings")
        amount = F.sum(F.coalesce(oversized_amount, F.col(name).cast("double")))
        return F.when(F.sum("valued") > 0, amount).alias(name)

    return (
        warehouse.read(REPORT_TABLE)
        .filter(F.col("turn") > 0)
        .groupBy("delivered_on", "hotel_name", "year_month")
        .agg(F.sum("bookings").alias("bookings"), *map(sum_revenue, _AMOUNT_COLUMNS))
    )


def incremental_monthly_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update monthly revenue from the booking change feed and return it as of each delivery."""
    warehouse = Warehouse(spark, warehouse_dir)
    staging = Staging.of(spark, data_dir)
    update_monthly_revenue(
        warehouse, staging.bookings(*_BOOKING_COLUMNS), staging.read("booking_changes")
    )
    return monthly_revenue_history(warehouse)
