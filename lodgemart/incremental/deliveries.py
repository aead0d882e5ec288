"""Utilities for merging change feed deliveries into a stored table.

Each feed row holds the full record after a change, plus its ``change_id``, the source change
timestamp ``changed_at``, and the delivery date ``delivered_on``.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.dates import date_literal
from lodgemart.marts.design import Dimension, Fact
from lodgemart.marts.star import Star
from lodgemart.operators.dedupe import deduplicate
from lodgemart.operators.lookups import AUDIT_COLUMNS
from lodgemart.operators.merge import with_keys_of
from lodgemart.parallel import run_concurrently
from lodgemart.sources.scratch import materialize
from lodgemart.sources.warehouse import Batch, Warehouse

FEED_COLUMNS = ("change_id", "changed_at", "delivered_on")


def delivery(day: date) -> Batch:
    """Return the batch identifier for the given delivery date."""
    return Batch(day.isoformat())


def delivered_on(*days: date) -> Column:
    """Return a predicate matching feed rows delivered on any of the given dates."""
    return F.col("delivered_on").isin(*map(date_literal, days))


def get_pending_deliveries(
    warehouse: Warehouse, table: str, feed: DataFrame
) -> list[date]:
    """Return the sorted dates of deliveries not yet applied to the table."""
    receipt = warehouse.receipt(table)
    days = [
        row.delivered_on for row in feed.select("delivered_on").distinct().collect()
    ]
    return sorted(day for day in days if not receipt.holds(delivery(day)))


def change_order() -> Column:
    """Return the ordering key for changes to a record. The greatest value takes precedence."""
    return F.struct("changed_at", "change_id")


def is_newer_than(stored_change_col: str) -> Column:
    """Match changes that are newer than the stored row by :func:`change_order`, or have no such row.

    A row that has never been changed has nulls in its struct, which sort before any change.
    """
    return F.isnull(stored_change_col) | (change_order() > F.col(stored_change_col))


def get_stored_versions(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the stored rows for the changed keys, with their last change's metadata, if any."""
    missing_columns = {
        name: F.lit(None).cast(changes.schema[name].dataType)
        for name in ("changed_at", "change_id")
        if name not in stored.columns
    }
    return with_keys_of(stored, changes, [key]).withColumns(missing_columns)


def get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change for each key."""
    return deduplicate(changes, keys, [F.desc("changed_at"), F.desc("change_id")])


def get_effective_changes(
    changes: DataFrame, key: str, days: Sequence[date]
) -> DataFrame:
    """Return the changes that take effect when deliveries are applied in the order of ``days``.

    Each is the latest for its key in its own and all earlier deliveries. ``turn`` is the delivery's
    1-based position in ``days``. However often a key changes, its window has one row per delivery.
    """
    delivery_index = F.array_position(
        F.array(*map(date_literal, days)), F.col("delivered_on")
    )
    running_max = F.max(change_order()).over(Window.partitionBy(key).orderBy("turn"))
    return (
        get_latest_changes(changes, key, "delivered_on")
        .withColumn("turn", delivery_index)
        .withColumn("wins", change_order() == running_max)
        .filter("wins")
        .drop("wins")
    )


def open_table(warehouse: Warehouse, star: Star, model: Dimension | Fact) -> None:
    """Initialize a mart table from the snapshot if it does not exist."""
    if not warehouse.exists(model.name):
        star.store(model, warehouse)


def merge_deliveries(
    warehouse: Warehouse,
    star: Star,
    model: Dimension | Fact,
    feed: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert each pending delivery into a mart table atomically, oldest first.

    ``transform`` maps feed rows to the table's schema, retaining the ``FEED_COLUMNS``. A change
    never overwrites a newer one, and an updated row keeps its ``created_at``.
    """
    initialize_table = partial(open_table, warehouse, star, model)
    days = get_pending_deliveries(warehouse, model.name, feed)
    if not days:
        initialize_table()
        return

    def load_pending_changes() -> DataFrame:
        rows = transform(feed.filter(delivered_on(*days)))
        return materialize(get_effective_changes(rows, model.natural, days))

    _, changes = run_concurrently(
        warehouse.spark, initialize_table, load_pending_changes
    )
    _upsert_backlog(warehouse, model.name, model.natural, changes, days)


def _upsert_backlog(
    warehouse: Warehouse, table: str, key: str, changes: DataFrame, days: Sequence[date]
) -> None:
    """Look up the stored rows once for all deliveries, then upsert only the newer changes."""
    now = F.lit(datetime.now(UTC))
    stored = get_stored_versions(warehouse.read(table), changes, key)
    stored_metadata = stored.groupBy(key).agg(
        F.min("created_at").alias("created_at"),
        F.max(change_order()).alias("stored_change"),
    )
    upserts = materialize(
        changes.join(stored_metadata, key, "left")
        .filter(is_newer_than("stored_change"))
        .select(
            *changes.drop("turn").columns,
            F.coalesce("created_at", now).alias("created_at")
        ),
        partition_by="delivered_on",
    )
    upsert = warehouse.start_backlog(table, upserts.select(key))
    for day in days:
        rows = upserts.filter(delivered_on(day)).drop("delivered_on")
        upsert(rows.withColumn("updated_at", F.lit(datetime.now(UTC))), delivery(day))


def read_merged_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a merged table's data columns and the ``change_id`` that last wrote each row, if any."""
    df = warehouse.read(table).drop("changed_at", *AUDIT_COLUMNS)
    if "change_id" in df.columns:
        return df
    return df.withColumn("change_id", F.lit(None).cast("long"))
