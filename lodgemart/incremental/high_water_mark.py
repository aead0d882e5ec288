"""Incremental load of the raw booking table, appending rows created after its high watermark."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.codes import map_values
from lodgemart.functions.dates import safe_date
from lodgemart.incremental.deliveries import (
    delivered_on,
    delivery,
    get_pending_deliveries,
)
from lodgemart.operators.frames import create_local_df
from lodgemart.sources.scratch import materialize
from lodgemart.sources.tables import read_table
from lodgemart.sources.warehouse import Warehouse

TARGET = "raw_bookings"
# Watermarks are ISO date strings, which sort chronologically. The empty string sorts first.
_INITIAL_WATERMARK = ""
_COUNT_COLUMNS = ("appended_rows", "stale_rows", "undated_rows", "target_rows")


def append_after_watermark(warehouse: Warehouse, table: str, feed: DataFrame) -> None:
    """Append the rows created after the watermark from each pending delivery.

    The watermark is committed in the append's receipt, so an interrupted run leaves them in sync.
    """
    days = get_pending_deliveries(warehouse, table, feed)
    if not days:
        return
    target = warehouse.read(table)
    state = warehouse.receipt(table).notes
    created_on = safe_date(F.col("created_at")).cast("string")
    if "mark" not in state:
        max_created, row_count = target.agg(F.max(created_on), F.count("*")).first()
        state = {"mark": max_created or _INITIAL_WATERMARK, "target_rows": row_count}

    pending = feed.filter(delivered_on(*days)).withColumn("created_on", created_on)
    backlog = materialize(pending, partition_by="delivered_on")
    created = F.col("created_on")
    max_created_by_day = dict(
        backlog.groupBy("delivered_on").agg(F.max(created)).collect()
    )
    watermarks = [state["mark"]]
    for day in days:
        watermarks.append(
            max(watermarks[-1], max_created_by_day[day] or _INITIAL_WATERMARK)
        )
    watermark = map_values(
        F.col("delivered_on").cast("string"), dict(zip(map(str, days), watermarks))
    )
    daily_counts = backlog.groupBy("delivered_on").agg(
        F.struct(
            F.count_if(created > watermark).alias("appended_rows"),
            F.count_if(created <= watermark).alias("stale_rows"),
            F.count_if(created.isNull()).alias("undated_rows"),
        )
    )

    for (day, counts), before, after in zip(
        sorted(daily_counts.collect()), watermarks, watermarks[1:]
    ):
        state = {
            "delivered_on": day.isoformat(),
            "mark_before": before,
            "mark": after,
            **counts.asDict(),
            "target_rows": state["target_rows"] + counts.appended_rows,
        }
        new_rows = backlog.filter(delivered_on(day) & (created > before)).select(
            target.columns
        )
        warehouse.append(table, new_rows, delivery(day), **state)


def read_append_log(warehouse: Warehouse, table: str) -> DataFrame:
    """Return per-delivery counts of rows appended and skipped by :func:`append_after_watermark`."""
    appends = [r.notes for r in warehouse.history(table) if "delivered_on" in r.notes]
    entries = {
        (
            date.fromisoformat(metadata["delivered_on"]),
            (
                date.fromisoformat(metadata["mark_before"])
                if metadata["mark_before"]
                else None
            ),
            *(metadata[name] for name in _COUNT_COLUMNS),
        )
        for metadata in appends
    }
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return create_local_df(
        warehouse.spark,
        sorted(entries),
        f"delivered_on date, mark_before date, {counts_ddl}",
    )


def watermark_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each delivery's new bookings to the raw booking table and return the append log."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists(TARGET):
        warehouse.replace(TARGET, read_table(spark, data_dir, TARGET))
    append_after_watermark(
        warehouse, TARGET, read_table(spark, data_dir, "booking_changes")
    )
    return read_append_log(warehouse, TARGET)
