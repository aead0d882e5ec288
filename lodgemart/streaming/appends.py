"""Stateless streaming jobs that append incoming rows to warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodgemart.marts.design import BOOKINGS, CUSTOMER
from lodgemart.marts.star import Star
from lodgemart.operators.frames import union_all
from lodgemart.operators.lookups import AUDIT_COLUMNS, with_audit_timestamps
from lodgemart.parallel import map_concurrently
from lodgemart.sources.landing import (
    QUARANTINE,
    is_header,
    validate_records,
    route_records,
)
from lodgemart.sources.schemas import RAW_SCHEMAS
from lodgemart.sources.scratch import materialize
from lodgemart.sources.warehouse import Batch, Warehouse
from lodgemart.staging.bookings import stage_bookings
from lodgemart.staging.layer import Staging
from lodgemart.streaming.runner import backfill_stream, start_stream

HEADERS_TABLE = "landing_headers"


def start_landing_ingest(
    records_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Route incoming CSV records to the four raw tables or to quarantine, and log header rows.

    Each table tracks its own committed batches, so a batch replayed after a restart is written
    only to the tables that are missing it.
    """

    def route_batch(validated_df: DataFrame, batch: Batch) -> None:
        headers_df = validated_df.filter(is_header()).select(
            "target_table", "file_name"
        )

        def append_to_table(table: str) -> None:
            routed_df = (
                headers_df
                if table == HEADERS_TABLE
                else route_records(validated_df, table)
            )
            warehouse.append(table, routed_df, batch)

        validated_df.persist()
        try:
            map_concurrently(
                warehouse.spark,
                append_to_table,
                (*RAW_SCHEMAS, QUARANTINE, HEADERS_TABLE),
            )
        finally:
            validated_df.unpersist()

    return start_stream(
        validate_records(records_df),
        warehouse,
        "landing_records",
        route_batch,
        trigger_interval,
    )


def get_ingestion_totals(warehouse: Warehouse) -> DataFrame:
    """Return cumulative counts of header, loaded and quarantined rows per target table."""
    target_col = F.col("target_table")
    outcome_sources = [
        (HEADERS_TABLE, target_col, "header_rows"),
        *((table, F.lit(table), "loaded_rows") for table in RAW_SCHEMAS),
        (QUARANTINE, target_col, "quarantined_rows"),
    ]
    outcomes_df = union_all(
        warehouse.read(table).select(
            target_expr.alias("target_table"), F.lit(name).alias("outcome")
        )
        for table, target_expr, name in outcome_sources
    )
    outcome_names = dict.fromkeys(name for _, _, name in outcome_sources)
    return outcomes_df.groupBy(target_col).agg(
        *[F.count_if(F.col("outcome") == name).alias(name) for name in outcome_names]
    )


def stream_landing_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    arriving: DataFrame | None = None,
) -> DataFrame:
    """Stream landing CSV records into the raw tables and return the ingestion totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    records_df = arriving or backfill_stream(spark, data_dir, "landing_records")
    start_landing_ingest(records_df, warehouse).awaitTermination()
    return get_ingestion_totals(warehouse)


def start_fact_bookings(
    bookings_df: DataFrame,
    warehouse: Warehouse,
    star: Star,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean incoming bookings, look up their dimension keys and append them to the fact table."""

    def append_batch(staged_df: DataFrame, batch: Batch) -> None:
        facts_df = with_audit_timestamps(
            star.narrowed_to(staged_df).keyed(staged_df, BOOKINGS)
        )
        warehouse.append(
            BOOKINGS.name, facts_df, batch, unknown_members=star.unknown_members
        )

    return start_stream(
        stage_bookings(bookings_df),
        warehouse,
        BOOKINGS.name,
        append_batch,
        trigger_interval,
    )


def stream_fact_bookings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    arriving: DataFrame | None = None,
) -> DataFrame:
    """Stream raw bookings into the fact table using static customer and date dimensions.

    Raises ``FileExistsError`` if another job built the table, since it already has these bookings.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    staging = Staging.of(spark, data_dir)
    commit_info = warehouse.receipt(BOOKINGS.name)
    if commit_info.version and not commit_info.holds(Batch(BOOKINGS.name)):
        raise FileExistsError(
            f"streaming into the built {BOOKINGS.name} would double its rows"
        )
    bookings_df = arriving or backfill_stream(spark, data_dir, BOOKINGS.raw)
    customer_keys_df = materialize(Star(staging).key_pairs(CUSTOMER))
    star = Star(staging, stored={CUSTOMER.name: customer_keys_df}).continuing(
        BOOKINGS, warehouse
    )
    start_fact_bookings(bookings_df, warehouse, star).awaitTermination()
    return warehouse.read(BOOKINGS.name).drop(*AUDIT_COLUMNS)
