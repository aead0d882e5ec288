"""Incremental refresh of the stored star schema from delivered files.

A delivery contains rows for one raw table. Only the affected ids are restaged, with and without
the delivery, and the difference is applied to the marts. The hotel and product dimensions depend on
all rows, so they are built from small aggregate tables maintained by adding and retracting rows.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.incremental.mart_changes import (
    RowChangeCounts,
    add_rows,
    get_customer_facts,
    swap_rows,
    reassign_guest_facts,
)
from lodgemart.marts import dimensions
from lodgemart.marts.design import (
    BOOKINGS,
    CAMPAIGN,
    CUSTOMER,
    FACTS,
    HOTEL,
    MARKETING,
    POS,
    PRODUCT,
    Dimension,
    Fact,
)
from lodgemart.marts.star import Star
from lodgemart.operators.frames import create_local_df, union_all
from lodgemart.operators.merge import merge_totals, with_keys_of, without_keys_of
from lodgemart.parallel import map_concurrently, run_concurrently
from lodgemart.plans.build import MARTS, build_star, control_total
from lodgemart.plans.refresh import MART_TABLES, SOURCE_TABLES, TEST_RESULTS
from lodgemart.quality.checks import results_to_df
from lodgemart.sources.landing import (
    FILE_KEYS,
    compute_file_statuses,
    validate_records,
    get_valid_rows,
)
from lodgemart.sources.scratch import materialize
from lodgemart.sources.tables import read_table
from lodgemart.sources.warehouse import Batch, Warehouse
from lodgemart.staging.bookings import stage_bookings
from lodgemart.staging.customers import stage_customers
from lodgemart.staging.layer import Staging
from lodgemart.staging.marketing import stage_marketing
from lodgemart.staging.pos import stage_pos

log = logging.getLogger(__name__)

DELIVERY_LOG = "star_deliveries"
APPENDED_FILES = "appended_files"
HOTEL_TALLY = "hotel_tally"
PRODUCT_TALLY = "product_tally"
_LOG_COLUMNS = (
    "delivery int, table_name string, row_count bigint, rows_added bigint, rows_removed bigint, "
    "total_idr double"
)

# Maps each mart affected by a delivery to the callable that updates it.
Changes = Mapping[Dimension | Fact, Callable[[], RowChangeCounts]]


def _aggregate_hotel_counts(staged: DataFrame, sign: int = 1) -> DataFrame:
    return staged.groupBy(HOTEL.natural).agg((sign * F.count("*")).alias("rows"))


def _aggregate_product_stats(lines: DataFrame, sign: int = 1) -> DataFrame:
    price_sum = F.sum("unit_price")
    return lines.groupBy("item_name", "category").agg(
        (sign * F.count("*")).alias("rows"),
        (sign * F.count("unit_price")).alias("prices"),
        (price_sum if sign > 0 else -price_sum).alias("price_sum"),
    )


@dataclass(frozen=True)
class _DeliveryProcessor:
    """Computes mart updates for new raw rows. ``star`` reads the pre-delivery raw tables."""

    warehouse: Warehouse
    star: Star

    def bookings(self, raw: DataFrame) -> Changes:
        staged = stage_bookings(raw)
        return {
            BOOKINGS: partial(self._add_facts, BOOKINGS, staged),
            HOTEL: partial(self._update_hotels, _aggregate_hotel_counts(staged)),
        }

    def reports(self, raw: DataFrame) -> Changes:
        staged = stage_marketing(raw)
        campaigns = dimensions.build_campaign_dimension(staged)
        inserts = campaigns.join(
            self.warehouse.read(CAMPAIGN.name), CAMPAIGN.key, "left_anti"
        )
        return {
            MARKETING: partial(self._add_facts, MARKETING, staged),
            CAMPAIGN: partial(add_rows, self.warehouse, CAMPAIGN, inserts),
            HOTEL: partial(self._update_hotels, _aggregate_hotel_counts(staged)),
        }

    def lines(self, raw: DataFrame) -> Changes:
        read = self.star.staging.read
        ids = raw.select(POS.natural).distinct()
        existing = materialize(with_keys_of(read(POS.raw), ids, [POS.natural]))
        old, new = run_concurrently(
            raw.sparkSession,
            lambda: materialize(stage_pos(existing, read)),
            lambda: materialize(stage_pos(existing.unionByName(raw), read)),
        )

        def update_facts() -> RowChangeCounts:
            star = self.star.narrowed_to(old.union(new))
            return swap_rows(
                self.warehouse, POS, star.keyed(old, POS), star.keyed(new, POS)
            )

        old_with_hotel, new_with_hotel = map(dimensions.at_named_hotel, (old, new))
        return {
            POS: update_facts,
            PRODUCT: partial(
                self._update_products,
                _aggregate_product_stats(old, -1),
                _aggregate_product_stats(new),
            ),
            HOTEL: partial(
                self._update_hotels,
                _aggregate_hotel_counts(old_with_hotel, -1),
                _aggregate_hotel_counts(new_with_hotel),
            ),
        }

    def profiles(self, raw: DataFrame) -> Changes:
        staged = stage_customers(raw)
        join_keys = [CUSTOMER.natural]
        ids = staged.select(join_keys).distinct()
        existing = materialize(
            with_keys_of(self.star.staging.customers(), ids, join_keys)
        )
        existing_ids = existing.select(join_keys).distinct()
        new_ids = materialize(ids.dropna().join(existing_ids, join_keys, "left_anti"))
        old, new = map(
            dimensions.best_profiles, (existing, existing.unionByName(staged))
        )

        def rekey(fact: Fact) -> RowChangeCounts:
            return reassign_guest_facts(
                self.warehouse, fact, get_customer_facts(self.star, fact, new_ids)
            )

        facts_to_rekey = () if new_ids.isEmpty() else (BOOKINGS, POS)
        return {
            CUSTOMER: partial(swap_rows, self.warehouse, CUSTOMER, old, new),
            **{fact: partial(rekey, fact) for fact in facts_to_rekey},
        }

    def _add_facts(self, fact: Fact, staged: DataFrame) -> RowChangeCounts:
        star = (
            self.star.narrowed_to(staged) if CUSTOMER.name in fact.inputs else self.star
        )
        return add_rows(self.warehouse, fact, star.keyed(staged, fact))

    def _update_hotels(self, *deltas: DataFrame) -> RowChangeCounts:
        totals = self._moved(HOTEL_TALLY, [HOTEL.natural], deltas)
        return self._conform(HOTEL, dimensions.build_hotel_dimension(totals))

    def _update_products(self, *deltas: DataFrame) -> RowChangeCounts:
        totals = self._moved(PRODUCT_TALLY, ["item_name", "category"], deltas)
        products = dimensions.aggregate_product_dimension(
            totals, F.sum("price_sum"), F.sum("prices")
        )
        return self._conform(PRODUCT, products)

    def _moved(
        self, table: str, keys: list[str], deltas: tuple[DataFrame, ...]
    ) -> DataFrame:
        self.warehouse.rewrite(
            table, merge_totals([self.warehouse.read(table), *deltas], keys, "rows")
        )
        return self.warehouse.read(table)

    def _conform(self, dimension: Dimension, members: DataFrame) -> RowChangeCounts:
        if self.star.unknown_members:
            members = dimensions.with_unknown_member(members, dimension)
        stored = self.warehouse.read(dimension.name).select(members.columns)
        return swap_rows(self.warehouse, dimension, stored, members)


# One handler per raw table. Their order determines the delivery numbers.
_CHANGE_HANDLERS = {
    BOOKINGS.raw: _DeliveryProcessor.bookings,
    POS.raw: _DeliveryProcessor.lines,
    MARKETING.raw: _DeliveryProcessor.reports,
    "raw_customers": _DeliveryProcessor.profiles,
}
DELIVERY_ORDER = tuple(_CHANGE_HANDLERS)


def _load_star(warehouse: Warehouse) -> Star:
    staging = Staging(warehouse.spark, cache(warehouse.read))
    star = Star(staging, stored={CUSTOMER.name: warehouse.read(CUSTOMER.name)})
    return star.continuing(BOOKINGS, warehouse)


def _get_raw_table_versions(warehouse: Warehouse) -> list[int]:
    return [warehouse.receipt(fact.raw).version for fact in FACTS]


def initialize_star(warehouse: Warehouse, data_dir: str) -> None:
    """Create missing source tables and marts, and rebuild the aggregate tables if stale."""
    spark = warehouse.spark
    missing = [table for table in SOURCE_TABLES if not warehouse.exists(table)]
    read = partial(read_table, spark, data_dir)
    map_concurrently(
        spark, lambda table: warehouse.replace(table, read(table)), missing
    )
    if warehouse.receipt(APPENDED_FILES).notes.get(
        "tallied"
    ) == _get_raw_table_versions(warehouse):
        return
    staging = Staging.kept_in(warehouse)

    def rebuild_aggregates() -> None:
        lines = staging.pos()
        sources = (
            staging.bookings(),
            dimensions.at_named_hotel(lines),
            staging.marketing(),
        )
        warehouse.replace(HOTEL_TALLY, union_all(map(_aggregate_hotel_counts, sources)))
        warehouse.replace(PRODUCT_TALLY, _aggregate_product_stats(lines))

    existing_marts = list(filter(warehouse.exists, MART_TABLES))
    run_concurrently(
        spark,
        rebuild_aggregates,
        lambda: build_star(Star(staging), warehouse, checks=(), keep=existing_marts),
    )
    empty_df = create_local_df(
        spark, [], ", ".join(f"{name} string" for name in FILE_KEYS)
    )
    warehouse.append(
        APPENDED_FILES, empty_df, tallied=_get_raw_table_versions(warehouse)
    )


def _apply_and_summarize_changes(
    warehouse: Warehouse, delivery_number: int, changes: Changes
) -> DataFrame:
    """Apply the changes and return each mart's row count, change counts and control total."""

    def update_and_summarize(model: Dimension | Fact) -> tuple:
        change_counts = changes.get(model, RowChangeCounts)()
        row_count, total = (
            warehouse.read(model.name).agg(F.count("*"), control_total(model)).first()
        )
        return delivery_number, model.name, row_count, *change_counts, total

    summaries = map_concurrently(warehouse.spark, update_and_summarize, MARTS)
    return create_local_df(warehouse.spark, summaries.values(), _LOG_COLUMNS)


def apply_delivery(warehouse: Warehouse, table: str, validated: DataFrame) -> None:
    """Append new valid files to a raw table and update the marts in a single transaction.

    ``validated`` holds the delivered records as returned by :func:`validate_records`.
    """
    file_statuses = compute_file_statuses(
        validated.filter(F.col("target_table") == table)
    )
    valid_files = file_statuses.filter(F.col("status") == "loaded").select(*FILE_KEYS)
    new_files = materialize(
        without_keys_of(valid_files, warehouse.read(APPENDED_FILES), FILE_KEYS)
    )
    delivery_number = DELIVERY_ORDER.index(table) + 1
    log_receipt = warehouse.receipt(DELIVERY_LOG)
    if log_receipt.holds(Batch(table)) and new_files.isEmpty():
        return
    raw = materialize(
        get_valid_rows(with_keys_of(validated, new_files, FILE_KEYS), table)
    )
    with warehouse.all_or_nothing() as txn:
        changes = _CHANGE_HANDLERS[table](
            _DeliveryProcessor(txn, _load_star(warehouse)), raw
        )
        log_df, _ = run_concurrently(
            txn.spark,
            lambda: _apply_and_summarize_changes(txn, delivery_number, changes),
            lambda: txn.append(table, raw),
        )
        if log_receipt.version:
            log_df = log_df.union(
                txn.read(DELIVERY_LOG).filter(F.col("delivery") != delivery_number)
            )
        txn.rewrite(DELIVERY_LOG, log_df.coalesce(1), Batch(table, log_receipt.version))
        txn.append(APPENDED_FILES, new_files, tallied=_get_raw_table_versions(txn))


def incremental_star_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append valid delivered files to the raw tables and refresh the star schema incrementally.

    Returns each mart's change counts and totals for the latest delivery to each raw table. The
    data tests run at the end and are non-blocking; their results are in ``data_test_results``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    _, validated = run_concurrently(
        spark,
        lambda: initialize_star(warehouse, data_dir),
        lambda: materialize(
            validate_records(read_table(spark, data_dir, "landing_records"))
        ),
    )
    for table in DELIVERY_ORDER:
        apply_delivery(warehouse, table, validated)
    report = build_star(_load_star(warehouse), warehouse, gate=False, keep=MART_TABLES)
    warehouse.rewrite(TEST_RESULTS, results_to_df(spark, report.results).coalesce(1))
    log.info("models with failing data tests: %s", sorted(report.failed))
    return warehouse.read(DELIVERY_LOG)
