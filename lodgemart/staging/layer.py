"""The four staging models over one set of source tables."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.business import GUEST
from lodgemart.marts.descriptions import with_column_comments
from lodgemart.operators.lookups import flag_members
from lodgemart.operators.skew import KeySource
from lodgemart.parallel import map_concurrently, memoize
from lodgemart.sources.schemas import LOOKUP_SCHEMAS
from lodgemart.sources.scratch import materialize
from lodgemart.sources.tables import TableReader, read_table
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.bookings import stage_bookings
from lodgemart.staging.customers import stage_customers
from lodgemart.staging.marketing import stage_marketing
from lodgemart.staging.pos import POS_COLUMNS, clean_lines, stage_stored_pos

# Warehouse table that materializes the staged point-of-sale (POS) lines. This is the only staging
# model that needs a shuffle, and most reports depend on it.
STAGED_LINES = "staged_pos_lines"


def is_personal_id() -> Column:
    """Return whether ``customer_id`` can identify a person: not null, empty or the guest id."""
    return ~F.col("customer_id").isin("", GUEST)


def _line_source_versions(warehouse: Warehouse) -> list[int]:
    return [
        warehouse.receipt(table).version
        for table in ("raw_pos_transactions", *LOOKUP_SCHEMAS)
    ]


def _staged_lines_are_fresh(warehouse: Warehouse) -> bool:
    source_versions = warehouse.receipt(STAGED_LINES).notes.get("made_from")
    return source_versions is not None and source_versions == _line_source_versions(
        warehouse
    )


@dataclass(frozen=True)
class Staging:
    """Lazy, cleaned views of the source tables returned by ``read``.

    Each model takes the column names to select, and returns all columns by default.
    """

    spark: SparkSession
    read: TableReader
    shared_pos: Callable[[], DataFrame] | None = None

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Staging":
        """Create a staging layer over the source tables in a folder, which may be a warehouse."""
        warehouse = Warehouse(spark, data_dir)
        if _staged_lines_are_fresh(warehouse):
            return cls.kept_in(warehouse)
        return cls(spark, cache(partial(read_table, spark, data_dir)))

    @classmethod
    def kept_in(cls, warehouse: Warehouse) -> "Staging":
        """Create a staging layer over a warehouse, persisting POS lines there for later jobs."""
        staging = cls(
            warehouse.spark, cache(partial(read_table, warehouse.spark, warehouse.root))
        )

        def load_pos_lines() -> DataFrame:
            if not _staged_lines_are_fresh(warehouse):
                source_versions = _line_source_versions(warehouse)
                warehouse.replace(
                    STAGED_LINES, staging.pos(), made_from=source_versions
                )
            return warehouse.read(STAGED_LINES)

        return replace(staging, shared_pos=memoize(load_pos_lines))

    def sharing_pos(self, *columns: str) -> "Staging":
        """Return a staging layer that materializes these POS columns once, on first use."""
        if self.shared_pos:
            return self
        return replace(
            self, shared_pos=memoize(lambda: materialize(self.pos(*columns)))
        )

    def bookings(self, *columns: str) -> DataFrame:
        """Return one row per raw booking; see :func:`stage_bookings`."""
        return stage_bookings(self.read("raw_bookings"), *columns)

    def customers(self, *columns: str) -> DataFrame:
        """Return one row per raw profile; see :func:`stage_customers`."""
        return stage_customers(self.read("raw_customers"), *columns)

    def marketing(self, *columns: str) -> DataFrame:
        """Return one row per raw report line; see :func:`stage_marketing`."""
        return stage_marketing(self.read("raw_marketing_performance"), *columns)

    def pos(self, *columns: str) -> DataFrame:
        """Return POS lines deduplicated by raw transaction id; see :func:`stage_stored_pos`."""
        selected_columns = columns or POS_COLUMNS
        if self.shared_pos and set(selected_columns) <= set(self.shared_pos().columns):
            return self.shared_pos().select(*selected_columns)
        return stage_stored_pos(self.read, *columns)

    def pos_with_repeats(self, *columns: str) -> DataFrame:
        """Return all cleaned POS lines, including duplicates. No shuffle is needed."""
        return clean_lines(self.read("raw_pos_transactions"), self.read, *columns)

    def model(self, name: str, *columns: str) -> DataFrame:
        """Return a staging model by its name in the warehouse."""
        return STAGING_MODELS[name](self, *columns)

    def create_views(self) -> None:
        """Register the four models as temporary SQL views with column comments."""

        def register_view(name: str) -> None:
            df = self.model(name)
            df.to(with_column_comments(df.schema)).createOrReplaceTempView(name)

        map_concurrently(self.spark, register_view, STAGING_MODELS)

    def known_customers(self) -> DataFrame:
        """Return the distinct ids of identifiable customers who have a profile."""
        return self.customers("customer_id").filter(is_personal_id()).distinct()

    def of_known_customers(self, df: DataFrame, keys_like: KeySource) -> DataFrame:
        """Filter to rows whose ``customer_id`` is in :meth:`known_customers`."""
        flagged_df = flag_members(
            df, "customer_id", self.known_customers(), "_known", keys_like
        )
        return flagged_df.filter("_known").drop("_known")


STAGING_MODELS = {
    "stg_bookings": Staging.bookings,
    "stg_customers": Staging.customers,
    "stg_pos_transactions": Staging.pos,
    "stg_marketing_performance": Staging.marketing,
}


def stg_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings with standardised codes, repaired check-out dates and revenue in IDR."""
    return Staging.of(spark, data_dir).bookings()


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned customer profiles, with invalid email addresses flagged."""
    return Staging.of(spark, data_dir).customers()


def stg_pos_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated restaurant and bar POS lines with typed dates and amounts."""
    return Staging.of(spark, data_dir).pos()


def stg_marketing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad report lines with standardised names, typed dates and missing spend set to zero."""
    return Staging.of(spark, data_dir).marketing()
