"""The star schema built on the staging layer, and full-refresh jobs for individual tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.business import CALENDAR, GUEST
from lodgemart.functions.dates import Period
from lodgemart.functions.keys import surrogate_key
from lodgemart.marts import dimensions
from lodgemart.marts.design import (
    BOOKINGS,
    CAMPAIGN,
    CUSTOMER,
    DATE,
    HOTEL,
    MARKETING,
    POS,
    PRODUCT,
    Dimension,
    Fact,
)
from lodgemart.marts.facts import build_fact_rows
from lodgemart.operators.lookups import AUDIT_COLUMNS, with_audit_timestamps
from lodgemart.operators.merge import with_keys_of
from lodgemart.operators.skew import KeySource, is_broadcastable
from lodgemart.sources.scratch import materialize
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.layer import Staging


@dataclass(frozen=True)
class Star:
    """Builds dimension and fact DataFrames lazily.

    With ``unknown_members``, every foreign key has a dimension row, so inner joins drop no facts.
    Foreign keys are resolved against the dimensions in ``stored`` when available. With
    ``facts_by_day``, fact tables are partitioned by their main date key, so a filter on the date
    dimension enables dynamic partition pruning. This is worthwhile from tens of MB per day.
    """

    staging: Staging
    unknown_members: bool = False
    calendar: Period = CALENDAR
    stored: Mapping[str, DataFrame] = field(default_factory=dict)
    facts_by_day: bool = False

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Create a star schema from the source tables in ``data_dir``."""
        return cls(Staging.of(spark, data_dir))

    def continuing(self, fact: Fact, warehouse: Warehouse) -> "Star":
        """Return a copy with the stored fact's ``unknown_members`` setting for incremental loads."""
        notes = warehouse.receipt(fact.name).notes
        return replace(
            self, unknown_members=notes.get("unknown_members", self.unknown_members)
        )

    def narrowed_to(self, staged_df: DataFrame) -> "Star":
        """Restrict the customer lookup to a small batch's ids, unless it is already broadcastable."""
        customers_df = self.key_pairs(CUSTOMER)
        ids_df = staged_df.select(CUSTOMER.natural).distinct()
        if is_broadcastable(customers_df):
            return self
        matched_df = materialize(
            with_keys_of(customers_df, materialize(ids_df), [CUSTOMER.natural])
        )
        return replace(self, stored={**self.stored, CUSTOMER.name: matched_df})

    def store(
        self,
        model: Dimension | Fact,
        warehouse: Warehouse,
        built_at: datetime | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite a warehouse table, setting its audit timestamps to the build time."""
        is_fact = isinstance(model, Fact)
        df = with_audit_timestamps(
            self.fact(model) if is_fact else self.dimension(model), built_at
        )
        partition_by = model.main_date_key if is_fact and self.facts_by_day else None
        notes |= {"unknown_members": self.unknown_members}
        warehouse.replace(model.name, df, partition_by, **notes)

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Build a dimension with all its attributes."""
        df = self._members(dimension)
        if self.unknown_members and dimension != CUSTOMER:
            return dimensions.with_unknown_member(df, dimension)
        return df

    def fact(self, fact: Fact, *columns: str) -> DataFrame:
        """Build a fact table. Pass ``columns`` to run only the cleaning and lookups they need."""
        source_columns = fact.staged_columns(*columns) if columns else ()
        staged_df = self.staging.model(fact.staging, *source_columns)
        return self.keyed(staged_df, fact, *columns, keys_like=self.keys_like(fact))

    def keyed(
        self,
        staged_df: DataFrame,
        fact: Fact,
        *columns: str,
        keys_like: KeySource | None = None,
    ) -> DataFrame:
        """Convert arbitrary staged rows to fact rows; see :func:`build_fact_rows`."""
        return build_fact_rows(
            staged_df,
            fact,
            self.key_pairs,
            *columns,
            unknown_members=self.unknown_members,
            keys_like=keys_like,
        )

    def keys_like(self, fact: Fact) -> KeySource:
        """Return a source for detecting a fact's hot keys with one narrow scan and no shuffle."""
        if fact == POS:
            return self.staging.pos_with_repeats
        return partial(self.staging.model, fact.staging)

    def key_pairs(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's distinct natural keys with their surrogate keys."""
        natural_key = F.col(dimension.natural)
        if dimension.name in self.stored:
            members_df = self.stored[dimension.name]
        elif dimension == CUSTOMER:
            # The surrogate key depends only on the id, so there is no need to rank profiles.
            ids_df = self.staging.customers(dimension.natural).distinct()
            members_df = ids_df.withColumn(dimension.key, surrogate_key(natural_key))
        else:
            members_df = self._members(dimension)
        pairs_df = members_df.select(natural_key, dimension.key)
        # Exclude the guest id, which a real profile may share. The fallback assigns the same key.
        return (
            pairs_df.filter(natural_key != GUEST) if dimension == CUSTOMER else pairs_df
        )

    def _members(self, dimension: Dimension) -> DataFrame:
        staging = self.staging
        if dimension == CUSTOMER:
            return dimensions.build_customer_dimension(staging.customers())
        if dimension == HOTEL:
            return dimensions.build_hotel_dimension(
                staging.bookings("hotel_name"),
                dimensions.at_named_hotel(staging.pos("hotel_name")),
                staging.marketing("hotel_name"),
            )
        if dimension == PRODUCT:
            return dimensions.build_product_dimension(
                staging.pos(*dimensions.PRODUCT_INPUT_COLUMNS)
            )
        if dimension == CAMPAIGN:
            return dimensions.build_campaign_dimension(
                staging.marketing("campaign_name")
            )
        if dimension == DATE:
            return dimensions.build_date_dimension(staging.spark, self.calendar)
        raise ValueError(f"{dimension.name} is not a dimension of this star")


def _rebuild_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    model: Dimension | Fact,
) -> DataFrame:
    """Overwrite one warehouse table and read it back without its audit columns."""
    warehouse = Warehouse(spark, warehouse_dir)
    Star.of(spark, data_dir).store(model, warehouse)
    return warehouse.read(model.name).drop(*AUDIT_COLUMNS)


def dim_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension: the best profile per id, plus the guest member."""
    return _rebuild_table(spark, data_dir, warehouse_dir, CUSTOMER)


def dim_hotel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the conformed hotel dimension shared by bookings, point of sale and marketing."""
    return _rebuild_table(spark, data_dir, warehouse_dir, HOTEL)


def dim_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension from point-of-sale transactions."""
    return _rebuild_table(spark, data_dir, warehouse_dir, PRODUCT)


def dim_campaign(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the marketing campaign dimension."""
    return _rebuild_table(spark, data_dir, warehouse_dir, CAMPAIGN)


def fact_bookings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the booking fact table, keyed by customer, hotel and three dates."""
    return _rebuild_table(spark, data_dir, warehouse_dir, BOOKINGS)


def fact_pos_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the point-of-sale fact table, keyed by date, customer, hotel and product."""
    return _rebuild_table(spark, data_dir, warehouse_dir, POS)


def fact_marketing_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the marketing fact table, keyed by campaign, hotel and date."""
    return _rebuild_table(spark, data_dir, warehouse_dir, MARKETING)
