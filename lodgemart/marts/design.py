"""Declarative star schema definitions, shared by the build, data tests and key audits."""

from dataclasses import dataclass

from lodgemart.business import GUEST, UNKNOWN


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row per ``natural`` key, hashed to form the surrogate ``key``."""

    name: str
    key: str
    natural: str
    inputs: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign ``key`` from a fact to a dimension, resolved from the staging column ``source``.

    Unmatched rows get the ``fallback`` member's key, or null if there is no fallback.
    """

    key: str
    source: str
    dimension: Dimension
    fallback: str | None = UNKNOWN


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per row of its staging model."""

    name: str
    raw: str
    staging: str
    key: str
    natural: str
    links: tuple[ForeignKey, ...]
    attributes: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The table's columns in order, excluding audit timestamps."""
        return (
            self.key,
            self.natural,
            *(fk.key for fk in self.links),
            *self.attributes,
        )

    @property
    def main_date_key(self) -> str:
        """The date key that the fact table is usually filtered on."""
        return next(fk.key for fk in self.links if fk.dimension == DATE)

    @property
    def inputs(self) -> tuple[str, ...]:
        """The upstream models that must be valid before this one is built."""
        return (self.staging, *dict.fromkeys(fk.dimension.name for fk in self.links))

    def staged_columns(self, *columns: str) -> list[str]:
        """Return the staging columns needed to build the given fact columns (all by default)."""
        source_by_key = {
            self.key: self.natural,
            **{fk.key: fk.source for fk in self.links},
        }
        return list(
            dict.fromkeys(
                source_by_key.get(name, name) for name in columns or self.columns
            )
        )


CUSTOMER = Dimension("dim_customer", "customer_key", "customer_id", ("stg_customers",))
HOTEL = Dimension(
    "dim_hotel",
    "hotel_key",
    "hotel_name",
    ("stg_bookings", "stg_pos_transactions", "stg_marketing_performance"),
)
PRODUCT = Dimension(
    "dim_product", "product_key", "product_name", ("stg_pos_transactions",)
)
CAMPAIGN = Dimension(
    "dim_campaign", "campaign_key", "campaign_name", ("stg_marketing_performance",)
)
DATE = Dimension("dim_date", "date_key", "date_day", ())
DIMENSIONS = (CUSTOMER, HOTEL, PRODUCT, CAMPAIGN, DATE)

_CUSTOMER_FK = ForeignKey("customer_key", "customer_id", CUSTOMER, fallback=GUEST)
_HOTEL_FK = ForeignKey("hotel_key", "hotel_name", HOTEL)

BOOKINGS = Fact(
    name="fact_bookings",
    raw="raw_bookings",
    staging="stg_bookings",
    key="booking_key",
    natural="booking_id",
    links=(
        _CUSTOMER_FK,
        _HOTEL_FK,
        ForeignKey("check_in_date_key", "check_in_date", DATE, fallback=None),
        ForeignKey("check_out_date_key", "check_out_date", DATE, fallback=None),
        ForeignKey(
            "booking_created_date_key", "booking_created_at", DATE, fallback=None
        ),
    ),
    attributes=(
        "room_type",
        "nights",
        "booking_status",
        "channel",
        "booking_source",
        "rate_per_night",
        "currency",
        "discount_pct",
        "is_loyalty_member",
        "gross_revenue_idr",
        "net_revenue_idr",
    ),
)
POS = Fact(
    name="fact_pos_transactions",
    raw="raw_pos_transactions",
    staging="stg_pos_transactions",
    key="pos_transaction_key",
    natural="pos_transaction_id",
    links=(
        ForeignKey("date_key", "transaction_date", DATE),
        _CUSTOMER_FK,
        _HOTEL_FK,
        ForeignKey("product_key", "item_name", PRODUCT),
    ),
    attributes=("staff_id", "quantity", "unit_price", "total_amount", "payment_method"),
)
MARKETING = Fact(
    name="fact_marketing_daily",
    raw="raw_marketing_performance",
    staging="stg_marketing_performance",
    key="marketing_key",
    natural="row_id",
    links=(
        ForeignKey("campaign_key", "campaign_name", CAMPAIGN),
        _HOTEL_FK,
        ForeignKey("date_key", "campaign_date", DATE),
    ),
    attributes=(
        "platform",
        "impressions",
        "clicks",
        "spend_idr",
        "conversions",
        "bookings_generated",
        "revenue_generated_idr",
        "ad_creative_id",
        "target_audience",
    ),
)
FACTS = (BOOKINGS, POS, MARKETING)
