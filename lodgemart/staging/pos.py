"""Deduplication and cleaning of restaurant and bar point-of-sale (POS) line items."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.business import (
    DEFAULT_CATEGORY,
    HOME_CURRENCY,
    MENU_ITEMS,
    PAYMENT_METHODS,
    UNKNOWN,
)
from lodgemart.functions.codes import map_codes
from lodgemart.functions.dates import parse_date
from lodgemart.functions.numbers import (
    money_per,
    money_times,
    parse_decimal,
    safe_decimal,
    strip_money,
)
from lodgemart.functions.text import empty_to_null, title_case, trim_ws
from lodgemart.operators.dedupe import deduplicate
from lodgemart.operators.frames import (
    ColumnSteps,
    select_with_pushdown_barrier,
    apply_column_steps,
)
from lodgemart.operators.lookups import join_lookup
from lodgemart.operators.merge import split_possible_duplicates
from lodgemart.operators.skew import is_broadcastable
from lodgemart.sources.schemas import RAW_POS_TRANSACTIONS
from lodgemart.sources.tables import TableReader

POS_COLUMNS = (
    "pos_transaction_id",
    "outlet_name",
    "hotel_name",
    "transaction_date",
    "customer_id",
    "item_name",
    "category",
    "quantity",
    "payment_method",
    "staff_id",
    "total_amount",
    "unit_price",
)
# Date formats used by the POS terminals. Ambiguous dates are day-first with /, month-first with -.
DATE_FORMATS = ("YYYY-MM-DD", "YYYYMMDD", "DD Mon YYYY", "DD/MM/YYYY", "MM-DD-YYYY")

# Columns overridden by a manually maintained lookup table: (table, join key, default value).
LOOKUP_COLUMNS = {
    "hotel_name": ("outlet_hotels", "outlet_name", UNKNOWN),
    "category": ("menu_categories", "item_name", DEFAULT_CATEGORY),
}
# These columns are derived together from the raw quantity, unit price and total.
_AMOUNT_COLUMNS = ("unit_price", "total_amount", "stated_price", "stated_amount")


def item_label(trimmed: Column) -> Column:
    """Map a menu item to its canonical name, falling back to title case."""
    return F.coalesce(map_codes(trimmed, MENU_ITEMS), title_case(trimmed))


def payment_label(trimmed: Column) -> Column:
    """Map a payment method to its canonical name: title case if unmapped, 'Unknown' if null."""
    return F.coalesce(
        map_codes(trimmed, PAYMENT_METHODS), title_case(trimmed), F.lit(UNKNOWN)
    )


@cache
def _cleaning_steps() -> ColumnSteps:
    text_columns = [
        name for name in POS_COLUMNS if name not in ("quantity", *_AMOUNT_COLUMNS)
    ]
    trimmed_columns = {
        **{name: trim_ws(name) for name in text_columns},
        "raw_id": F.col("pos_transaction_id"),
        "total_amount": strip_money("total_amount", HOME_CURRENCY),
    }
    typed_columns = {
        "transaction_date": parse_date(F.col("transaction_date"), DATE_FORMATS),
        "item_name": item_label(F.col("item_name")),
        "payment_method": payment_label(F.col("payment_method")),
        "stated_amount": parse_decimal(F.col("total_amount")),
        "stated_price": safe_decimal(F.col("unit_price")),
    }
    total = F.col("stated_amount")
    price = F.col("stated_price")
    quantity = F.col("quantity")
    imputed_columns = {
        "total_amount": F.coalesce(total, money_times(price, quantity)),
        "unit_price": F.coalesce(price, money_per(total, quantity)),
    }
    return trimmed_columns, typed_columns, imputed_columns


def _tie_breakers(columns: Iterable[str]) -> list[str]:
    """Return raw tie-breaker columns in schema order, up to the last one ``columns`` depend on."""
    raw_columns = RAW_POS_TRANSACTIONS.names
    source_columns = {
        "total_amount" if name in _AMOUNT_COLUMNS else name for name in columns
    }
    last_index = max(
        (i for i, name in enumerate(raw_columns) if name in source_columns), default=0
    )
    return [
        name for name in raw_columns[1 : last_index + 1] if name != "transaction_date"
    ]


def deduplicate_lines(
    raw_df: DataFrame, columns: Iterable[str] = POS_COLUMNS
) -> DataFrame:
    """Deduplicate by raw transaction ID, keeping the row with the greatest date string.

    Ties are broken by the other raw columns, ascending and in schema order, so the result does not
    depend on input order. Tie-breakers that cannot affect the staged ``columns`` are omitted, so
    those trailing raw columns do not need to be read or shuffled.
    """
    order_by = [F.desc("transaction_date"), *_tie_breakers(columns)]
    return deduplicate(raw_df, ["pos_transaction_id"], order_by)


def clean_lines(df: DataFrame, reader: TableReader, *columns: str) -> DataFrame:
    """Clean POS line items row by row, without deduplication.

    ``reader`` loads the ``outlet_hotels`` and ``menu_categories`` lookup tables; it is called only
    if the hotel or category is requested. Pass ``columns`` to select only those columns. They may
    include ``stated_amount`` and ``stated_price``, the values before each is imputed from the
    other, and ``raw_id``, the untrimmed ID used as the deduplication key.
    """
    df = apply_column_steps(df, _cleaning_steps())
    for name, (table, join_key, default_value) in LOOKUP_COLUMNS.items():
        if name in (columns or POS_COLUMNS):
            fallback = F.coalesce(empty_to_null(F.col(name)), F.lit(default_value))
            df = join_lookup(
                df,
                join_key,
                reader(table).select(join_key, name),
                name,
                default=fallback,
            )
    return (
        select_with_pushdown_barrier(df, columns)
        if columns
        else df.select(*POS_COLUMNS)
    )


def stage_pos(raw_df: DataFrame, reader: TableReader, *columns: str) -> DataFrame:
    """Deduplicate POS line items, then clean them with :func:`clean_lines`."""
    return clean_lines(
        deduplicate_lines(raw_df, columns or POS_COLUMNS), reader, *columns
    )


def stage_stored_pos(reader: TableReader, *columns: str) -> DataFrame:
    """Stage the full raw table like :func:`stage_pos`, skipping the shuffle for unique IDs."""
    raw_df = reader("raw_pos_transactions")
    if is_broadcastable(raw_df):
        return stage_pos(raw_df, reader, *columns)
    if columns == ("pos_transaction_id",):
        return clean_lines(
            raw_df.dropDuplicates(["pos_transaction_id"]), reader, *columns
        )
    possible_duplicates_df, unique_df = split_possible_duplicates(
        raw_df, ["pos_transaction_id"]
    )
    deduped_df = unique_df.unionByName(
        deduplicate_lines(possible_duplicates_df, columns or POS_COLUMNS)
    )
    return clean_lines(deduped_df, reader, *columns)
