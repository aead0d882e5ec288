"""Row-level updates to a stored mart that preserve unaffected rows and their audit timestamps."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.business import GUEST
from lodgemart.functions.keys import member_key, surrogate_key
from lodgemart.marts.design import CUSTOMER, POS, Dimension, Fact
from lodgemart.marts.star import Star
from lodgemart.operators.frames import union_all
from lodgemart.operators.lookups import join_lookup, with_audit_timestamps
from lodgemart.operators.merge import with_keys_of, without_keys_of
from lodgemart.operators.running import sum_before, with_running_aggregates
from lodgemart.sources.scratch import materialize
from lodgemart.sources.warehouse import Warehouse
from lodgemart.staging.bookings import filter_bookings_by_customer, stage_bookings
from lodgemart.staging.pos import stage_pos


class RowChangeCounts(NamedTuple):
    """Counts of rows added to and removed from a table. An updated row counts in both."""

    added: int = 0
    removed: int = 0


def add_rows(
    warehouse: Warehouse, model: Dimension | Fact, rows: DataFrame
) -> RowChangeCounts:
    """Append rows to a mart."""
    count_before = warehouse.row_count(model.name)
    metadata = warehouse.receipt(model.name).notes
    warehouse.append(model.name, with_audit_timestamps(rows), **metadata)
    return RowChangeCounts(added=warehouse.row_count(model.name) - count_before)


def swap_rows(
    warehouse: Warehouse, model: Dimension | Fact, before: DataFrame, after: DataFrame
) -> RowChangeCounts:
    """Replace the stored rows ``before`` with ``after``, respecting duplicate counts.

    Rows present in both are not written. A row that replaces one with the same key inherits its
    ``created_at``.
    """
    columns = after.columns
    row = F.struct(*after.columns)
    now = F.lit(datetime.now(UTC))
    differences = {True: after.exceptAll(before), False: before.exceptAll(after)}
    changes = materialize(
        union_all(
            df.withColumn("arrives", F.lit(flag)) for flag, df in differences.items()
        )
    )
    key, is_insert = model.key, F.col("arrives")
    counts = RowChangeCounts(
        *changes.agg(F.count_if(is_insert), F.count_if(~is_insert)).first()
    )
    inserts = changes.filter(is_insert).select(columns)
    if not counts.removed:
        return add_rows(warehouse, model, inserts) if counts.added else counts
    delete_counts = changes.filter(~is_insert).groupBy(row).count()
    keys = changes.filter(~is_insert).select(key).distinct()

    def apply_changes(stored: DataFrame) -> DataFrame:
        affected = materialize(with_keys_of(stored, keys, [key]))
        ranked = with_running_aggregates(
            affected, columns, ["created_at"], earlier=sum_before(F.lit(1))
        )
        joined = join_lookup(
            ranked.withColumn("row", row), "row", delete_counts, "leaving", F.lit(0)
        )
        retained = joined.filter(F.col("earlier") >= F.col("leaving")).select(
            stored.columns
        )
        created = affected.groupBy(key).agg(F.min("created_at"))
        added = join_lookup(
            inserts.withColumn("updated_at", now), key, created, "created_at", now
        )
        unaffected = without_keys_of(stored, keys, [key])
        return union_all([unaffected, retained, added], fill_missing=True)

    warehouse.revise(model.name, keys, apply_changes)
    return counts


def get_customer_facts(star: Star, fact: Fact, customers: DataFrame) -> DataFrame:
    """Build fact rows from the given customers' source records, with their customer key and id.

    For point-of-sale lines, only transaction ids ever linked to those customers are deduplicated.
    """
    staging = star.staging
    join_keys = [CUSTOMER.natural]
    if fact == POS:
        line_customers = staging.pos_with_repeats("raw_id", *join_keys)
        matched = with_keys_of(line_customers, customers, join_keys)
        ids = materialize(matched.select(F.col("raw_id").alias(POS.natural)).distinct())
        candidates = materialize(
            with_keys_of(staging.read(POS.raw), ids, [POS.natural])
        )
        staged = with_keys_of(stage_pos(candidates, staging.read), customers, join_keys)
    else:
        staged = stage_bookings(
            filter_bookings_by_customer(staging.read(fact.raw), customers)
        )
    keyed = star.keyed(
        materialize(staged), fact, *_non_customer_key_columns(fact), *join_keys
    )
    customer_key = surrogate_key(F.col(CUSTOMER.natural))
    return materialize(
        keyed.withColumn(CUSTOMER.key, customer_key).select(*fact.columns, *join_keys)
    )


def _non_customer_key_columns(fact: Fact) -> list[str]:
    return [name for name in fact.columns if name != CUSTOMER.key]


def reassign_guest_facts(
    warehouse: Warehouse, fact: Fact, fact_rows: DataFrame
) -> RowChangeCounts:
    """Rekey rows from :func:`get_customer_facts` stored under the guest member to their customer."""
    fact_rows = fact_rows.select(*fact.columns)
    guest_key = member_key(GUEST)
    stored = with_keys_of(
        warehouse.read(fact.name), fact_rows.select(fact.key).distinct(), [fact.key]
    )
    stored = materialize(stored.select(*fact.columns))
    guest_rows = stored.filter(F.col(CUSTOMER.key) == guest_key).distinct()
    to_rekey = materialize(
        with_keys_of(
            fact_rows.exceptAll(stored), guest_rows, _non_customer_key_columns(fact)
        )
    )
    return swap_rows(
        warehouse, fact, to_rekey.withColumn(CUSTOMER.key, guest_key), to_rekey
    )
