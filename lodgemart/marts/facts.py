"""Build fact rows by resolving dimension keys for staged rows."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.business import UNKNOWN
from lodgemart.functions.keys import member_key, surrogate_key
from lodgemart.marts.design import DATE, Dimension, Fact
from lodgemart.operators.lookups import flag_members, join_lookup
from lodgemart.operators.skew import KeySource


def build_fact_rows(
    staged_df: DataFrame,
    fact: Fact,
    get_key_pairs: Callable[[Dimension], DataFrame],
    *columns: str,
    unknown_members: bool = False,
    keys_like: KeySource | None = None,
) -> DataFrame:
    """Add the keys declared by ``fact`` to staged rows, without dropping or duplicating any.

    ``get_key_pairs`` returns a dimension's natural-to-surrogate key mapping. A surrogate key is the
    hash of its natural key, so only a membership check is needed, and a dimension built from the
    same staging model contains every value. Only customers and dates need a join. Pass ``columns``
    to compute only those keys; other columns of ``staged_df`` may be included too. With
    ``unknown_members``, foreign keys are never null.
    """
    output_columns = columns or fact.columns
    key_exprs = {fact.key: surrogate_key(F.col(fact.natural))}
    df = staged_df
    get_key_pairs = cache(get_key_pairs)
    for fk in fact.links:
        if fk.key not in output_columns:
            continue
        fallback_member = fk.fallback or (UNKNOWN if unknown_members else None)
        fallback_key = member_key(fallback_member) if fallback_member else None
        if fk.dimension == DATE:
            # The date dimension is small, so a lookup is faster than hashing each date.
            df = join_lookup(
                df, fk.source, get_key_pairs(DATE), fk.key, fallback_key, keys_like
            )
            continue
        if fact.staging in fk.dimension.inputs:
            is_member = F.isnotnull(fk.source)
        else:
            members_df = get_key_pairs(fk.dimension).select(fk.dimension.natural)
            df = flag_members(
                df, fk.source, members_df, f"_in_{fk.dimension.name}", keys_like
            )
            is_member = F.col(f"_in_{fk.dimension.name}")
        hashed_key = surrogate_key(F.col(fk.source))
        key_exprs[fk.key] = F.when(is_member, hashed_key).otherwise(fallback_key)
    return df.select(
        [
            key_exprs[name].alias(name) if name in key_exprs else name
            for name in output_columns
        ]
    )
