"""Merge changes into stored data, with shuffle cost proportional to the size of the changes."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.dedupe import find_duplicate_values
from lodgemart.operators.frames import union_all
from lodgemart.operators.skew import is_broadcastable, skew_join

# The Bloom filter is broadcast, so cap it at this many 16-byte rows regardless of the key count.
SIEVE_WORDS = 1 << 20
# Below the cap, size the filter by key count to keep the false positive rate under 2%.
_KEYS_PER_WORD = 6
_MIN_BLOOM_WORDS = 1 << 14


def _split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], words: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches with ``other`` and definite non-matches.

    Uses a blocked Bloom filter, in which each key sets four bits of one word, so ``rows`` is not
    shuffled. If ``words`` is not given, ``other`` is counted to size the filter.
    """
    words = words or min(
        max(other.count() // _KEYS_PER_WORD, _MIN_BLOOM_WORDS), SIEVE_WORDS
    )
    key_hash = F.xxhash64(*keys)

    def bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    word_index = F.pmod(key_hash, words)
    mask = bit_mask(40)
    for shift in (46, 52, 58):
        mask = mask.bitwiseOR(bit_mask(shift))
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    join_condition = word_index == F.col("sieve._word")
    joined = rows.alias("sifted").join(
        F.broadcast(bloom_filter.alias("sieve")), join_condition, "left"
    )
    might_match = F.col("sieve._bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).select("sifted.*"), joined.filter(
        ~might_match
    ).select("sifted.*")


def split_possible_duplicates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows whose key is definitely unique.

    Rows with the same key stay together, and null is treated as a regular key. Only key hashes are
    shuffled, but the input is scanned three times, so it should be materialized.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    candidates, unique = _split_by_bloom_filter(
        hashed, find_duplicate_values(hashed, "_hash"), ["_hash"], SIEVE_WORDS
    )
    return candidates.drop("_hash"), unique.drop("_hash")


def join_with_bloom_filter(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    join_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``join_fn``, which must only change or drop rows whose key occurs in ``other``.

    If ``other`` is too large to broadcast, ``rows`` is scanned twice and a Bloom filter lets nearly
    all unmatched rows bypass the join and its shuffle. This is effective up to about 10 million keys.
    """
    if is_broadcastable(other):
        return join_fn(rows)
    candidates, unmatched = _split_by_bloom_filter(rows, other, keys)
    return unmatched.unionByName(join_fn(candidates))


def _filter_by_key(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Nulls compare equal inside structs, so wrapping the keys makes the join null-safe.
    join_key = F.struct(*keys).alias("_key")
    return skew_join(
        rows.select("*", join_key), other.select(join_key), ["_key"], how
    ).drop("_key")


def with_keys_of(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other`` (a null-safe semi join).

    Key types must match on both sides, and ``other`` should have only a few rows per key. Even if
    it is too large to broadcast, very few unmatched rows are shuffled, up to about 10 million keys.
    """
    candidates = (
        rows
        if is_broadcastable(other.select(*keys))
        else _split_by_bloom_filter(rows, other, keys)[0]
    )
    return _filter_by_key(candidates, other, keys, "left_semi")


def without_keys_of(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows :func:`with_keys_of` excludes (an anti join), at a similar shuffle cost."""
    other_keys = other.select(*keys)
    return join_with_bloom_filter(
        rows,
        other_keys,
        keys,
        lambda df: _filter_by_key(df, other_keys, keys, "left_anti"),
    )


def upsert_rows(stored: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``rows`` into ``stored``, replacing all rows of each key and adding new columns."""
    return without_keys_of(stored, rows, keys).unionByName(
        rows, allowMissingColumns=True
    )


def merge_totals(
    dfs: Iterable[DataFrame], keys: Sequence[str], count: str
) -> DataFrame:
    """Sum totals and signed deltas by key, dropping groups whose ``count`` column sums to zero."""
    combined = union_all(dfs)
    sums = [F.sum(name).alias(name) for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(*sums).filter(F.col(count) != 0)
