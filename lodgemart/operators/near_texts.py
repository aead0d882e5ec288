"""Find texts at edit distance 1 without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.frames import explode_records

# Variants are built in chunks of this many code points. Each chunk's context is hashed only once.
PIECE_LENGTH = 256


def find_single_edit_pairs(
    texts: DataFrame, key: str, blocking_keys: Sequence[str], text: str
) -> DataFrame:
    """Return key pairs ``a`` < ``b`` of texts in the same block that differ by one code point.

    Each text is hashed unchanged and with each code point deleted in turn. For a substitution, the
    texts match with the same position deleted; for an insertion, a deletion variant matches the
    other text unchanged. The only false positives are hash collisions, which a final Levenshtein
    check removes.
    """
    variants = _hash_deletion_variants(texts, key, blocking_keys, text)
    left = variants.toDF("variant", "a", "gap_a")
    right = variants.toDF("variant", "b", "gap_b")
    # Force a sort-merge join: the optimiser underestimates the variants and might broadcast them.
    matches = left.join(right.hint("merge"), "variant").filter(F.col("a") < F.col("b"))
    pairs = (
        matches.filter(
            (F.col("gap_a") == F.col("gap_b")) | (F.least("gap_a", "gap_b") == 0)
        )
        .select("a", "b")
        .distinct()
    )
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(key, text).toDF(side, f"text_{side}"), side)
    return pairs.filter(F.levenshtein("text_a", "text_b", 1) == 1).select("a", "b")


def _hash_deletion_variants(
    texts: DataFrame, key: str, blocking_keys: Sequence[str], text: str
) -> DataFrame:
    """Return each variant's hash, key and deleted position within its chunk (0 if unchanged)."""
    start = F.col("start")
    deleted_pos = F.col("gap")
    chunk = F.col("piece")

    def build_chunk(length: int, positions: Column) -> dict[str, Column]:
        context_hash = F.xxhash64(
            *blocking_keys, F.left(text, start), F.substr(text, start + length + 1)
        )
        return {
            "around": context_hash,
            "piece": F.substr(text, start + 1, F.lit(length)),
            "gaps": positions,
        }

    num_positions = F.least(F.length(text) - start, F.lit(PIECE_LENGTH))
    unchanged = build_chunk(PIECE_LENGTH, F.array(F.lit(0)))
    with_deletions = build_chunk(
        PIECE_LENGTH + 1, F.when(num_positions > 0, F.sequence(F.lit(1), num_positions))
    )
    chunk_starts = F.sequence(F.lit(0), F.length(text), F.lit(PIECE_LENGTH))
    variant = F.when(deleted_pos == 0, chunk).otherwise(
        F.overlay(chunk, F.lit(""), deleted_pos, 1)
    )
    return (
        texts.withColumn("start", F.explode(chunk_starts))
        .select(key, explode_records(unchanged, with_deletions))
        .withColumn("gap", F.explode("gaps"))
        .select(F.xxhash64("around", variant), key, deleted_pos)
    )
