"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are split into blocks. Two fingerprints within Hamming distance k differ in at most k
blocks, so they match on some combination of all but k blocks. Distinct fingerprints are bucketed by
each such combination, and Hamming distances are verified within each bucket. Tasks emit only a
spanning forest of the edges they find, rather than every matching pair.

Oversized buckets are salted into sub-buckets that are processed independently. This connects most
of a large near-duplicate group, so only fingerprints outside the bucket's largest group need to be
compared across sub-buckets.
"""

import math
import re
from collections.abc import Iterator
from itertools import chain, combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodgemart.llm.tasks import Batches, map_batches
from lodgemart.operators.components import connected_components
from lodgemart.operators.dedupe import deduplicate
from lodgemart.operators.lookups import join_lookup
from lodgemart.operators.merge import with_keys_of, without_keys_of
from lodgemart.operators.skew import skew_join
from lodgemart.sources.scratch import materialize

BITS = 64
SEED = 42
PART_SIZE = 2048
# Approximate cost of shuffling one row, measured in fingerprint comparisons.
_SHUFFLE_COST = 100
_SLICE = re.compile(rb"(?s).{1,1000000}\S*")


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles, processing about 1 MB of text at a time."""
    words: list[bytes] = []
    is_short = True
    for chunk in _SLICE.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        is_short &= len(words) < shingle_words
        shingles = map(
            b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
        )
        yield np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    if is_short and words:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], "<u8")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bitwise majority of its shingle hashes, as a signed integer."""
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for hashes in _shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            ]
            yield batch.select(["doc_id"]).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_batches(texts_df, fingerprint_batches, "doc_id long, fingerprint long")


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``max_distance`` match on at least one.

    More blocks mean more masks but smaller buckets, so the optimal number grows with the corpus.
    """

    def estimate_cost(num_blocks: int) -> float:
        bucket_size = num_fingerprints / 2 ** (
            BITS * (num_blocks - max_distance) / num_blocks
        )
        return math.comb(num_blocks, max_distance) * (_SHUFFLE_COST + bucket_size)

    num_blocks = min(range(max_distance + 1, BITS + 1), key=estimate_cost)
    boundaries = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    single_block_masks = [
        (1 << end) - (1 << start) for start, end in pairwise(boundaries)
    ]
    masks = [
        sum(subset)
        for subset in combinations(single_block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find on the ``left``/``right`` pairs and return each node's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _build_spanning_forest(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return spanning forest edges for each cell's near-duplicates. ``cells`` must be sorted."""
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(cells))
    left = np.arange(len(cells))
    cell_ends = np.searchsorted(cells, cells, "right")
    for offset in count(1):
        left = left[left + offset < cell_ends[left]]
        if not len(left):
            break
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        roots = _union_components(roots, matches, matches + offset)
    is_linked = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"a": fingerprints[roots][is_linked], "b": fingerprints[is_linked]}
    )


def _find_links_within_cells(
    df: DataFrame, cell: list[Column | str], max_distance: int
) -> DataFrame:
    """Link near-duplicates that share a ``cell`` key. Each cell must be of bounded size."""

    def find_links(batches: Batches) -> Batches:
        buffer = np.zeros((2, 0), np.int64)
        for batch in chain(filter(len, batches), [None]):
            complete_cells_end = buffer.shape[1]
            if batch is not None:
                buffer = np.hstack(
                    [buffer, [column.to_numpy() for column in batch.columns]]
                )
                complete_cells_end = np.searchsorted(buffer[0], buffer[0, -1])
            yield _build_spanning_forest(*buffer[:, :complete_cells_end], max_distance)
            buffer = buffer[:, complete_cells_end:]

    keyed_df = df.select(F.xxhash64(*cell).alias("cell"), "fingerprint")
    sorted_df = keyed_df.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    return map_batches(sorted_df, find_links, "a long, b long").distinct()


def _with_group(df: DataFrame, groups_df: DataFrame) -> DataFrame:
    return join_lookup(df, "fingerprint", groups_df, "group", F.col("fingerprint"))


def _compute_components(links: DataFrame) -> DataFrame:
    return materialize(connected_components(links).select("node", "component"))


def _parts(size_col: str) -> Column:
    return F.ceil(F.col(size_col) / PART_SIZE)


def _assign_salt(size_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "fingerprint"), _parts(size_col))


def _explode_salts(size_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), _parts(size_col) - 1))


def _find_links_across_salts(
    skewed_df: DataFrame, groups_df: DataFrame, max_distance: int
) -> DataFrame:
    """Compare fingerprints outside a bucket's largest group against the whole bucket, in tiles."""
    skewed_df = materialize(_with_group(skewed_df, groups_df))
    group_sizes_df = skewed_df.groupBy("bucket", "group").count()
    largest_group_df = group_sizes_df.groupBy("bucket").agg(
        F.max(F.struct("count", "group"))["group"].alias("main"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    skewed_df = skew_join(
        skewed_df,
        materialize(largest_group_df.filter("outsiders > 0")),
        ["bucket"],
        "inner",
    )
    candidates_df = skewed_df.select(
        "bucket",
        "fingerprint",
        _assign_salt("size").alias("i"),
        _explode_salts("outsiders").alias("j"),
    )
    probes_df = skewed_df.filter(F.col("group") != F.col("main")).select(
        "bucket",
        "fingerprint",
        _explode_salts("size").alias("i"),
        _assign_salt("outsiders").alias("j"),
    )
    return _find_links_within_cells(
        candidates_df.unionByName(probes_df), ["bucket", "i", "j"], max_distance
    )


def link_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` with a near-duplicate to the minimum of its component."""
    masks = F.lit(block_masks(max_distance, fingerprints_df.count())).cast(
        "array<long>"
    )
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
        "bucket"
    )
    bucketed_df = fingerprints_df.withColumn("mask", F.explode(masks)).select(
        "fingerprint", bucket
    )
    bucket_sizes_df = bucketed_df.groupBy("bucket").agg(F.count("*").alias("size"))
    oversized_df = materialize(bucket_sizes_df.filter(F.col("size") > PART_SIZE))
    bucketed_df = join_lookup(bucketed_df, "bucket", oversized_df, "size", F.lit(1))
    groups_df = _compute_components(
        _find_links_within_cells(
            bucketed_df, ["bucket", _assign_salt("size")], max_distance
        )
    )
    if oversized_df.isEmpty():
        return groups_df

    cross_links_df = _find_links_across_salts(
        bucketed_df.filter(F.col("size") > PART_SIZE), groups_df, max_distance
    )
    cross_links_df = materialize(cross_links_df)
    for endpoint in ("a", "b"):
        cross_links_df = join_lookup(
            cross_links_df, endpoint, groups_df, endpoint, F.col(endpoint)
        )
    merged_df = _compute_components(cross_links_df.filter("a != b").distinct())
    remapped_df = join_lookup(
        groups_df, "component", merged_df, "component", F.col("component")
    )
    return materialize(
        remapped_df.unionByName(merged_df).select("node", "component").distinct()
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, signed ``fingerprint`` and ``component_id`` of each input row.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null and blank texts get fingerprint zero, which
    is matched like any other. ``component_id`` is the minimum ``doc_id`` transitively connected
    through fingerprints within Hamming distance ``max_distance``, or null if all those ids are
    null. Duplicate rows each get a result, other columns are ignored, and empty input produces
    empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(f"shingles need a word, and the distance must be under {BITS}")
    fingerprints_df = materialize(_compute_fingerprints(docs, shingle_words))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    groups_df = link_fingerprints(distinct_df.select("fingerprint"), max_distance)
    canonical_ids_df = (
        _with_group(distinct_df, groups_df).groupBy("group").agg(F.min("doc_id"))
    )
    result_df = join_lookup(
        _with_group(fingerprints_df, groups_df),
        "group",
        materialize(canonical_ids_df),
        "component_id",
    )
    return result_df.select("doc_id", "fingerprint", "component_id")


def deduplicate_by_group(docs: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return the canonical row, unchanged, of each group from :func:`group_near_duplicates`.

    Among rows with the same id (including null), the one whose text sorts first is kept. Filtering
    uses only ids, so retained texts usually avoid a shuffle.
    """
    is_canonical = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id")))
    id_stats_df = groups_df.groupBy("doc_id").agg(
        is_canonical.alias("leads"), F.count("*").alias("uses")
    )
    duplicate_ids_df = materialize(
        id_stats_df.filter("uses > 1 OR NOT leads").drop("uses")
    )
    rows_df = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    deduped_df = without_keys_of(rows_df, duplicate_ids_df, ["doc_id"])
    tied_ids_df = duplicate_ids_df.filter("leads")
    if not tied_ids_df.isEmpty():
        tied_rows_df = with_keys_of(rows_df, tied_ids_df, ["doc_id"])
        deduped_df = deduped_df.unionByName(
            deduplicate(tied_rows_df, ["doc_id"], ["row.text"])
        )
    return deduped_df.select("row.*")
