"""Exact top-k inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

Each dimension is split into equal-frequency cells, and a vector is quantized to its cell indices.
With the negated inner product as the distance, a scan of the approximations gives lower and upper
bounds on every distance. Exact vectors are then read by ascending distance lower bound (descending
score upper bound) until no remaining vector can reach the kth best score.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lodgemart.llm.vector_blocks import Best, Block, Tiling, select_valid_vectors
from lodgemart.llm.vector_files import VectorFile

# Maximum number of score bounds computed per batch.
_MAX_BOUNDS_PER_SCAN = 1 << 20
_LONG = np.iinfo(np.int64)


def compute_cell_edges(vectors: DataFrame, dimensions: int, bits: int) -> np.ndarray:
    """Compute the cell edges for each dimension. The outer edges enclose all values and zero."""
    num_cells = 1 << bits
    value = F.col("col").cast("double")
    quantiles = F.percentile_approx(
        value, [i / num_cells for i in range(1, num_cells)], 4 * num_cells
    )
    components = vectors.select(F.posexplode("vector"))
    stats_df = components.groupBy("pos").agg(F.min(value), quantiles, F.max(value))
    edges = np.zeros((dimensions, num_cells + 1))
    for dimension, min_value, inner_edges, max_value in stats_df.collect():
        edges[dimension] = [min(min_value, 0), *inner_edges, max(max_value, 0)]
    return edges


def _cell_bits(edges: np.ndarray) -> int:
    return (edges.shape[1] - 2).bit_length()


def quantize_vectors(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each vector's cell indices, bit-packed into bytes."""
    cells = [
        np.searchsorted(bins[1:-1], values) for bins, values in zip(edges, vectors.T)
    ]
    bits = np.unpackbits(np.array(cells, np.uint8).T[:, :, None], axis=2)
    return np.packbits(
        bits[:, :, -_cell_bits(edges) :].reshape(len(vectors), -1), axis=1
    )


def score_bounds(
    queries: np.ndarray, approximations: np.ndarray, edges: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per query, the lower and upper score bounds of every quantized vector."""
    dimensions, bits = len(edges), _cell_bits(edges)
    unpacked = np.unpackbits(approximations, axis=1, count=dimensions * bits)
    cells = np.packbits(unpacked.reshape(-1, dimensions, bits), axis=2)[:, :, 0] >> (
        8 - bits
    )
    dim_indices = np.arange(dimensions)
    centres = ((edges[:, 1:] + edges[:, :-1]) / 2)[dim_indices, cells]
    # Widen the cells to cover floating-point error in both the bounds and the exact scores.
    tolerance = 4 * (dimensions + 2) * np.finfo(float).eps * np.abs(edges).max(axis=1)
    half_widths = (np.diff(edges) / 2)[dim_indices, cells] + tolerance
    batch_size = max(_MAX_BOUNDS_PER_SCAN // len(cells), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size].astype(float)
        estimates = batch @ centres.T
        margins = np.abs(batch) @ half_widths.T
        yield from zip(estimates - margins, estimates + margins)


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if vectors.dtype.kind == "i":
        magnitude_bounds = np.abs(vectors.astype(float)) @ np.abs(query.astype(float))
        if magnitude_bounds.max() > _LONG.max / 2:
            bigint_scores = vectors.astype(object) @ query.astype(object)
            return np.clip(bigint_scores, _LONG.min, _LONG.max).astype(np.int64)
    return (vectors * query).sum(axis=1)


def refine_top_k(
    query: np.ndarray,
    vectors: VectorFile | np.ndarray,
    candidates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
    min_score: float = -np.inf,
) -> Best:
    """Score candidates exactly, by descending upper bound, until the top ``k`` are final."""
    top_k = Best(k, vectors.dtype, min_score)
    order = candidates[np.argsort(-upper_bounds[candidates])]
    offset = 0
    while offset < len(order) and upper_bounds[order[offset]] >= top_k.to_beat:
        batch = order[offset : offset + max(k, offset // 2)]
        offset += len(batch)
        batch = batch[upper_bounds[batch] >= top_k.to_beat]
        top_k.offer(batch, _exact_scores(vectors.take(batch, axis=0), query))
    return top_k


def exact_top_k(
    queries: DataFrame, rows: DataFrame, k: int, bits: int = 6
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Integer vectors produce long scores, clamped on
    overflow; other types produce doubles. Rows with a null id, a null vector or a null or
    non-finite component are dropped. Short vectors are zero-padded. Rows are deduplicated by id,
    keeping the vector with the smallest hash. If either input is empty, the result is empty.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must lie between 1 and 8")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, rows)
    ]
    component_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    query_df, vector_df = (
        select_valid_vectors(df, component_type) for df in (queries, rows)
    )
    tiling = Tiling.of(query_df, vector_df)
    edges = compute_cell_edges(vector_df, tiling.dimensions, bits)

    def search_block(
        batch: Block, block: VectorFile, min_scores: list[float]
    ) -> Iterator[Best]:
        bounds = score_bounds(batch.vectors, block.approximations, edges)
        for query_id, query, min_score, (lower, upper) in zip(
            batch.ids, batch.vectors, min_scores, bounds
        ):
            candidates = np.flatnonzero((upper >= min_score) & (block.ids != query_id))
            if len(candidates) > k:
                kth_lower_bound = np.partition(lower[candidates], -k)[-k]
                candidates = candidates[upper[candidates] >= kth_lower_bound]
            yield refine_top_k(query, block, candidates, upper, k, min_score)

    stored_blocks = tiling.store(
        vector_df, lambda block: quantize_vectors(block, edges)
    )
    return tiling.search(query_df, stored_blocks, search_block, k)
