"""Approximate nearest neighbours by stable projections (Sun, Wang, Qin, Zhang and Lin, 2014).

Under a Gaussian projection to m dimensions, a squared distance is multiplied by a chi-square
variable with m degrees of freedom. Each block of vectors is projected and indexed by a kd-tree,
whose points are verified in order of projected distance. The search terminates early once any
vector closer than the kth best would already have been found with the required probability.

Maximum inner product search is reduced to nearest neighbour search by adding one component that
gives all vectors in a block the same norm (Bachrach et al., 2014).
"""

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.kd_tree import KdTree
from lodgemart.llm.vector_blocks import Best, Block, Tiling, select_valid_vectors
from lodgemart.llm.vector_files import VectorFile

# Size of the first shell (batch of candidates), as a multiple of k.
_INITIAL_SHELL_SIZE = 8
# Added to squared distances so rounding error cannot stop a search early among identical vectors.
_ROUNDING_TOLERANCE = 1e-9


def chi_square_cdf(x: float, dof: int) -> float:
    """Return the chi-square CDF at ``x`` for ``dof`` degrees of freedom."""
    half_x, is_odd = x / 2, dof % 2
    cdf = math.erf(math.sqrt(half_x)) if is_odd else 1.0
    for shape in (term + is_odd / 2 for term in range(dof // 2)):
        cdf -= half_x**shape * math.exp(-half_x) / math.gamma(shape + 1)
    return cdf


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the smallest multiple of 0.001 where :func:`chi_square_cdf` reaches ``probability``."""
    grid = range(1000 * (100 + 10 * dof))
    return (
        bisect_left(grid, probability, key=lambda x: chi_square_cdf(x / 1000, dof))
        / 1000
    )


class ProjectedIndex:
    """A kd-tree index over random projections of non-zero vectors."""

    def __init__(self, vectors: np.ndarray, projection: np.ndarray) -> None:
        self._vectors = vectors
        self._projection = projection
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._longest = norms.max()
        extra_component = np.sqrt(1 - (norms / self._longest) ** 2)
        self._tree = KdTree(
            np.column_stack([vectors / self._longest, extra_component]) @ projection
        )

    def search(
        self,
        query: np.ndarray,
        is_allowed: np.ndarray,
        k: int,
        critical_value: float,
        min_score: float = -math.inf,
    ) -> Best:
        """Return the top ``k`` allowed vectors found, scoring them in order of projected distance.

        Stops when the ratio of projected to kth-best squared distance exceeds ``critical_value``.
        ``min_score`` is the query's kth-best score from other blocks.
        """
        query_norm = math.hypot(*query)
        projected_query = query / query_norm @ self._projection[:-1]
        top_k = Best(k, self._vectors.dtype, min_score)
        for candidates, radius in self._tree.neighbours(
            projected_query, _INITIAL_SHELL_SIZE * k
        ):
            indices = candidates.compress(is_allowed.take(candidates))
            top_k.offer(
                indices,
                np.einsum("ij,j->i", self._vectors.take(indices, axis=0), query),
            )
            kth_distance = 2 - 2 * top_k.to_beat / query_norm / self._longest
            if radius > critical_value * (kth_distance + _ROUNDING_TOLERANCE):
                break
        return top_k


def approximate_top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    projections: int = 12,
    confidence: float = 0.96,
    seed: int = 0,
) -> DataFrame:
    """Return the top ``k`` inner products found as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Every row is indexed, and each true neighbour is found with a probability of at least
    ``confidence``. Scores are exact, in double precision.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Rows with a null id, a null or zero vector, or a null
    or non-finite component are dropped. Short vectors are zero-padded. Rows are deduplicated by id,
    keeping the vector with the smallest hash. The result is empty if either input is empty.
    """
    if projections < 1 or not 0 < confidence < 1:
        raise ValueError("there must be a projection, and a confidence between 0 and 1")
    is_nonzero = F.exists("vector", lambda x: x != 0)
    query_df, corpus_df = (
        select_valid_vectors(df, "double").filter(is_nonzero) for df in (queries, rows)
    )
    tiling = Tiling.of(query_df, corpus_df)
    projection = np.random.default_rng(seed).standard_normal(
        (tiling.dimensions + 1, projections)
    )
    critical_value = chi_square_quantile(confidence, projections)

    def search_block(
        query_batch: Block, block: VectorFile, min_scores: list[float]
    ) -> Iterator[Best]:
        index = ProjectedIndex(block.all_vectors(), projection)
        for query_id, query, min_score in zip(
            query_batch.ids, query_batch.vectors, min_scores
        ):
            yield index.search(
                query, block.ids != query_id, k, critical_value, min_score
            )

    return tiling.search(query_df, tiling.store(corpus_df), search_block, k)
