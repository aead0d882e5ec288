import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from lodgemart.llm import exact_search, queries, vector_blocks
from lodgemart.llm.approximate_search import (
    ProjectedIndex,
    approximate_top_k,
    chi_square_quantile,
)
from lodgemart.llm.exact_search import exact_top_k
from lodgemart.llm.kd_tree import KdTree
from lodgemart.llm.vector_files import PAGE_BYTES, VectorFile, write_vectors
from tests.llm import corpus
from tests.support import get_physical_plan, table

EDGE_CASE_VECTORS = [
    (0, [1.0, 2.0]),
    (1, [2.0, 1.0]),
    (1, [2.0, 1.0]),
    (2, [2.0, 1.0]),
    (3, [-1.0]),
    (4, [0.0, 0.0]),
    (5, []),
    (6, None),
    (7, [1.0, None]),
    (8, [math.nan, 1.0]),
    (9, [math.inf, 1.0]),
    (100, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def create_embeddings_df(spark, rows, element_type="float"):
    return corpus.with_conflicting_columns(
        table(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def brute_force_knn(vectors, every, k):
    for query_id in range(0, len(vectors), every):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        ranked_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ]
        yield from (
            (query_id, rank, n, scores[n].item())
            for rank, n in enumerate(ranked_ids[:k], 1)
        )


def compute_recall(actual, expected):
    expected_pairs = {(row[0], row[2]) for row in expected}
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected_pairs
    )


class ReadCountingVectors(np.ndarray):
    """Array that counts the vectors read through ``take``."""

    reads = 0

    def take(self, indices, axis):
        self.reads += len(indices)
        return np.asarray(self).take(indices, axis)


def test_exact_neighbours_match_sql_on_sample(spark, sample_data):
    with duckdb.connect() as connection:
        connection.register("embeddings", corpus.stored(sample_data, "embeddings"))
        expected = connection.sql(queries.EXACT_NEIGHBOURS_SQL).fetchall()
    result_df = queries.exact_neighbours(spark, sample_data)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


@pytest.mark.parametrize(("kind", "bits"), [("long", 1), ("long", 8), ("double", 4)])
def test_exact_search_across_tiles_with_ties_and_duplicate_vectors(
    spark, monkeypatch, kind, bits
):
    monkeypatch.setattr(vector_blocks, "BLOCK_VALUES", 1000)
    vectors = np.random.default_rng(bits).integers(-3, 4, (600, 7)) * (
        1 if kind == "long" else 0.1
    )
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()), kind)
    actual = exact_top_k(
        embeddings_df.filter("vec_id % 2 = 0"), embeddings_df, k=5, bits=bits
    ).collect()
    assert sorted(map(tuple, actual)) == list(brute_force_knn(vectors, every=2, k=5))


def test_ties_are_broken_by_lowest_id_across_blocks_and_stripes(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_VALUES", 200)
    monkeypatch.setattr(vector_blocks, "STRIPE_BLOCKS", 3)
    monkeypatch.setattr(vector_blocks, "GROUP_QUERIES", 30)
    vectors = np.random.default_rng(4).integers(-1, 2, (300, 5))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()), "int")
    actual = exact_top_k(
        embeddings_df.filter("vec_id % 3 = 0"), embeddings_df, k=7
    ).collect()
    assert sorted(map(tuple, actual)) == list(brute_force_knn(vectors, every=3, k=7))


class ByteCountingFile(pa.BufferReader):
    """In-memory file that counts the bytes read through ``read_at``."""

    fetched = 0

    def read_at(self, size, offset):
        self.fetched += size
        return super().read_at(size, offset)


def make_block_file(vectors):
    stream = pa.BufferOutputStream()
    write_vectors(stream, np.arange(len(vectors)), vectors[:, :0], vectors)
    return ByteCountingFile(stream.getvalue())


@pytest.mark.parametrize(
    ("unit", "stored_bytes"),
    [(1, 1), (300, 2), (2**40 + 1, 8), (0.25, 4), (0.1, 8), (1e300, 8)],
)
@pytest.mark.parametrize("dimensions", [1, 33])
def test_vectors_round_trip_losslessly_in_narrowest_dtype(
    unit, stored_bytes, dimensions
):
    vectors = np.random.default_rng(5).integers(-100, 100, (9000, dimensions)) * unit
    file = make_block_file(vectors)
    indices = np.array([8999, 0, 4500, 0])
    block = VectorFile(file, vectors.dtype)
    assert np.array_equal(block.take(indices), vectors[indices])
    assert np.array_equal(block.take(np.arange(9000)), vectors)
    assert file.fetched == vectors.size * stored_bytes
    assert np.array_equal(
        VectorFile(make_block_file(vectors), vectors.dtype).all_vectors(), vectors
    )


def test_score_threshold_from_other_blocks_prunes_page_reads():
    vectors = np.random.default_rng(6).standard_normal((20_000, 32))
    bin_edges = np.quantile(vectors, np.linspace(0, 1, 257), axis=0).T
    query = vectors[0]
    codes = exact_search.quantize_vectors(vectors, bin_edges)
    ((_, upper_bounds),) = exact_search.score_bounds(query[None], codes, bin_edges)
    file = make_block_file(vectors)
    all_indices = np.arange(20_000)
    block = VectorFile(file, vectors.dtype)
    assert not len(
        exact_search.refine_top_k(
            query, block, all_indices, upper_bounds, 5, upper_bounds.max() + 1
        ).places
    )
    assert file.fetched == 0
    top_k = exact_search.refine_top_k(
        query, block, all_indices, upper_bounds, 5, 0.99 * query @ query
    )
    assert top_k.places.tolist() == [0]
    assert file.fetched <= 3 * PAGE_BYTES < vectors.nbytes / 20


def test_score_bounds_hold_and_prune_most_vector_reads():
    vectors = np.random.default_rng(0).standard_normal((5000, 32))
    bin_edges = np.quantile(vectors, np.linspace(0, 1, 65), axis=0).T
    codes = exact_search.quantize_vectors(vectors, bin_edges)
    query = vectors[0] + 1
    ((lower_bounds, upper_bounds),) = exact_search.score_bounds(
        query[None], codes, bin_edges
    )
    tracked_vectors = vectors.view(ReadCountingVectors)
    scores = vectors @ query
    top_k = exact_search.refine_top_k(
        query, tracked_vectors, np.arange(5000), upper_bounds, k=5
    )
    assert codes.shape == (5000, 24)
    assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()
    assert top_k.places.tolist() == np.argsort(-scores)[:5].tolist()
    assert 5 <= tracked_vectors.reads < 250


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(
    spark,
):
    vectors = [[2**30, 1], [2**30, 1], [2**30, 2], [2**40, 0], [-(2**40), 0]]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors), "long")
    actual = (
        exact_top_k(embeddings_df.filter("vec_id = 0"), embeddings_df, k=9)
        .orderBy("rank")
        .collect()
    )
    expected = [(3, 2**63 - 1), (2, 2**60 + 2), (1, 2**60 + 1), (4, -(2**63))]
    assert [row[2:] for row in actual] == expected


def test_search_skips_unsupported_edge_case_vectors(spark, tmp_path):
    data_dir = corpus.write_table(
        create_embeddings_df(spark, EDGE_CASE_VECTORS), tmp_path, "embeddings"
    )
    exact, approximate = (
        [row[2:] for row in query(spark, data_dir).orderBy("rank").collect()]
        for query in (queries.exact_neighbours, queries.approximate_neighbours)
    )
    assert exact == [(1, 4 * 256**2), (2, 4 * 256**2), (4, 0), (5, 0), (3, -(256**2))]
    assert approximate == [(1, 4.0), (2, 4.0), (3, -1.0)]


def test_approximate_neighbours_have_exact_scores_and_high_recall_on_sample(
    spark, sample_data
):
    embeddings = corpus.stored(sample_data, "embeddings").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    actual = queries.approximate_neighbours(spark, sample_data).collect()
    expected = list(brute_force_knn(vectors, every=20, k=20))
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert compute_recall(actual, expected) >= 0.9
    assert all(
        math.isclose(r.score, vectors[r.query_id] @ vectors[r.vec_id]) for r in actual
    )


def test_recall_stays_high_across_tiles_with_varying_norms_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_blocks, "BLOCK_VALUES", 40_000)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((4000, 24)) * rng.lognormal(0, 0.5, (4000, 1))
    vectors[::3] = 3 * vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()), "double")
    actual = approximate_top_k(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, k=20
    ).collect()
    assert compute_recall(actual, brute_force_knn(vectors, every=20, k=20)) >= 0.9


def test_kd_tree_yields_each_point_once_in_batches_of_increasing_distance():
    points = np.random.default_rng(2).integers(0, 12, (3000, 3)).astype(float)
    distances = ((points - points[0]) ** 2).sum(axis=1)
    seen = []
    for batch, radius in KdTree(points, leaf_points=8).neighbours(points[0], first=5):
        seen += batch.tolist()
        assert sorted(seen) == np.flatnonzero(distances <= radius).tolist()
    assert len(seen) == len(points)


def test_early_termination_skips_most_vectors_in_clustered_block():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((100, 32)).repeat(80, axis=0) + rng.normal(
        0, 0.2, (8000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tracked_vectors = vectors.view(ReadCountingVectors)
    index = ProjectedIndex(tracked_vectors, rng.standard_normal((33, 12)))
    top_k = index.search(
        vectors[0], np.ones(8000, bool), 20, chi_square_quantile(0.96, 12)
    )
    assert set(top_k.places) < set(range(80))
    assert 20 <= tracked_vectors.reads < 800


def test_chi_square_quantiles_match_published_values():
    expected = {
        (0.95, 1): 3.841,
        (0.95, 6): 12.592,
        (0.99, 7): 18.475,
        (0.9, 12): 18.549,
    }
    actual = {case: chi_square_quantile(*case) for case in expected}
    assert actual == pytest.approx(expected, 1e-3)


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_empty_input_or_self_match_only_returns_no_rows(spark, search):
    empty_df = create_embeddings_df(spark, [])
    single_df = create_embeddings_df(spark, EDGE_CASE_VECTORS[:1])
    for query_df, corpus_df in (
        (empty_df, empty_df),
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        assert search(query_df, corpus_df, k=3).collect() == []
