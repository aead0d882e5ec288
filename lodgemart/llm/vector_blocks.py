"""Top-k search of a set of queries against all vectors, in tiles of bounded size.

Vectors are hash-partitioned by id into blocks, and queries into groups, so duplicate vectors do not
cause skew. Each vector is shuffled once, into its block, which is written as a file to shared
storage. Neither side is broadcast.

A tile pairs a query group with a stripe of blocks. Its task scans the blocks sequentially, pruning
candidates that cannot reach a query's current kth-best score, and returns only the top k matches
per query.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType

from lodgemart.llm.tasks import create_part, open_file, prepare_tasks
from lodgemart.llm.vector_files import VectorFile, write_vectors
from lodgemart.operators.dedupe import top_n_per_group
from lodgemart.session import MAX_SHUFFLE_PARTITIONS
from lodgemart.sources.files import qualify_path
from lodgemart.sources.scratch import materialize, scratch_folder

# Vector components per block, and the maximum per query group. Bounds task memory.
BLOCK_VALUES = 1 << 20
# These bound task duration, and therefore the work lost when an executor fails.
GROUP_QUERIES = 1024
STRIPE_BLOCKS = 256


@dataclass(frozen=True)
class Block:
    """Sorted, unique ``ids`` and the matrix of their ``vectors``."""

    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimensions: int) -> "Block":
        """Build a block, deduplicating by id and zero-padding short vectors."""
        table = table.sort_by([("vec_id", "ascending"), ("vector_hash", "ascending")])
        ids, first_idx = np.unique(table["vec_id"].to_numpy(), return_index=True)
        return cls(
            ids,
            _as_matrix(table["vector"].take(first_idx).combine_chunks(), dimensions),
        )


# Yields a stored block's top matches for each query in a group, given per-query minimum scores.
BlockSearch = Callable[[Block, VectorFile, list[float]], Iterator["Best"]]
# Maps vectors to compact approximations, one row per vector.
Approximation = Callable[[np.ndarray], np.ndarray]


def _as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), f"{values.dtype.kind}8")
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(
        True
    )


def select_valid_vectors(df: DataFrame, component_type: str) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as ``vector``), dropping null or non-finite rows.

    Single-precision components stay as floats to halve the shuffle size. Tasks upcast them later.
    """
    if df.schema["embedding"].dataType.elementType == FloatType():
        component_type = "float"
    return df.filter(F.isnotnull("vec_id") & is_finite("embedding")).select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{component_type}>").alias("vector"),
    )


class Best:
    """Accumulator for the top ``k`` scores of at least ``min_score``. The lower index wins ties."""

    def __init__(
        self, k: int, score_dtype: np.dtype, min_score: float = -math.inf
    ) -> None:
        self._k, self._floor = k, min_score
        self.places = np.zeros(0, np.int64)
        self.scores = np.zeros(0, score_dtype)

    @property
    def to_beat(self) -> float:
        """The kth-best score, or the minimum score while there are fewer than ``k`` results."""
        return self.scores[-1] if len(self.scores) == self._k else self._floor

    def offer(self, indices: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates into the current top ``k``."""
        meets_threshold = scores >= self.to_beat
        if meets_threshold.any():
            indices = np.concatenate([self.places, indices[meets_threshold]])
            scores = np.concatenate([self.scores, scores[meets_threshold]])
            order = np.lexsort((~indices, scores))[::-1][: self._k]
            self.places, self.scores = indices[order], scores[order]


def _assign_buckets(df: DataFrame, name: str, count: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("vec_id"), count)
    return df.withColumns({name: bucket, "vector_hash": F.xxhash64("vector")})


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _apply_per_partition(
    df: DataFrame,
    number: str,
    count: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to ``count`` groups keyed by ``number``, partitioned by id to avoid hash skew."""
    prepare_tasks(df.sparkSession)
    num_partitions = min(count, MAX_SHUFFLE_PARTITIONS)
    return (
        df.withColumn("task", (F.col(number) % num_partitions).cast("int"))
        .repartitionById(num_partitions, "task")
        .groupBy("task", number)
        .applyInArrow(func, schema)
    )


@dataclass(frozen=True)
class Tiling:
    """Partitioning plan: the number of query ``groups`` and of vector ``blocks`` and ``stripes``."""

    dimensions: int
    groups: int
    blocks: int
    stripes: int

    @classmethod
    def of(cls, queries_df: DataFrame, vectors_df: DataFrame) -> "Tiling":
        """Maximize tile size to minimize query replication, while still giving each core a tile."""
        (num_queries, query_dims), (num_vectors, vector_dims) = (
            df.agg(F.count("*"), F.max(F.size("vector"))).first()
            for df in (queries_df, vectors_df)
        )
        dimensions = max(query_dims or 1, vector_dims or 1)
        blocks = 1 + num_vectors * dimensions // BLOCK_VALUES
        stripes = math.ceil(blocks / STRIPE_BLOCKS)
        cores = vectors_df.sparkSession.sparkContext.defaultParallelism
        min_groups = 1 + max(
            num_queries * dimensions // BLOCK_VALUES, num_queries // GROUP_QUERIES
        )
        return cls(
            dimensions,
            max(min_groups, min(math.ceil(cores / stripes), num_queries)),
            blocks,
            stripes,
        )

    def store(
        self, vectors_df: DataFrame, approximate: Approximation | None = None
    ) -> DataFrame:
        """Write the blocks to scratch storage and return the ``file`` and ``stripe`` of each.

        Each task attempt writes a separate file, and only completed files are listed.
        """
        spark = vectors_df.sparkSession
        dir_uri = qualify_path(spark, scratch_folder(spark, "vectors"))

        def write_block(table: pa.Table) -> pa.Table:
            block = Block.of(table, self.dimensions)
            block_id = table["block"][0].as_py()
            approximations = (
                approximate(block.vectors) if approximate else block.vectors[:, :0]
            )
            name, stream = create_part(dir_uri, block_id, ".vectors")
            with stream:
                write_vectors(stream, block.ids, approximations, block.vectors)
            return pa.table(
                {"file": [f"{dir_uri}/{name}"], "stripe": [block_id % self.stripes]}
            )

        bucketed_df = _assign_buckets(vectors_df, "block", self.blocks)
        schema = "file string, stripe long"
        return materialize(
            _apply_per_partition(bucketed_df, "block", self.blocks, write_block, schema)
        )

    def search(
        self,
        queries_df: DataFrame,
        stored: DataFrame,
        search_block: BlockSearch,
        k: int,
    ) -> DataFrame:
        """Return each query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id``, ``score``."""
        if k < 1:
            raise ValueError("k must be at least 1")

        def search_tile(table: pa.Table) -> pa.Table:
            queries = table.filter(pc.is_null(table["file"]))
            paths = table["file"].drop_null()
            if not queries.num_rows or not len(paths):
                return pa.table({})
            group = Block.of(queries, self.dimensions)
            accumulators = [Best(k, group.vectors.dtype) for _ in group.ids]
            # Sort the paths so that task retries return the same rows.
            for path in sorted(paths.to_pylist()):
                with open_file(path) as file:
                    block = VectorFile(file, group.vectors.dtype)
                    min_scores = [acc.to_beat for acc in accumulators]
                    for acc, matches in zip(
                        accumulators, search_block(group, block, min_scores)
                    ):
                        acc.offer(block.ids[matches.places], matches.scores)
            return pa.table(
                {
                    "query_id": np.repeat(
                        group.ids, [len(acc.places) for acc in accumulators]
                    ),
                    "vec_id": np.concatenate([acc.places for acc in accumulators]),
                    "score": np.concatenate([acc.scores for acc in accumulators]),
                }
            )

        tiles_df = (
            _assign_buckets(queries_df, "group", self.groups)
            .withColumn("stripe", _explode_range(self.stripes))
            .unionByName(
                stored.withColumn("group", _explode_range(self.groups)),
                allowMissingColumns=True,
            )
            .withColumn("tile", F.col("stripe") * self.groups + F.col("group"))
        )
        is_integer = queries_df.schema["vector"].dataType.elementType == LongType()
        schema = (
            f"query_id long, vec_id long, score {'long' if is_integer else 'double'}"
        )
        matches_df = _apply_per_partition(
            tiles_df, "tile", self.groups * self.stripes, search_tile, schema
        )
        top_k_df = top_n_per_group(
            matches_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score")
