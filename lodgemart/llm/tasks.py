"""Utilities for Python tasks: Arrow/NumPy conversion and file I/O on shared storage."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lodgemart.shipping import ship_package
from lodgemart.sources import files

Batches = Iterator[pa.RecordBatch]

ARROW_BATCH_BYTES = 8 << 20
_BATCH_LIMIT_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this package to executors and cap the Arrow batch size unless already configured.

    Both the JVM and Python hold several off-heap copies of each batch, and with Spark's default
    settings a batch of documents is tens of MB.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_LIMIT_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_LIMIT_CONFIG_KEY, ARROW_BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this package available on executors."""
    prepare_tasks(df.sparkSession)
    return df.mapInArrow(func, schema)


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spans_to_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand spans into a flat array of the indices they cover, in span order."""
    offsets = offsets_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_ranges_by_size(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Group consecutive items into ranges of roughly ``target_size``, never splitting an item."""
    start_indices = np.unique(
        (offsets[:-1] - offsets[0]) // target_size, return_index=True
    )[1]
    return pairwise([*start_indices.tolist(), len(offsets) - 1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slice ``values`` at ``offsets`` and return each slice's bytes in an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def rebatch_by_text_size(batches: Batches, target_bytes: int) -> Batches:
    """Split batches so that each has roughly ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            flatten_bytes(batch["text"])[1], target_bytes
        ):
            yield batch.slice(start, stop - start)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    arrow_scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(
        f"{arrow_scheme}:{quote(location, safe='/:@')}"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file in shared storage for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def create_part(
    output_uri: str, file_index: int, suffix: str
) -> tuple[str, pa.NativeFile]:
    """Create a part file for the current task and return its name and output stream.

    File names sort by partition id, then by ``file_index``.
    """
    filesystem, output_dir = _resolve_filesystem(output_uri)
    filesystem.create_dir(output_dir)
    name = f"part-{TaskContext.get().partitionId():07}-{file_index:05}-{uuid4().hex}{suffix}"
    return name, filesystem.open_output_stream(f"{output_dir}/{name}", compression=None)


def write_parts(
    df: DataFrame,
    output_dir: str,
    write_func: Callable[[Batches, str], Batches],
    schema: str,
) -> None:
    """Write part files from tasks to a new directory and commit a manifest listing them.

    ``write_func`` yields one row per completed file. Each task attempt uses unique file names, and
    only the attempt that Spark commits is recorded in the manifest. A failed or speculative task
    can therefore leave orphan files, but they are never visible to readers.
    """
    spark = df.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already")
    uri = files.qualify_path(spark, output_dir)
    map_batches(df, lambda batches: write_func(batches, uri), schema).write.parquet(
        f"{uri}/manifest"
    )


def read_manifest(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Read the manifest of files committed by :func:`write_parts`."""
    return spark.read.schema(schema).parquet(f"{output_dir}/manifest")
