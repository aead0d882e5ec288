"""File format for a block of vectors, supporting partial reads during search.

A file holds three NumPy arrays with one row per vector: ids, approximations and exact vectors. The
first two are loaded eagerly, and the exact vectors are loaded lazily by page.
"""

import numpy as np
import pyarrow as pa
from numpy.lib import format as npy

PAGE_BYTES = 64 << 10


def _downcast_lossless(vectors: np.ndarray) -> np.ndarray:
    """Downcast the vectors to a smaller dtype if one represents every component exactly."""
    with np.errstate(all="ignore"):
        for dtype in (np.int8, np.int16, np.float32):
            downcast = vectors.astype(dtype)
            if np.array_equal(downcast.astype(vectors.dtype), vectors):
                return downcast
    return vectors


def write_vectors(
    stream: pa.NativeFile,
    ids: np.ndarray,
    approximations: np.ndarray,
    vectors: np.ndarray,
) -> None:
    """Write a block that :class:`VectorFile` can read."""
    for array in (ids, approximations, _downcast_lossless(vectors)):
        npy.write_array(stream, np.ascontiguousarray(array), version=(1, 0))


class VectorFile:
    """Block file reader that acts as a lazily loaded vector matrix of the given ``dtype``."""

    def __init__(self, file: pa.NativeFile, dtype: np.dtype) -> None:
        self.ids = npy.read_array(file)
        self.approximations = npy.read_array(file)
        self.dtype = dtype
        npy.read_magic(file)
        (num_rows, dimensions), _, stored_dtype = npy.read_array_header_1_0(file)
        self._file, self._start = file, file.tell()
        self._row = np.dtype((stored_dtype, (dimensions,)))
        self._page_rows = max(PAGE_BYTES // self._row.itemsize, 1)
        self._vectors = np.empty((num_rows, dimensions), dtype)
        self._unread = set(range(0, num_rows, self._page_rows))

    def take(self, indices: np.ndarray, axis: int = 0) -> np.ndarray:
        """Return the exact vectors at ``indices``, reading each page at most once."""
        if self._unread:
            for start in self._unread.intersection(
                (indices - indices % self._page_rows).tolist()
            ):
                self._read_rows(start, self._page_rows)
                self._unread.remove(start)
        return self._vectors.take(indices, axis)

    def all_vectors(self) -> np.ndarray:
        """Load all exact vectors in a single read."""
        self._read_rows(0, len(self._vectors))
        self._unread.clear()
        return self._vectors

    def _read_rows(self, start_row: int, num_rows: int) -> None:
        rows = self._vectors[start_row : start_row + num_rows]
        row_bytes = self._row.itemsize
        data = self._file.read_at(
            len(rows) * row_bytes, self._start + start_row * row_bytes
        )
        rows[:] = np.frombuffer(data, self._row, len(rows))
