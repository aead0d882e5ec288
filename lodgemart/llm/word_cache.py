"""Word-level tokenisation cache, since most words in a corpus are repeats."""

from collections.abc import Callable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa

from lodgemart.llm.tasks import to_binary_array, flatten_bytes

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 48 << 20
# Memory overhead of a dict entry with two bytes objects, excluding their contents.
_ENTRY_BYTES = 130


class WordCache:
    """Caches the ``encode`` result for each word: its token ids packed as :data:`ID_TYPE` bytes."""

    def __init__(self, encode: Callable[[list[bytes]], Sequence[bytes]]) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_split_point: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts at ``offsets`` in ``data``, returning token ids and per-text offsets.

        ``is_split_point`` marks the bytes before which a text can be split without changing its
        token ids.
        """
        is_boundary = np.append(is_split_point, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        distinct_encodings = pa.array(
            self._look_up(words.dictionary.to_pylist()), pa.large_binary()
        )
        ids, word_offsets = flatten_bytes(distinct_encodings.take(words.indices))
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encodings = list(map(self._known.get, words))
        miss_indices = [idx for idx, ids in enumerate(encodings) if ids is None]
        uncached_words = [words[idx] for idx in miss_indices]
        new_entries = dict(zip(uncached_words, self._encode(uncached_words)))
        for idx, ids in zip(miss_indices, new_entries.values()):
            encodings[idx] = ids
        self._known.update(new_entries)
        self._bytes += _estimate_size_bytes(new_entries)
        while self._bytes > CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached early.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._bytes = _estimate_size_bytes(self._known)
        return encodings


def _estimate_size_bytes(entries: dict[bytes, bytes]) -> int:
    return (
        _ENTRY_BYTES * len(entries)
        + sum(map(len, entries))
        + sum(map(len, entries.values()))
    )
