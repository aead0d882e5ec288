"""Store a corpus as files of compressed token ids, sorted by ascending ``doc_id``.

Each file contains the following sections in order, all little-endian:

- the token ids, as :mod:`lodgemart.llm.pfor` blocks that can span document boundaries;
- the block index: the start offset of each block and the end offset of the last, in bytes as int64;
- the document metadata, as :data:`DOCUMENT_DTYPE` records;
- the :data:`FOOTER`: block count, document count and magic bytes.

This allows any range of token ids to be read by decoding only the blocks it overlaps.
"""

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.llm import tasks
from lodgemart.llm.pfor import BLOCK_IDS, decode_blocks, encode_blocks
from lodgemart.llm.tasks import Batches
from lodgemart.llm.tokens import (
    encode_documents,
    broadcast_tokenizer,
    select_document_texts,
)
from lodgemart.llm.word_cache import ID_TYPE
from lodgemart.sources.files import qualify_path

MAGIC = b"PFORIDS1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])
FOOTER = struct.Struct("<qq8s")
MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, n_bytes long"
_IDS_PER_READ = 1 << 20


def _write_file(
    stream: pa.NativeFile,
    encoded_batches: Iterator[tuple],
    percentile: float,
    file_ids: int,
) -> dict[str, int]:
    """Write batches until the file reaches ``file_ids`` tokens, leaving the rest unconsumed."""
    sizes = []
    documents = []
    num_tokens = 0
    pending_ids = np.zeros(0, ID_TYPE)

    def write_blocks(ids: np.ndarray) -> None:
        if len(ids):
            data, block_sizes = encode_blocks(ids, percentile)
            stream.write(data)
            sizes.append(block_sizes)

    for doc_ids, ids, offsets in encoded_batches:
        columns = [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(offsets)]
        documents.append(np.rec.fromarrays(columns, dtype=DOCUMENT_DTYPE))
        pending_ids = np.concatenate([pending_ids, ids])
        full_blocks, pending_ids = np.split(
            pending_ids, [len(pending_ids) // BLOCK_IDS * BLOCK_IDS]
        )
        write_blocks(full_blocks)
        num_tokens += len(ids)
        if num_tokens >= file_ids:
            break
    write_blocks(pending_ids)
    index = tasks.offsets_of(np.concatenate(sizes))
    doc_metadata = np.concatenate(documents)
    stream.write(index.astype("<i8").tobytes() + doc_metadata.tobytes())
    stream.write(FOOTER.pack(len(index) - 1, len(doc_metadata), MAGIC))
    return {
        "n_docs": len(doc_metadata),
        "n_tokens": num_tokens,
        "n_bytes": stream.tell(),
    }


class TokenFile:
    """Random-access token file reader. ``offsets`` holds the token offset of each document."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - FOOTER.size
        num_blocks, num_docs, magic = FOOTER.unpack(
            file.read_at(FOOTER.size, footer_offset)
        )
        if magic != MAGIC:
            raise ValueError("not a complete file of token ids")
        docs_offset = footer_offset - num_docs * DOCUMENT_DTYPE.itemsize
        self._index = self._read(docs_offset - 8 * (num_blocks + 1), docs_offset).view(
            "<i8"
        )
        self.documents = self._read(docs_offset, footer_offset).view(DOCUMENT_DTYPE)
        self.offsets = tasks.offsets_of(self.documents["n_tokens"])

    def _read(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(end - start, start), np.uint8)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range ``[start, end)``. Requires ``end > start``."""
        index = self._index[start // BLOCK_IDS : (end - 1) // BLOCK_IDS + 2]
        values = decode_blocks(self._read(index[0], index[-1]), index[:-1] - index[0])
        return values[start % BLOCK_IDS :][: end - start]


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
    file_ids: int = 1 << 28,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new directory.

    Texts are range-partitioned by ``doc_id`` in a single shuffle, and each partition is streamed to
    files of up to about ``file_ids`` tokens. A null text is treated as empty and produces only
    ``end_id``. No rows are dropped: null ids sort first, and duplicate ids are ordered by text
    hash. Other columns are ignored. Empty input produces an empty manifest.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be over 0 and at most 100")
    tokenizer = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)

    def write_partition(batches: Batches, dir_uri: str) -> Batches:
        encoded = encode_documents(batches, tokenizer, end_id)
        for part_number, first_batch in enumerate(encoded):
            file_name, stream = tasks.create_part(dir_uri, part_number, ".pfor")
            with stream:
                counts = _write_file(
                    stream, chain([first_batch], encoded), percentile, file_ids
                )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **counts}])

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_df = (
        select_document_texts(docs_df)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tasks.write_parts(sorted_df, output_dir, write_partition, MANIFEST_SCHEMA)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, and uint32 ``ids`` bytes."""
    manifest_df = tasks.read_manifest(spark, input_dir, MANIFEST_SCHEMA)
    dir_uri = qualify_path(spark, input_dir)

    def read_documents(reader: TokenFile, start: int) -> Batches:
        for first, stop in tasks.split_ranges_by_size(reader.offsets, _IDS_PER_READ):
            metadata = reader.documents[first:stop]
            offsets = reader.offsets[first : stop + 1]
            ids = tasks.to_binary_array(
                reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            doc_ids = pa.array(
                metadata["doc_id"].copy(), mask=metadata["id_is_null"].copy()
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": start + offsets[:-1], "ids": ids}
            )

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for part in batch.to_pylist():
                with tasks.open_file(f"{dir_uri}/{part['file']}") as file:
                    yield from read_documents(TokenFile(file), part["start"])

    # The unpartitioned window is safe because the manifest has only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    parts_df = manifest_df.select("file", start.alias("start")).repartition(
        max(manifest_df.count(), 1)
    )
    return tasks.map_batches(
        parts_df, read_partition, "doc_id long, start long, ids binary"
    )
