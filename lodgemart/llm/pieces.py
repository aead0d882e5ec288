"""SentencePiece encoding that maps every piece to its byte offsets in the original text.

Texts are normalised by :mod:`lodgemart.llm.char_map`, which records each byte's source offset. The
SentencePiece model segments the normalised text, and that alignment maps the piece lengths back to
source spans. Encoding and decoding are each one pass without a shuffle.
"""

from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from lodgemart.llm import tasks
from lodgemart.llm.char_map import WORD_MARK, Normaliser, starts_character
from lodgemart.llm.tasks import Batches
from lodgemart.llm.tokens import select_document_texts
from lodgemart.llm.word_cache import WordCache

BATCH_BYTES = 2 << 20


def _spelling(piece: str) -> bytes:
    return piece.encode().replace(WORD_MARK, b" ")


class PieceEncoder:
    """A SentencePiece encoder with a word-level cache."""

    def __init__(self, serialised: bytes) -> None:
        model = ModelProto.FromString(serialised)
        self._normaliser = Normaliser(model)
        model.normalizer_spec.CopyFrom(
            NormalizerSpec(add_dummy_prefix=False, remove_extra_whitespaces=False)
        )
        self._segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())
        vocab = [b"?" if p.type == p.BYTE else _spelling(p.piece) for p in model.pieces]
        self._sizes = np.array(list(map(len, vocab)))
        # BPE never merges two bytes that are not adjacent in any piece, so it is safe to split
        # there. This does not hold without byte fallback, where unknown characters are merged, or
        # for other model types, which score the text as a whole.
        spec = model.trainer_spec
        self._parts = np.full(
            1 << 16, spec.model_type == TrainerSpec.BPE and spec.byte_fallback
        )
        self._parts[
            [a << 8 | b for piece in vocab for a, b in zip(piece, piece[1:])]
        ] = False
        self._cache = WordCache(self._encode_words)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = self._segmenter.encode(words, num_threads=1) if words else []
        return [array("I", ids).tobytes() for ids in encoded]

    def _piece_sizes(self, text: np.ndarray, ids: np.ndarray) -> np.ndarray:
        if self._segmenter.unk_id() not in ids:
            return self._sizes.take(ids)
        pieces = self._segmenter.encode_as_pieces(text.tobytes().decode())
        return np.array([len(_spelling(piece)) for piece in pieces])

    def encode(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return each text's token ids and the source offsets of all its piece boundaries."""
        source, source_offsets = tasks.flatten_bytes(texts)
        sources = np.split(source, source_offsets[1:-1])
        normalised, alignments = zip(*map(self._normaliser.normalise, sources))
        data = np.concatenate(normalised)
        is_split_point = starts_character(data)
        is_split_point[1:] &= self._parts.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        offsets = tasks.offsets_of(np.array(list(map(len, normalised))))
        all_ids, id_offsets = self._cache.encode(data, offsets, is_split_point)
        ids = np.split(all_ids.view(np.int32), id_offsets[1:-1])
        piece_offsets = map(tasks.offsets_of, map(self._piece_sizes, normalised, ids))
        return ids, list(map(np.take, alignments, piece_offsets))


@lru_cache(maxsize=1)
def _get_worker_encoder(serialised: bytes) -> PieceEncoder:
    return PieceEncoder(serialised)


@lru_cache(maxsize=1)
def _get_worker_decoder(serialised: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=serialised)


def _decode(rows: pa.Array, model_bc: Broadcast) -> pa.Array:
    decoder = _get_worker_decoder(model_bc.value)
    texts = [
        decoder.decode(row.values.to_numpy()) if row.is_valid else None for row in rows
    ]
    return pa.array(texts, pa.string())


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    tasks.prepare_tasks(spark)
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def encode_pieces(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """Encode each row's full text, returning ``doc_id``, token ``ids`` and source ``offsets``.

    The ids match SentencePiece's output, without BOS or EOS tokens. Piece ``i`` covers the UTF-8
    bytes from ``offsets[i]`` up to ``offsets[i + 1]``. When one character produces several pieces,
    the last covers its bytes and the others have empty spans. If ``decode`` is set, the same pass
    adds a ``decoded`` column with the text decoded from the ids.

    A null text is treated as empty, with no ids and a single offset of 0. Duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    model_bc = _broadcast_model(docs.sparkSession, model_path)

    def encode(batches: Batches) -> Batches:
        for batch in tasks.rebatch_by_text_size(batches, BATCH_BYTES):
            ids, offsets = map(
                pa.array, _get_worker_encoder(model_bc.value).encode(batch["text"])
            )
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "offsets": offsets}
            )
            yield (
                encoded.append_column("decoded", _decode(ids, model_bc))
                if decode
                else encoded
            )

    schema = (
        "doc_id long, ids array<int>, offsets array<int>" + ", decoded string" * decode
    )
    return tasks.map_batches(select_document_texts(docs), encode, schema)


def decode_pieces(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """Decode a column of token id arrays to text with SentencePiece, preserving nulls."""
    model_bc = _broadcast_model(spark, model_path)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return _decode(rows, model_bc)

    return decode(ids)
