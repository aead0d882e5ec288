"""Hierarchical multi-length packing of documents into training sequences.

Short documents gain nothing from a long context but would incur its attention cost, so there are
several window sizes, called tiers. Documents are tokenised, chunked to the longest window and
hash-partitioned into pools of bounded size. This is the only shuffle, and it carries token ids in
the narrowest type the vocabulary allows. Each pool then, from its longest tier down:

1. packs the chunks that no shorter tier can hold, using best-fit decreasing;
2. fills the gaps with chunks from the shorter tiers, splitting one only when none fits whole;
3. groups the sequences into steps that roughly balance attention cost across ranks.
"""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.llm import tasks
from lodgemart.llm.tasks import Batches
from lodgemart.llm.tokens import (
    encode_documents,
    narrowest_id_type,
    broadcast_tokenizer,
    select_document_texts,
)
from lodgemart.llm.word_cache import ID_TYPE
from lodgemart.session import MAX_SHUFFLE_PARTITIONS

# Sequence and step ids use this many low bits for a per-pool index and the high bits for the pool.
POOL_SHIFT = 32
PIECES_SCHEMA = (
    "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, "
    "tier long, step long, rank long, ids binary"
)


class Piece(NamedTuple):
    """A slice of ``length`` token ids at offset ``skipped`` in a chunk. Pieces sort by length."""

    length: int
    chunk: int
    skipped: int = 0


def _count_fitting_pieces(pieces: list[Piece], max_length: int) -> int:
    """Count the pieces in a sorted list that are no longer than ``max_length``."""
    return bisect_right(pieces, max_length, key=lambda piece: piece.length)


def _pack_best_fit(pieces: list[Piece], size: int) -> deque[list[Piece]]:
    """Pack sorted pieces using best-fit decreasing and return the windows, fullest first."""
    windows: list[list[Piece]] = []
    gaps: list[tuple[int, int]] = []
    for piece in reversed(pieces):
        best_fit_idx = bisect_left(gaps, (piece.length, 0))
        if best_fit_idx == len(gaps):
            gaps.append((size, len(windows)))
            windows.append([])
        gap, window_idx = gaps.pop(best_fit_idx)
        windows[window_idx].append(piece)
        insort(gaps, (gap - piece.length, window_idx))
    return deque(windows[window_idx] for _, window_idx in gaps)


def _take_filler(pending: list[Piece], gap: int) -> Piece:
    """Take the longest piece that fits, or else a prefix of the shortest, to limit splitting."""
    if num_fitting := _count_fitting_pieces(pending, gap):
        return pending.pop(num_fitting - 1)
    length, chunk, skipped = pending[0]
    pending[0] = Piece(length - gap, chunk, skipped + gap)
    return Piece(gap, chunk, skipped)


def _pack_tier(
    pending: list[Piece], size: int, next_size: int
) -> Iterator[list[Piece]]:
    """Pack pieces longer than ``next_size`` into windows, filling gaps from the remaining ones."""
    while tier_pieces := pending[_count_fitting_pieces(pending, next_size) :]:
        del pending[-len(tier_pieces) :]
        windows = _pack_best_fit(tier_pieces, size)
        while windows:
            window = windows.popleft()
            gap = size - sum(piece.length for piece in window)
            while gap and (pending or windows):
                if not pending:
                    pending.extend(sorted(windows.pop()))
                window.append(_take_filler(pending, gap))
                gap -= window[-1].length
            yield window


def attention_cost(window: list[Piece]) -> int:
    """Return a window's attention cost, assuming attention does not cross piece boundaries."""
    return sum(piece.length**2 for piece in window)


def plan_pool(
    lengths: Sequence[int], tiers: Sequence[int], ranks: int, rank_tokens: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``(length, chunk, skipped, sequence, offset, tier, step, rank)`` for each piece."""
    pending = sorted(Piece(length, chunk) for chunk, length in enumerate(lengths))
    sizes = sorted(tiers, reverse=True)
    sequence, step = 0, -1
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        windows = sorted(
            _pack_tier(pending, size, next_size), key=attention_cost, reverse=True
        )
        for window_idx, window in enumerate(windows):
            # Windows of similar cost share a step and are assigned to ranks in snake order.
            round_idx, slot = divmod(
                window_idx % (ranks * (rank_tokens // size)), ranks
            )
            step += round_idx == slot == 0
            rank = ranks - 1 - slot if round_idx % 2 else slot
            offset = 0
            for piece in window:
                yield *piece, sequence, offset, size, step, rank
                offset += piece.length
            sequence += 1


def _tokenize_into_chunks(
    texts: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int,
    id_type: np.dtype,
) -> DataFrame:
    tokenizer = broadcast_tokenizer(texts.sparkSession, tokenizer_path)

    def chunk_documents(batches: Batches) -> Batches:
        for doc_ids, ids, offsets in encode_documents(batches, tokenizer, end_id):
            token_counts = np.diff(offsets)
            chunk_counts = -(-token_counts // max_length)
            doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
            starts = (
                tasks.spans_to_indices(np.zeros_like(chunk_counts), chunk_counts)
                * max_length
            )
            bounds = np.append(offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "doc_tokens": token_counts[doc_indices],
                    "start": starts,
                    "ids": tasks.to_binary_array(ids.astype(id_type), bounds),
                }
            )

    return tasks.map_batches(
        texts, chunk_documents, "doc_id long, doc_tokens long, start long, ids binary"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = (128, 512, 2048),
    ranks: int = 8,
    rank_tokens: int = 4096,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents into sequences, one row per piece. Every token is in exactly one piece.

    A piece holds ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start``, as
    uint32 bytes in ``ids``. It is placed at ``offset`` in sequence ``sequence_id``, whose window
    size is ``tier``. Each pool of ``pool_bytes`` of text has at most one partially filled sequence.
    A ``step`` contains sequences of one tier, with ``rank_tokens`` tokens per ``rank``; a pool's
    last step in a tier may have fewer. The result is independent of row order and partitioning.

    A null text is treated as empty and produces only ``end_id``. Rows with a duplicate or null
    ``doc_id`` are all packed. Other columns are ignored, and empty input produces empty output.
    """
    if min(tiers) < 1 or max(tiers) > rank_tokens:
        raise ValueError("tiers must lie between 1 and rank_tokens")
    texts = select_document_texts(docs)
    # Add a fixed per-row overhead so that pools stay bounded even if all texts are empty.
    corpus_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + 128)).first()[0] or 0
    )
    num_pools = 1 + corpus_bytes // pool_bytes
    id_type = narrowest_id_type(tokenizer_path, end_id)

    def pack_pool(pool: pa.Table) -> pa.Table:
        base_id = pool["pool"][0].as_py() << POOL_SHIFT
        pool = pool.sort_by([(name, "ascending") for name in pool.column_names])
        data, bounds = tasks.flatten_bytes(pool["ids"].combine_chunks())
        ids, bounds = data.view(id_type), bounds // id_type.itemsize
        plan = list(plan_pool(np.diff(bounds).tolist(), tiers, ranks, rank_tokens))
        length, chunk, skipped, sequence, offset, tier, step, rank = np.array(plan).T
        slices = [
            ids[pos : pos + count]
            for pos, count in zip(bounds[chunk] + skipped, length)
        ]
        packed = np.concatenate(slices, dtype=ID_TYPE)
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(chunk),
                "doc_tokens": pool["doc_tokens"].take(chunk),
                "start": pool["start"].to_numpy()[chunk] + skipped,
                "length": length,
                "sequence_id": base_id + sequence,
                "offset": offset,
                "tier": tier,
                "step": base_id + step,
                "rank": rank,
                "ids": tasks.to_binary_array(packed, tasks.offsets_of(length)),
            }
        )

    chunks = _tokenize_into_chunks(texts, tokenizer_path, end_id, max(tiers), id_type)
    return (
        chunks.withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "start", "ids"), num_pools).cast("int")
        )
        .repartitionById(min(num_pools, MAX_SHUFFLE_PARTITIONS), "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, PIECES_SCHEMA)
    )
