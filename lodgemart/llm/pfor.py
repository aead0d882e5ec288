"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 128 values has the following little-endian layout:

- a header: the minimum value, the bit width, the exception count and the bytes per exception;
- the low ``width`` bits of each value's delta from the minimum, as one 16-byte plane per bit;
- the positions of the exceptions (deltas that need more than ``width`` bits), one byte each;
- the remaining high bits of those deltas.

Encoding and decoding are vectorised across blocks, grouped by bit width.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lodgemart.llm.tasks import offsets_of

BLOCK_IDS = 128
HEADER = np.dtype(
    [("least", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)
_PLANE_BYTES = BLOCK_IDS // 8


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _exception_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index, position offset, patch offset and patch byte count."""
    counts = headers["exceptions"].astype(np.int64)
    blocks = np.repeat(np.arange(len(headers)), counts)
    ordinals = np.arange(len(blocks)) - offsets_of(counts)[blocks]
    offsets = (
        starts + HEADER.itemsize + _PLANE_BYTES * headers["width"].astype(np.int64)
    )[blocks]
    sizes = headers["patch_bytes"][blocks]
    return (
        blocks,
        offsets + ordinals,
        offsets + counts[blocks] + ordinals * sizes,
        sizes,
    )


def encode_blocks(ids: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode ids as PFOR blocks and return the bytes and the size of each block.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values. A partial
    final block is padded with its last value.
    """
    rows = np.pad(ids.astype("<u4"), (0, -len(ids) % BLOCK_IDS), "edge").reshape(
        -1, BLOCK_IDS
    )
    headers = np.zeros(len(rows), HEADER)
    headers["least"] = min_values = rows.min(axis=1)
    deltas = rows - min_values[:, None]
    rank = math.ceil(BLOCK_IDS * percentile / 100) - 1
    headers["width"] = widths = _bit_lengths(
        np.partition(deltas, rank, axis=1)[:, rank]
    )
    high_bits = deltas >> widths[:, None].astype(np.uint32)
    is_exception = high_bits > 0
    headers["exceptions"] = counts = is_exception.sum(axis=1)
    headers["patch_bytes"] = patch_bytes = (
        _bit_lengths(high_bits.max(axis=1)) + 7
    ) // 8

    sizes = HEADER.itemsize + _PLANE_BYTES * widths + counts * (1 + patch_bytes)
    starts = offsets_of(sizes)[:-1]
    data = np.zeros(sizes.sum(), np.uint8)

    def write_bytes(offsets: np.ndarray, payloads: np.ndarray) -> None:
        sliding_window_view(data, payloads.shape[1], writeable=True)[offsets] = payloads

    write_bytes(starts, headers.view(np.uint8).reshape(len(rows), -1))
    for width in np.unique(widths[widths > 0]).tolist():
        group_deltas = deltas[widths == width]
        octets = [
            (group_deltas >> shift).astype(np.uint8) for shift in range(0, width, 8)
        ]
        planes = [
            np.packbits(octets[bit // 8] & (1 << bit % 8)) for bit in range(width)
        ]
        block_planes = [plane.reshape(-1, _PLANE_BYTES) for plane in planes]
        write_bytes(starts[widths == width] + HEADER.itemsize, np.hstack(block_planes))

    exceptions = np.flatnonzero(is_exception)
    patches = high_bits.ravel()[exceptions]
    _, position_offsets, patch_offsets, patch_sizes = _exception_layout(headers, starts)
    data[position_offsets] = exceptions % BLOCK_IDS
    for byte in range(patch_bytes.max()):
        has_byte = patch_sizes > byte
        data[patch_offsets[has_byte] + byte] = (patches[has_byte] >> 8 * byte).astype(
            np.uint8
        )
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data``."""
    headers = sliding_window_view(data, HEADER.itemsize)[starts].view(HEADER).ravel()
    widths = headers["width"]
    rows = np.zeros((len(starts), BLOCK_IDS), "<u4")
    for width in np.unique(widths[widths > 0]).tolist():
        body_offsets = starts[widths == width] + HEADER.itemsize
        octets = np.zeros(
            (math.ceil(width / 8), len(body_offsets) * BLOCK_IDS), np.uint8
        )
        for bit in range(width):
            plane = sliding_window_view(data, _PLANE_BYTES)[
                body_offsets + bit * _PLANE_BYTES
            ]
            octets[bit // 8] |= np.unpackbits(plane) * np.uint8(1 << bit % 8)
        low_bits = sum(
            octet.astype(np.uint32) << 8 * byte for byte, octet in enumerate(octets)
        )
        rows[widths == width] = low_bits.reshape(-1, BLOCK_IDS)

    blocks, position_offsets, patch_offsets, patch_sizes = _exception_layout(
        headers, starts
    )
    patches = np.zeros(len(blocks), np.uint32)
    for byte in range(patch_sizes.max(initial=0)):
        has_byte = patch_sizes > byte
        patches[has_byte] |= (
            data[patch_offsets[has_byte] + byte].astype(np.uint32) << 8 * byte
        )
    rows[blocks, data[position_offsets]] |= patches << widths[blocks]
    return (rows + headers["least"][:, None]).ravel()
