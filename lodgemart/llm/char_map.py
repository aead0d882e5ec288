"""SentencePiece normalisation with byte-level source offset tracking.

A model's compiled character map is a double-array trie over UTF-8, followed by its replacement
strings. At each position the longest matching rule is applied; if none matches, one character is
copied. Every output byte is aligned with the start offset of the source span that produced it.
"""

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from lodgemart.llm.tasks import spans_to_indices

SPACE = ord(" ")
# SentencePiece's whitespace marker. Normalised text uses a single-byte plain space instead.
WORD_MARK = "▁".encode()

# Text bytes and their source offsets.
AlignedBytes = tuple[np.ndarray, np.ndarray]


def starts_character(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


class CharacterMap:
    """Normalisation rules from a compiled character map. An empty map leaves text unchanged."""

    def __init__(self, charsmap: bytes) -> None:
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._labels = units & 0x800000FF
        self._has_rule = units >> 8 & 1 == 1
        self._offsets = units >> 10 << (units >> 6 & 8)
        self._values = units & 0x7FFFFFFF
        self._texts = np.frombuffer(charsmap[trie_end:], np.uint8)
        self._text_ends = np.flatnonzero(self._texts == 0)

    def _longest_rules(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length (0 if none) and its replacement offset at each byte.

        The trie is traversed from all characters at once, one byte deeper in each pass.
        """
        match_lengths, replacement_offsets = np.zeros((2, len(data)), np.int32)
        starts = np.flatnonzero(starts_character(data))
        nodes = np.full(len(starts), self._offsets[0])
        depth = 0
        while num_in_bounds := np.searchsorted(starts, len(data) - depth):
            labels = data[starts[:num_in_bounds] + depth]
            children = nodes[:num_in_bounds] ^ labels
            has_transition = self._labels[children] == labels
            starts = starts[:num_in_bounds][has_transition]
            children = children[has_transition]
            nodes = children ^ self._offsets[children]
            depth += 1
            is_terminal = self._has_rule[children]
            match_lengths[starts[is_terminal]] = depth
            replacement_offsets[starts[is_terminal]] = self._values[nodes[is_terminal]]
        return match_lengths, replacement_offsets

    def apply(self, data: np.ndarray) -> AlignedBytes:
        """Apply the rules and return the rewritten bytes with their source offsets."""
        positions = np.arange(len(data), dtype=np.int32)
        offsets = np.maximum.accumulate(positions * starts_character(data))
        if not len(self._labels):
            return data, offsets
        match_lengths, replacement_offsets = self._longest_rules(data)
        match_starts, match_end = [], 0
        for start in np.flatnonzero(match_lengths).tolist():
            if start >= match_end:
                match_starts.append(start)
                match_end = start + match_lengths[start]
        if not match_starts:
            return data, offsets
        output_lengths = np.ones(len(data), np.int32)
        output_lengths[
            spans_to_indices(positions[match_starts], match_lengths[match_starts])
        ] = 0
        replacement_offsets = replacement_offsets[match_starts]
        output_lengths[match_starts] = (
            self._text_ends[np.searchsorted(self._text_ends, replacement_offsets)]
            - replacement_offsets
        )
        positions[match_starts] = len(data) + replacement_offsets
        rewritten = np.concatenate([data, self._texts])[
            spans_to_indices(positions, output_lengths)
        ]
        return rewritten, np.repeat(offsets, output_lengths)


class Normaliser:
    """Applies a model's character map and whitespace rules."""

    def __init__(self, model: ModelProto) -> None:
        spec = model.normalizer_spec
        if not spec.escape_whitespaces or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that mark the starts of words are supported")
        if spec.precompiled_charsmap and any(
            p.type == p.USER_DEFINED for p in model.pieces
        ):
            raise ValueError(
                "user-defined pieces are not supported beside a character map"
            )
        self._map = CharacterMap(spec.precompiled_charsmap)
        self._squeezes_spaces = spec.remove_extra_whitespaces
        self._adds_space = spec.add_dummy_prefix

    def normalise(self, source: np.ndarray) -> AlignedBytes:
        """Return the normalised bytes and their source offsets, including a final end offset."""
        data, offsets = self._map.apply(source)
        offsets = np.append(offsets, np.int32(len(source)))
        start_offset = 0
        if self._squeezes_spaces:
            start_offset = self._leading_spaces(source, data, offsets)
            data, offsets = _filter_aligned(
                data, offsets, ~_is_extra_space(data, offsets)
            )
        data, offsets = _replace_word_marks(data, offsets)
        if self._adds_space and start_offset < len(source):
            data = np.concatenate([np.uint8([SPACE]), data])
            offsets = np.concatenate([np.int32([start_offset]), offsets])
        size = len(data.tobytes().rstrip(b" ")) if self._squeezes_spaces else len(data)
        return data[:size], offsets[: size + 1]

    def _leading_spaces(
        self, source: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> int:
        """Return the byte length of the leading source characters that each map to one space."""
        prefix = source[
            : offsets[len(data) - len(data.tobytes().lstrip(b" "))]
        ].tobytes()
        size = 0
        for character in map(str.encode, prefix.decode()):
            if self._map.apply(np.frombuffer(character, np.uint8))[0].tobytes() != b" ":
                break
            size += len(character)
        return size


def _filter_aligned(
    data: np.ndarray, offsets: np.ndarray, keep_mask: np.ndarray
) -> AlignedBytes:
    return data[keep_mask], offsets[np.append(keep_mask, True)]


def _is_extra_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag leading and repeated spaces, except those after a non-space in the same replacement."""
    is_space = data == SPACE
    last_non_space_offset = np.maximum.accumulate(np.where(is_space, -1, offsets[:-1]))
    return (
        is_space
        & np.append(True, is_space)[:-1]
        & (last_non_space_offset != offsets[:-1])
    )


def _replace_word_marks(data: np.ndarray, offsets: np.ndarray) -> AlignedBytes:
    """Replace literal whitespace markers with spaces, since the model treats them the same."""
    text = data.tobytes()
    if WORD_MARK not in text:
        return data, offsets
    # 0xFF never occurs in UTF-8, so it is a safe sentinel for the bytes to drop.
    flagged = np.frombuffer(text.replace(WORD_MARK, b" \xff\xff"), np.uint8)
    return _filter_aligned(flagged, offsets, flagged != 0xFF)
