"""Batch tokenization within Spark tasks, using the ``tokenizers`` library.

Token ids match ``encode(text, add_special_tokens=False)``. The library spends most of its time on
pre-tokenization and alignment, so texts are split in advance at boundaries it would use anyway, and
each distinct word is encoded once. Tokenizers with other splitting rules fall back to whole texts.
"""

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgemart.llm.tasks import Batches, rebatch_by_text_size, flatten_bytes
from lodgemart.llm.word_cache import WordCache

BATCH_BYTES = 2 << 20

# Character classes assigned to each byte. Classes >= _OTHER are never whitespace.
_UNSURE, _SPACE, _NEWLINE, _OTHER, _SIGN, _LETTER = range(6)
# Latin, Greek and Cyrillic lie below this code point.
_ALPHABETS_END = 0x500
# Word splitting is validated against the library on every sequence of three of these strings.
_PROBES = [
    "the",
    "Ré",
    "s",
    "ß",
    "Σ",
    "İ",
    "語",
    "\u0301",
    "12",
    ".",
    "'",
    " ",
    "\n",
    "\t",
    "\xa0",
]


class TextEncoder:
    """Tokenizer wrapper that caches token ids per word."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [re.escape(token.content.encode()) for token in added_tokens]
        letters = [
            c for c in map(chr, range(_ALPHABETS_END)) if self._normalised(c).isalpha()
        ]
        self._is_plain_word = re.compile(f" ?[{''.join(letters)}]+").fullmatch
        self._classes = self._character_classes(letters)
        self._spellings: dict[int, str] = {}
        self._cache = WordCache(self._encode_words)
        self.cuts_words = self._tokenizer.pre_tokenizer is not None and not any(
            token.normalized
            or token.rstrip
            or token.single_word
            or token.content.isalpha()
            for token in added_tokens
        )
        if self.cuts_words:
            self._spellings = {
                ord(letter): self._spelling(letter) for letter in letters
            }
            self._spellings[ord(" ")] = self._spelling(" a").removesuffix("a")
            self.cuts_words = self._agrees_with_library()
            self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        is_boundary = self._cuts(data) if self.cuts_words else np.zeros(len(data), bool)
        return self._cache.encode(data, offsets, is_boundary)

    def _normalised(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _spelling(self, text: str) -> str:
        """Return ``text`` normalized and pre-tokenized, as the tokenizer's model receives it."""
        words = self._tokenizer.pre_tokenizer.pre_tokenize_str(self._normalised(text))
        return "".join(word for word, _ in words)

    @staticmethod
    def _character_classes(letters: list[str]) -> np.ndarray:
        """Build the character class lookup table for code points of up to three UTF-8 bytes."""
        classes = np.array(
            [_OTHER if chr(c).isprintable() else _UNSURE for c in range(1 << 16)]
        )
        classes[ord("!") : ord("~") + 1] = _SIGN
        classes[list(map(ord, letters))] = _LETTER
        classes[[ord(" "), ord("\n")]] = _SPACE, _NEWLINE
        return classes.astype(np.uint8)

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        lookup_table = self._classes[:0x80].tobytes().ljust(0x100, bytes([_OTHER]))
        classes = np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)
        for num_bytes, prefix in ((2, 0b110), (3, 0b1110)):
            lead_offsets = np.flatnonzero(data >> (7 - num_bytes) == prefix)
            code_points = data[lead_offsets].astype(np.int32) & (0x7F >> num_bytes)
            for i in range(1, num_bytes):
                code_points = code_points << 6 | data[lead_offsets + i] & 0x3F
            for i in range(num_bytes):
                classes[lead_offsets + i] = self._classes[code_points]
        return classes

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark splits before whitespace, between letter and punctuation, and after a lone newline."""
        classes = self._byte_classes(data)
        is_non_space = classes >= _OTHER
        is_letter = classes == _LETTER
        is_newline = classes == _NEWLINE
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = is_non_space[:-1] & ((classes[1:] == _SPACE) | is_newline[1:])
        is_boundary[1:] |= is_letter[:-1] & (classes[1:] == _SIGN)
        is_boundary[2:] |= is_non_space[:-2] & is_newline[1:-1] & is_letter[2:]
        for token_pattern in self._added:
            for match in re.finditer(token_pattern, data.data):
                is_boundary[match.start() + 1 : match.end()] = False
        return is_boundary

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if self.cuts_words and self._is_plain_word(word):
                return [token.id for token in tokenize(word.translate(self._spellings))]
            return self._library_ids(word)

        return [array("I", encode_word(word.decode())).tobytes() for word in words]

    def _agrees_with_library(self) -> bool:
        probe = "".join(map("".join, product(_PROBES, repeat=3)))
        return self.encode(pa.array([probe]))[0].tolist() == self._library_ids(probe)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> TextEncoder:
    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(definition)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def narrowest_id_type(path: str, end_id: int) -> np.dtype:
    """Return the smallest unsigned dtype that fits every vocabulary id and ``end_id``."""
    max_id = max([end_id, *Tokenizer.from_file(path).get_vocab().values()])
    return np.min_scalar_type(max_id).newbyteorder("<")


def select_document_texts(df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return df.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def encode_documents(
    batches: Batches, tokenizer: Broadcast, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize the output of :func:`select_document_texts` in batches of a few MB.

    Yields doc ids, token ids and per-document offsets. ``end_id`` is appended to every document.
    """
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        ids, offsets = _get_worker_encoder(tokenizer.value).encode(batch["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        yield batch["doc_id"], terminated_ids, offsets + np.arange(len(offsets))
