"""Word tokenization and n-gram hashing for a batch of texts, using flat arrays."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from orderloom.llm.tasks import values

# Byte class lookup tables. A word is a maximal run of bytes of one class; class 0 is a delimiter.
BY_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
BY_SPACE_AND_PUNCTUATION = bytes(
    2 if chr(byte) in string.punctuation else byte_class
    for byte, byte_class in enumerate(BY_SPACE)
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Word ``i`` of the batch is ``distinct[index[i]]``, and text ``t`` has ``counts[t]`` words.
    """

    distinct: list[bytes]
    index: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        distinct_hashes = map(xxhash.xxh3_64_intdigest, self.distinct)
        return np.fromiter(distinct_hashes, np.uint64, len(self.distinct))[self.index]


class NGrams(NamedTuple):
    """The hash, source sequence index and start position of each n-gram."""

    hashes: np.ndarray
    owners: np.ndarray
    positions: np.ndarray


def split(texts: Sequence[bytes], class_table: bytes = BY_SPACE) -> TokenizedTexts:
    joined = b" ".join([b"", *texts, b"."])
    byte_classes = np.frombuffer(joined.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    is_word = byte_classes[boundaries[:-1]] != 0
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
    words = pa.Array.from_buffers(pa.large_binary(), len(is_word), buffers).filter(
        is_word
    )
    words = words.dictionary_encode()
    text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    counts = np.diff(np.searchsorted(boundaries[:-1][is_word], text_ends))
    return TokenizedTexts(values(words.dictionary), words.indices.to_numpy(), counts)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    numbers = (numbers ^ (numbers >> 30)) * 0xBF58476D1CE4E5B9
    numbers ^= numbers >> 27
    numbers *= 0x94D049BB133111EB
    numbers ^= numbers >> 31
    return numbers


def hash_ngrams(hashes: np.ndarray, counts: np.ndarray, length: int) -> NGrams:
    """Hash every n-gram of ``length`` items within each sequence concatenated in ``hashes``."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes[:-step] * 0x9E3779B97F4A7C15 + hashes[step:])
        current_length += step
    ngram_counts = np.maximum(counts - length + 1, 0)
    seq_ids = np.repeat(np.arange(len(counts)), ngram_counts)
    positions = np.arange(len(seq_ids)) - np.repeat(
        start_offsets(ngram_counts), ngram_counts
    )
    return NGrams(
        hashes[np.repeat(start_offsets(counts), ngram_counts) + positions],
        seq_ids,
        positions,
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated sequences with the given lengths."""
    return np.cumsum(lengths) - lengths
