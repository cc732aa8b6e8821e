"""Vectorized tokenization of text batches into hashed words and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables marking which UTF-8 byte values are part of a word.
NOT_BLANK = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTER_OR_DIGIT = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated, space-terminated texts and their offsets. Nulls count as empty."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1).astype(np.int64)
    return data[: offsets[-1]].to_pybytes(), offsets


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``data[start[i]:end[i]]``; ``bounds`` holds each text's offset into the words.
    """

    data: bytes
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_BLANK) -> "Words":
        """Tokenize each text into maximal runs of the bytes marked in ``word_bytes``."""
        data, offsets = concat_text_bytes(texts)
        in_word = np.frombuffer(b"\0" + data.translate(word_bytes), bool)
        start, end = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
        return cls(data + bytes(8), start, end, np.searchsorted(start, offsets))

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Lowercase and tokenize each text, treating ASCII punctuation as a delimiter."""
        return cls.of(pc.utf8_lower(texts), LETTER_OR_DIGIT)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each whole word, grouped by text."""
        sizes = self.end - self.start
        hashes = mix64(
            self._read(self.start, sizes) + sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        long_idx = np.flatnonzero(sizes > 8)
        n_chunks = (sizes[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_chunks)
        offsets = 8 * concat_ranges(1, n_chunks)
        chunks = self._read(self.start[word_idx] + offsets, sizes[word_idx] - offsets)
        chunks = mix64(chunks ^ mix64(offsets.view(np.uint64)))
        hashes[long_idx] = mix64(
            hashes[long_idx] + Ragged(chunks, sizes_to_offsets(n_chunks)).sums()
        )
        return Ragged(hashes, self.bounds)

    def stems(self, n_bytes: int) -> Ragged:
        """Hash the first ``n_bytes`` (at most 8) of each word, skipping shorter words."""
        stems = mix64(self._read(self.start, n_bytes))
        return Ragged(stems, self.bounds).where(self.end - self.start >= n_bytes)

    def _read(self, positions: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & LEADING_BYTE_MASKS[np.minimum(sizes, 8)]


def hash_ngrams(words: Ragged, n: int) -> Ragged:
    """Hash the word n-grams of each row, in order of position."""
    count = max(len(words.values) - n + 1, 0)
    rolling_hash = np.zeros(count, np.uint64)
    for shift in range(n):
        rolling_hash += words.values[shift : shift + count]
        rolling_hash *= GOLDEN_GAMMA
    sizes = np.maximum(words.sizes - n + 1, 0)
    return Ragged(
        mix64(rolling_hash[concat_ranges(words.bounds[:-1], sizes)]),
        sizes_to_offsets(sizes),
    )
