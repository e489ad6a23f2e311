"""Tokenize texts into hashed terms: case-insensitive runs of letters and digits."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickpath.llm import arrays

_OTHER_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_ASCII_IN_TERM = (string.ascii_lowercase + string.digits).encode()
_IN_TERM = bytes(byte >= 0x80 or byte in _ASCII_IN_TERM for byte in range(256))
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Terms:
    """The flattened terms of a batch of texts. ``bounds`` holds each text's term offsets."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _OTHER_SEPARATOR, " "
        )
        data, bounds = arrays.flatten_bytes(normalized)
        data = np.insert(data, bounds, ord(" "))
        bounds = bounds + np.arange(len(bounds))
        in_term = np.frombuffer(data.tobytes().translate(_IN_TERM), bool)
        term_bounds = np.flatnonzero(in_term[1:] != in_term[:-1]) + 1
        self._eight_bytes = arrays.sliding_view(data, "<u8")
        self._starts = term_bounds[::2]
        self.sizes = term_bounds[1::2] - term_bounds[::2]
        self.bounds = np.searchsorted(self._starts, bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each term, or of its first ``max_bytes`` bytes."""
        sizes = self.sizes if max_bytes is None else np.minimum(self.sizes, max_bytes)
        hashes = arrays.mix64(self._chunks(self._starts, sizes))
        # For longer terms, add a hash of each remaining 8-byte chunk and its offset in the term.
        long_terms = np.flatnonzero(sizes > 8)
        n_chunks = (sizes[long_terms] - 1) // 8
        term_ids = long_terms.repeat(n_chunks)
        offsets = 8 * arrays.concat_ranges(1, n_chunks)
        chunks = self._chunks(
            self._starts[term_ids] + offsets, sizes[term_ids] - offsets
        )
        np.add.at(
            hashes,
            term_ids,
            arrays.mix64(chunks ^ arrays.mix64(offsets.view(np.uint64))),
        )
        return hashes

    def _chunks(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._eight_bytes[starts] & _LOW_BYTES[np.minimum(sizes, 8)]


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash for each window of ``size`` consecutive terms."""
    n_shingles = max(0, len(hashes) - size + 1)
    shingles = np.zeros(n_shingles, np.uint64)
    for offset in range(size):
        shingles = arrays.mix64(shingles ^ hashes[offset : offset + n_shingles])
    return shingles
