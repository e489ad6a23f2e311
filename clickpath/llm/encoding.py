"""Encode texts as token ids, matching the output of the ``tokenizers`` library.

Tokenization is the most expensive step in preparing training data, and most words are repeats.
Texts are therefore split at boundaries no token can span, and only uncached words are tokenized.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickpath.llm import arrays

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
ENCODE_BYTES = 1 << 22

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 40
_WORDS_PER_CALL = 4096
# Lookup table for the leading UTF-8 bytes of all whitespace characters.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PROBE_TEXT = "It's a test.\nOf the  cuts:\n\n 1 2\t'll é \n(x), in the end. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder:
    """A tokenizer with a bounded cache of token ids per word.

    Falls back to encoding whole texts if the tokenizer treats a word differently at the start of
    a text, or if its added tokens contain or strip whitespace.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        delimiters = set(string.punctuation).difference(
            "'", *(token.content for token in self._added)
        )
        self._ends_word = np.isin(np.arange(256), list(map(ord, delimiters)))
        self.by_word = self._words_stand_alone()

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``eos_id`` after each text, and the text offsets."""
        data, text_offsets = arrays.flatten_bytes(texts)
        splits = (
            self._word_bounds(data, text_offsets)
            if self.by_word
            else np.unique(text_offsets)
        )
        words = arrays.unflatten_bytes(data, splits).dictionary_encode()
        ids_per_word = pa.array(
            self._recall(_as_list(words.dictionary)), pa.large_binary()
        )
        ids, word_offsets = arrays.flatten_bytes(ids_per_word.take(words.indices))
        offsets = (
            word_offsets[np.searchsorted(splits, text_offsets)] // ID_TYPE.itemsize
        )
        return np.insert(ids.view(ID_TYPE), offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )

    def _recall(self, words: list[bytes]) -> list[bytes]:
        ids_per_word = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(ids_per_word) if ids is None]
        for i, ids in zip(
            cache_misses, self._tokenize([words[i] for i in cache_misses])
        ):
            ids_per_word[i] = ids
        if len(self._known) + len(cache_misses) > _MAX_CACHED_WORDS:
            self._known, cache_misses = {}, range(min(len(words), _MAX_CACHED_WORDS))
        for i in cache_misses:
            if len(words[i]) <= _MAX_CACHED_WORD_BYTES:
                self._known[words[i]] = ids_per_word[i]
        return ids_per_word

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        results = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            texts = [word.decode() for word in words[start : start + _WORDS_PER_CALL]]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
            )
            results += _as_list(
                arrays.unflatten_bytes(ids.values.to_numpy(), ids.offsets.to_numpy())
            )
        return results

    def _word_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the texts into words.

        Splits fall at text boundaries, before a space that precedes a word, on both sides of a
        newline that precedes a word, and before punctuation that follows a letter.
        """
        whitespace = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        leading_spaces = whitespace[~_MAY_BE_WHITESPACE[data[whitespace + 1]]]
        before_punctuation = np.flatnonzero(self._ends_word[data[1:]])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[leading_spaces] = True
        is_boundary[leading_spaces[data[leading_spaces] == ord("\n")] + 1] = True
        is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
        return np.flatnonzero(is_boundary)

    def _words_stand_alone(self) -> bool:
        for token in self._added:
            if token.lstrip or token.rstrip or any(map(str.isspace, token.content)):
                return False
        data, text_offsets = arrays.flatten_bytes(pa.array([_PROBE_TEXT]))
        words = _as_list(
            arrays.unflatten_bytes(data, self._word_bounds(data, text_offsets))
        )
        return [b"".join(self._tokenize(words))] == self._tokenize(
            [_PROBE_TEXT.encode()]
        )


@lru_cache(maxsize=1)
def task_encoder(path: str) -> Encoder:
    """Return this Python worker's cached encoder.

    Tokenizer parallelism is disabled by default because each task is allocated one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def _as_list(values: pa.Array) -> list[bytes]:
    """Convert an Arrow array to a list via NumPy, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()
