"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

A state buffers the input that is not yet tokenized, and each transition emits the number of tokens
that its character finalizes. Three stages are fused: special token matching, pre-tokenization with
the tokenizer's regex, and BPE merging within each pre-token. Each needs only bounded lookahead (for
BPE see Berglund and van der Merwe, "Formalizing BPE Tokenization"), so the state space is finite.
It is too large to enumerate, so, as in a lazy DFA regex engine, transitions are compiled on first
use and the cache is cleared when it fills up.
"""

from __future__ import annotations

import json
import os
from functools import cache
from typing import NamedTuple

from tokenizers import Tokenizer, pre_tokenizers

# The alternatives that the byte-level pre-tokenizer regex tries first.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# The regex's character classes, each identified by a representative character.
LETTER, DIGIT, OTHER, BLANK = "a", "1", "!", " "

MAX_TRANSITIONS = 1_000_000
_CHARS_PER_CHECK = 1 << 14


class State(NamedTuple):
    """Pending input for each stage, ordered from the newest characters to the oldest."""

    # Characters that may be the prefix of a special token.
    special: str = ""
    # Characters that need lookahead to pre-tokenize: whitespace or a partial contraction.
    unsplit: str = ""
    # The character class that would extend the current pre-token.
    run: str = ""
    # Trailing bytes of the current pre-token whose tokens may still change, in byte-level encoding.
    unmerged: str = ""


class TransitionCompiler:
    """Computes individual state transitions from a tokenizer file."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        _require_byte_level(json.loads(tokenizer.to_str()), path)
        self.specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._model = tokenizer.model
        self._special_starts = _prefixes(self.specials)
        self._contraction_starts = _prefixes(CONTRACTIONS)
        self._token_starts = _prefixes(tokenizer.get_vocab(with_added_tokens=False))
        self._splitter = tokenizer.pre_tokenizer
        byte_encoder = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._spell = cache(lambda chars: byte_encoder.pre_tokenize_str(chars)[0][0])
        self.class_of = cache(self._find_class)

    def step(self, state: State, char: str) -> tuple[State, int]:
        """Consume one character and return the next state and the number of tokens emitted."""
        buffer = state.special + char
        start = next(
            i for i in range(len(buffer) + 1) if buffer[i:] in self._special_starts
        )
        is_special = buffer[start:] in self.specials
        plain_text = state.unsplit + buffer[:start]
        *rest, count = self._split(plain_text, state.run, state.unmerged, is_special)
        return (
            (State(), count + 1)
            if is_special
            else (State(buffer[start:], *rest), count)
        )

    def finish(self, state: State) -> int:
        """Return the number of tokens emitted if the input ends in this state."""
        return self._split(
            state.unsplit + state.special, state.run, state.unmerged, True
        )[-1]

    def _split(
        self, text: str, run: str, piece: str, at_end: bool
    ) -> tuple[str, str, str, int]:
        count = 0
        while text:
            char_class = self.class_of(text[0])
            consumed = text[0]
            next_class = self.class_of(text[1]) if text[1:] else BLANK
            # Split off the last whitespace before non-whitespace; a space prefixes the next piece.
            is_last_whitespace = char_class == BLANK != next_class
            if char_class != run or is_last_whitespace:
                count = count + len(self._merge(piece))
                run = ""
                piece = ""
            contraction = not run and next(filter(text.startswith, CONTRACTIONS), "")
            if contraction:
                consumed = contraction
            elif is_last_whitespace:
                run = next_class if consumed == " " else ""
            elif not at_end and char_class == BLANK and len(text) == 1:
                break
            elif not at_end and not run and text in self._contraction_starts:
                break
            else:
                run = char_class
            text = text[len(consumed) :]
            piece = piece + self._spell(consumed)
        finalized = (
            self._merge(piece) if at_end or not run else self._certain_tokens(piece)
        )
        return text, run, piece[sum(map(len, finalized)) :], count + len(finalized)

    def _certain_tokens(self, piece: str) -> list[str]:
        """Return the leading tokens of a pre-token that further input cannot change.

        A token must start at one of the offsets whose suffix is a prefix of a vocabulary entry, and
        the bytes before a token boundary merge independently of what follows. The common prefix of
        these candidate tokenizations is therefore final.
        """
        if piece in self._token_starts:
            return []
        starts = [
            i for i in range(1, len(piece) + 1) if piece[i:] in self._token_starts
        ]
        return os.path.commonprefix([self._merge(piece[:i]) for i in starts])

    def _merge(self, piece: str) -> list[str]:
        return [token.value for token in self._model.tokenize(piece)]

    def _find_class(self, char: str) -> str:
        """Classify with the tokenizer's regex, whose Unicode tables may differ from Python's."""
        for char_class in (LETTER, DIGIT, OTHER):
            if len(self._splitter.pre_tokenize_str(char_class + char)) == 1:
                return char_class
        return BLANK


class Transducer:
    """A lazily compiled transition table from (state, character) to (next state, token count)."""

    def __init__(self, path: str, max_transitions: int = MAX_TRANSITIONS):
        self._compiler = TransitionCompiler(path)
        self._max_transitions = max_transitions
        self._transitions = 0
        self._rows: dict[State, dict] = {}
        self.finish = self._compiler.finish

    def run(self, state: State, text: str) -> tuple[State, int]:
        """Consume ``text`` and return the resulting state and the number of tokens emitted."""
        total = 0
        for start in range(0, len(text), _CHARS_PER_CHECK):
            if self._transitions > self._max_transitions:
                self._forget()
            row = self._row(state)
            for char in text[start : start + _CHARS_PER_CHECK]:
                try:
                    row, count = row[char]
                except KeyError:
                    row, count = self._compile(row, char)
                total += count
            state = row[""]
        return state, total

    def first_reset(self, text: str) -> int | None:
        """Return the first offset that is a pre-token boundary regardless of preceding input.

        From any state, continuing past this offset is equivalent to calling ``finish`` and
        restarting from the initial state.
        """
        class_of = self._compiler.class_of
        specials = self._compiler.specials
        for offset in range(1, len(text)):
            prev_char, next_char = pair = text[offset - 1 : offset + 1]
            ends_run = (
                class_of(prev_char) not in (BLANK, class_of(next_char))
                and prev_char != "'"
            )
            if ends_run and not any(pair in special for special in specials):
                return offset
        return None

    def _row(self, state: State) -> dict:
        """Return a state's transitions by character. The empty-string key stores the state."""
        return self._rows.get(state) or self._rows.setdefault(state, {"": state})

    def _compile(self, row: dict, char: str) -> tuple[dict, int]:
        state, count = self._compiler.step(row[""], char)
        self._transitions += 1
        return row.setdefault(char, (self._row(state), count))

    def _forget(self) -> None:
        for row in self._rows.values():
            row.clear()
        self._rows, self._transitions = {}, 0


def _prefixes(words) -> set[str]:
    return {"", *(word[:end] for word in words for end in range(1, len(word) + 1))}


def _require_byte_level(config: dict, path: str) -> None:
    splitter = config["pre_tokenizer"] or {}
    model = config["model"]
    added = config["added_tokens"]
    unsupported = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    specials = [token["content"] for token in added]
    if (
        (splitter.get("type"), model["type"]) != ("ByteLevel", "BPE")
        or not splitter["use_regex"]
        or config["normalizer"]
        or splitter["add_prefix_space"]
        or any(model.get(option) for option in unsupported)
        or any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
        or any(
            token != other and token in other
            for token in specials
            for other in specials
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
