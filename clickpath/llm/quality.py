"""Quality rules: a table of thresholds, compiled into one expression of built-in functions.

Nothing is shuffled and no Python runs on the executors. Every measure takes time in proportion to
the text, apart from sorting in texts that repeat themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clickpath.llm.columns import (
    BLANKS,
    WORD_PATTERN,
    indices,
    let,
    shingle_at,
    text_or_empty,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•]"
REPEAT_WINDOW_WORDS = 5

# Steps over one word and captures the window that begins there, in words joined by spaces.
_WINDOW_PATTERN = f"(?<![^ ])(?=({' '.join(['[^ ]++'] * REPEAT_WINDOW_WORDS)}))[^ ]++ "
# Enough for any place in an array.
_START_BITS = 31

# The commonest function words of each language.
STOP_WORDS = {
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as at be by for from have in is it of on that the this to was with".split(),
    "es": "al con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
}


@dataclass(frozen=True)
class Rule:
    """A measure must lie within ``low`` and ``high``, in texts of ``min_words`` or more."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")
    min_words: int = 0

    def is_broken(self, measures: Column) -> Column:
        """True if the rule is broken; false or null if it holds or the measure is unknown."""
        within = measures[self.measure].between(self.low, self.high)
        return (measures["n_words"] >= self.min_words) & ~within


RULES = (
    Rule("n_words", low=10),
    Rule("mean_word_length", low=2, high=12),
    Rule("symbol_ratio", high=0.1),
    Rule("alphabetic_ratio", low=0.6, min_words=50),
    Rule("stop_word_ratio", low=0.02, min_words=50),
    Rule("dup_line_ratio", high=0.4),
    Rule("bullet_line_ratio", high=0.9, min_words=50),
    Rule("ellipsis_line_ratio", high=0.3, min_words=50),
    Rule("repeat_word_ratio", high=0.2),
    Rule("echo_word_ratio", high=0.4),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Add the struct ``quality`` with each text's ``measures``, ``failed_rules`` and ``kept``.

    A null or empty text has counts of 0 and null ratios; a null measure breaks no rule, and a
    measure equal to its threshold passes. The stop-word ratio is also null where a column
    ``lang`` names a language that has no list. Every row is judged on its own, so repeated rows
    get the same verdict, and an empty table stays empty. A column ``quality`` is replaced.
    """
    return docs.withColumn("quality", _build_quality_struct(docs, rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """The rows that ``assess`` keeps, unchanged."""
    return docs.filter(_build_quality_struct(docs, rules, stop_words)["kept"])


def _build_quality_struct(
    docs: DataFrame, rules: Sequence[Rule], stop_words: Mapping[str, Sequence[str]]
) -> Column:
    def judge(measures: Column) -> Column:
        names = [when(rule.is_broken(measures), rule.measure) for rule in rules]
        failed = array_compact(array(*names).cast("array<string>"))
        return _struct(measures=measures, failed_rules=failed, kept=size(failed) == 0)

    language = col("lang") if "lang" in docs.columns else lit(None)
    has_list = coalesce(language.cast("string").isin(*stop_words), lit(True))
    listed = sorted({word for words in stop_words.values() for word in words})
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = _struct(text=text, words=split_words(text), lines=lines)
    counts = let(parts, lambda bound: _counts(bound, listed, has_list))
    return let(let(counts, _compute_measures), judge)


def _counts(parts: Column, stop_words: Sequence[str], has_list: Column) -> Column:
    words, lines = parts["words"], parts["lines"]
    stops = F.filter(words, lambda word: lower(word).isin(*stop_words))
    echoes = F.filter(words, lambda word, place: word == get(words, place - 1))
    return _struct(
        words=size(words),
        word_chars=length(array_join(words, "")),
        symbols=regexp_count(parts["text"], lit(SYMBOL_PATTERN)),
        alphabetic=_count_matching(words, r"\p{L}"),
        stop_words=when(has_list, size(stops)),
        lines=size(lines),
        dup_lines=size(lines) - size(array_distinct(lines)),
        bullet_lines=_count_matching(lines, BULLET_LINE_PATTERN),
        ellipsis_lines=size(F.filter(lines, _ends_with_ellipsis)),
        repeat_words=_count_repeated_words(words),
        echo_words=size(echoes),
    )


def _compute_measures(counts: Column) -> Column:
    def ratio(part: str, whole: str) -> Column:
        return try_divide(counts[part], counts[whole])

    return _struct(
        n_words=counts["words"].cast("long"),
        word_chars=counts["word_chars"].cast("long"),
        n_symbols=counts["symbols"].cast("long"),
        n_dup_lines=counts["dup_lines"].cast("long"),
        n_repeat_words=counts["repeat_words"].cast("long"),
        mean_word_length=ratio("word_chars", "words"),
        symbol_ratio=ratio("symbols", "words"),
        alphabetic_ratio=ratio("alphabetic", "words"),
        stop_word_ratio=ratio("stop_words", "words"),
        dup_line_ratio=ratio("dup_lines", "lines"),
        bullet_line_ratio=ratio("bullet_lines", "lines"),
        ellipsis_line_ratio=ratio("ellipsis_lines", "lines"),
        repeat_word_ratio=ratio("repeat_words", "words"),
        echo_word_ratio=ratio("echo_words", "words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """The number of words that lie in a window which the text has more than once."""

    def covered(windows: Column) -> Column:
        places = transform(
            _find_repeated_window_starts(windows),
            lambda start: sequence(start, start + REPEAT_WINDOW_WORDS - 1),
        )
        has_repeats = size(array_distinct(windows)) < size(windows)
        return when(has_repeats, size(array_distinct(flatten(places)))).otherwise(0)

    return let(
        regexp_extract_all(array_join(words, " "), lit(_WINDOW_PATTERN), 1), covered
    )


def _find_repeated_window_starts(windows: Column) -> Column:
    """The places of the windows that equal another.

    Windows are first sorted as numbers, each its hash above its place. Only those that share a
    hash are compared as text, so a collision costs time and never changes the result.
    """

    def hashed(window: Column, start: Column) -> Column:
        return shiftleft(xxhash64(window), _START_BITS).bitwiseOR(start)

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return _struct(window=windows[start], start=start)

    numbers = transform(windows, hashed)
    suspects = _filter_to_duplicate_keys(
        numbers, lambda number: shiftright(number, _START_BITS)
    )
    return _filter_to_duplicate_keys(
        transform(suspects, spelled), lambda entry: entry["window"]
    )["start"]


def _filter_to_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose key another has too. Entries must sort by their keys first."""

    def beside_an_equal(ordered: Column) -> Column:
        def is_shared(entry: Column, place: Column) -> Column:
            before, after = (key(get(ordered, place + step)) for step in (-1, 1))
            return (key(entry) == before) | (key(entry) == after)

        return F.filter(ordered, is_shared)

    return let(sort_array(entries), beside_an_equal)


def _ends_with_ellipsis(line: Column) -> Column:
    bare = rtrim(line, lit(BLANKS))
    return bare.endswith("...") | bare.endswith("…")


def _count_matching(strings: Column, pattern: str) -> Column:
    return size(F.filter(strings, lambda string: string.rlike(pattern)))


def _struct(**fields: Column) -> Column:
    return struct(*(field.alias(name) for name, field in fields.items()))
