"""Synthetic texts and documents for tests."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key doc data start bucket spans host fingerprint label rank".split()
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wö xa yo zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\v\f\r",
    "one",
    "Two words",
    "It's they'll  we've\n\n'd 's ' x'",
    "a<|endoftext|>b <|endoftext|> <|end<|startoftext|>",
    "ÀÉ İß ΣΑΣ é ́ 12³ ½.",
    "中文没有空格。日本語も。😀\U0001f9d1‍\U0001f680",
    "no break  wide 　x\x85y\x1c \x00z  \n q",
    "=" * 700,
    "ab" * 400,
]

_TRICKY_PARTS = [
    *"' s re ll the é 1 - . , < |> <|end <|endoftext|> 😀".split(),
    *" \n\t\xa0\x1c\u0301",
]
# Hypothesis strategy for texts that exercise token boundaries.
TRICKY_TEXTS = st.lists(
    st.sampled_from(_TRICKY_PARTS) | st.just(" ") | st.text(max_size=2), max_size=25
).map("".join)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic text of synthetic words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return (
            rng.choice(["the", "of", "and"]) if rng.random() < 0.2 else synthetic_word
        )

    return " ".join(generate_word() for _ in range(num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering edge-case texts, a very long text, duplicate rows and IDs, and null IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 30_000),
                generate_text(2, 80),
                generate_text(3, 300),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (4, generate_text(4, 60)),
        (None, generate_text(5, 60)),
        (None, None),
        (-7, "last"),
    ]


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string")
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
