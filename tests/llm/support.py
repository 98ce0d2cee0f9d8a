"""Synthetic text and edge-case rows for testing the corpus operators."""

import random
from collections.abc import Iterable
from functools import cache
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tu vä wo xi ya zu".split()

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept spans count id row group root slot shard start length offset piece ids toxic item_id class_id "
    "host slice _salt _place"
).split()


@cache
def _build_vocabulary() -> tuple[list[str], list[float]]:
    rng = random.Random(0)
    words = list(
        dict.fromkeys(
            "".join(rng.choices(_SYLLABLES, k=min(1 + n // 15, 2 + n % 3)))
            for n in range(6000)
        )
    )
    return words, list(accumulate(1 / (rank + 5) for rank in range(len(words))))


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng, (words, cum_weights) = random.Random(seed), _build_vocabulary()
    sampled_words = rng.choices(words, cum_weights=cum_weights, k=n_words)
    return " ".join(word + "." * (rng.random() < 0.1) for word in sampled_words)


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` random words in ``text`` with unique out-of-vocabulary tokens."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


# Expected texts from :func:`create_edge_case_documents_df` after deduplicating by ID and replacing null text with "".
EDGE_CASE_TEXTS = {
    -(2**63): "",
    1: "",
    2: " \t\n",
    3: generate_text(3, 90),
    4: generate_text(3, 90),
    5: "a " + generate_text(5, 40),
    6: "naïve 中文 😀 \x00 İstanbul\u00a0ẞ",
    2**63 - 1: generate_text(7, 120_000),
}


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Create documents with null, blank, identical and very long texts, duplicate rows and IDs, a null ID and conflicting columns."""
    rows = [
        (doc_id, None if doc_id == 1 else text)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    rows += [
        (3, EDGE_CASE_TEXTS[3]),
        (5, "b loses to the smaller text"),
        (None, generate_text(3, 90)),
    ]
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of :data:`CONFLICTING_COLUMN_NAMES`, plus an all-null column with a dot in its name."""
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
        | {"odd.name": lit(None).cast("int")}
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
