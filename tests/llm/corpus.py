"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checklake.session import create_report_df

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sé", "vo", "dra", "pi", "nü", "el", "or")

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "fingerprint component_id root node bucket part salt row score predicted label kept measures "
    "piece start length ids offset sequence_id key digest payload words rule slice position"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "  two  words\n\n",
    "It's 12.50, isn't it?\r\n\tThey'll say \"no\"... <|endoftext|> x<|startoftext|>y",
    "ÉTÉ İstanbul ΟΔΟΣ. \u212a e\u0301 \u0301x a\xa0 b\u2003 c\x85 d ×. "
    "東京は大きい 🙂 ▁a▁ \x00\x1f",
    "again and again and again and again\nsame line\nsame line\n \n \nsame line",
    "x" * 5000,
    generate_text(1, 30_000),
)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return all edge-case texts plus a duplicate row, duplicate id, duplicate text and null id."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=-2))
    normal_text = generate_text(2, 80)
    return [
        *rows,
        (2**62, normal_text),
        (2**62, normal_text),
        (1, generate_text(3, 60)),
        (40, normal_text),
        (None, "no id"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and extra columns the operators should ignore."""
    df = create_report_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )
