"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that the operators use internally.
CLASHING_NAMES = """
    doc doc_key words word position count score features label prediction probability raw_score ids n_items leads
    bytes rest before cuts spans owner host path rule verdict listed canonical side fork part shard block floor
""".split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CLASHING_NAMES, "odd.name"]
            if name not in df.columns
        }
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def make_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    return with_clashing_columns(make_df(spark, "doc_id long, label int", rows))


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_sentence(rng: random.Random, words: int) -> str:
    return " ".join(random_words(rng, words)).capitalize() + "."


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
