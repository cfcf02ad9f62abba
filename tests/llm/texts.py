"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sé", "or", "an", "vi", "ßo", "dra", "ul"]
COMMON_WORDS = ["the", "of", "a", "and", "to", "in"]
# Column names the operators use internally, added to inputs with junk values to expose collisions.
CONFLICTING_COLUMN_NAMES = """arrival bits component_id count digest held_out item_id keep_id kept label lane length
    n_tokens node offset order place prefix row score seed set_id slice spans start text_hash word x
    a.b""".split()
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        return rng.choice([word] * 8 + [word.title(), f"{word}."])

    return " ".join(generate_word() for _ in range(num_words))


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at the given positions with generated placeholders."""
    position_set = set(positions)
    return " ".join(
        f"new{tag}x{i}" if i in position_set else word
        for i, word in enumerate(text.split())
    )


def words_of(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", (text or "").translate(LOWER_ASCII))


LONG_TEXT = generate_text(99, 190_000)
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n"),
    (-4, "one"),
    (-5, "ÄÖ \u00a0 字字 😀\x00 ▁ \u2003\u0085 end "),
    (-6, "y" * 20_000),
    (-7, LONG_TEXT),
    (-8, "the very same row twice"),
    (-8, "the very same row twice"),
    (-9, "one id"),
    (-9, "with two texts"),
    (None, "a row without an id"),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to expose name collisions."""
    docs_df = create_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs_df.select(
        "*", *(lit("in the way").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
