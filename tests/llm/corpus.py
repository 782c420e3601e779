"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS",
    "no\u00a0break\u2003and\x1cno\x85split É 漢字 🙂 \x00 end\n",
    "x" * 70_000,
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random lowercase words; in practice, different seeds share no word sequences."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return [
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with optional ``lang`` and ``source``."""
    return create_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows])


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns."""
    default_cols = (
        "key",
        "_helper0",
        "_HELPER1",
        "shard",
        "count",
        "start",
        "_place",
        "odd.name",
    )
    return df.withColumns(dict.fromkeys([*default_cols, *extra_cols], lit("mine")))
