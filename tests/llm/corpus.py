"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Syllables for synthetic languages. The de/nl and es/pt pairs are closely related.
SYLLABLES = {
    "de": "sch ein ung ber lich en er ge keit ö",
    "nl": "sch ein ing ber lijk en er ge heid ij",
    "es": "ción ado os as que la de ñ mente ci",
    "pt": "ção ado os as que lha de nh mente ci",
}
# Output and intermediate column names that could collide with a caller's columns.
CONFLICTING_COLUMN_NAMES = """
    key row score size count word text_hash fingerprint component digest rank lot fold label
    epoch position queue weight target secrets matches parts kept_0 copies host rule verdict
    _key _result _key_hash _slice _redacted _accepted _identity _turn odd.name
""".split()


def split_into_words(text: str | None) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def generate_text(seed: int, num_words: int = 60, lang: str = "de") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, "Ünï 𝔘\x00\u00a0x ÄB\u2028c"),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (6, generate_text(7)),
    (None, generate_text(8)),
    (None, None),
    (-(2**63), generate_text(9)),
    (2**63 - 1, "x" * 100_000),
    (7, generate_text(10, 20_000)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame, filling omitted trailing columns with nulls."""
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})
