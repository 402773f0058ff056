"""Small test corpora. All texts are synthetic, including the malformed and edge-case ones."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n",
    "a",
    "same words twice",
    "same words twice",
    "  Two  spaces\tand\r\nline ends ",
    "İSTANBUL ΟΔΟΣ Straße naïve 専用 сеть 📶\U00031350",
    "nul\0byte no\xa0break ▁marked <s> <0x41> �",
    "1234 5678 !!!",
    " " * 70 + "=" * 131 + "-" * 47,
    "unbroken" * 4000,
    "a long text goes on and on " * 20_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc size score ids n_tokens kept group_id row_key copies rank id vector node offset lot _0 column_0 variant"


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS.split()),
        "map(1, 2) AS `a.b`",
    )


def random_words(rng: Random, count: int, vocab_size: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def edited(rng: Random, words: list[str], num_edits: int) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), random_words(rng, num_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def generate_synthetic_text(rng: Random, language_id: int, num_words: int) -> str:
    """Generate text in a synthetic language whose syllables are seeded by `language_id`."""
    lang_rng = Random(language_id)
    syllables = [
        lang_rng.choice("bdfgklmnprstvzß")
        + lang_rng.choice("aeiouéø")
        + lang_rng.choice(["", "n", "r"])
        for _ in range(25)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
