"""Synthetic documents and shared helpers for the corpus operator tests."""

import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from foldwise.llm.tables import SCHEMAS
from foldwise.session import create_local_dataframe
from foldwise.sources.saved import Saveable

SYLLABLES = {
    "aa": "ka ti mo ru ne so ha".split(),
    "bb": "str ung ach ber ein sch ö".split(),
    "cc": "да ни ко ру ве ст жи".split(),
}
# Intentionally messy: blanks, control characters, symbols, non-Latin text and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "!!! ???",
    "Two\x0bWords",
    "İSTANBUL ÉCOLE\u00a0a\u2003b \x00 \x1c c",
    "日本語のテキストには空白がありません 🚢🚢",
    "  a  b\n\n c \r\n d's we'll ",
    "\\ </s> <|endoftext|> ${x} `",
    "z" * 3000,
]
CONFLICTING_COLUMN_NAMES = (
    """score label hash fingerprint document findings scores vectors text_hash root
    first words template tokens found rejected _salt _key_0 count""".split()
)


def prose(seed: object, n_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{language}{seed}")
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def documents(
    spark: SparkSession, texts: list[str | None], ids: list | None = None
) -> DataFrame:
    """Create a DataFrame with the ``documents`` schema. IDs default to each text's index."""
    id_text_pairs = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    rows = [
        (doc_id, text, "aa", "web", len(text) if text else None)
        for doc_id, text in id_text_pairs
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'kept' AS {name}" for name in CONFLICTING_COLUMN_NAMES), "1 AS `a.b`"
    )


def save_and_reload(model: Saveable, output_dir: Path) -> Saveable:
    model.save(f"{output_dir}/model")
    return type(model).load(f"{output_dir}/model")
