"""Builders for small test corpora. All text is synthetic, including edge cases and malformed text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbcast.llm.tables import CORPUS_SCHEMAS
from curbcast.sources.tables import create_small_dataframe, table_path

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "nu",
    "pré",
    "sto",
    "tha",
    "ver",
    "wyn",
    "zü",
    "bri",
    "do",
)
_VOCABULARY = np.array(
    ["".join(p) for size in (1, 2, 3) for p in product(_SYLLABLES, repeat=size)]
)
_FREQUENCIES = 1 / np.arange(5, len(_VOCABULARY) + 5)

# Names of the operators' intermediate and output columns, plus two names that require escaping.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "key",
    "group",
    "size",
    "end",
    "words",
    "vector",
    "kept",
    "score",
    "ids",
    "start",
    "matches",
    "spans",
    "redacted",
    "n_words",
    "symbols",
    "weight",
    "a.b",
    "back`tick",
)


def generate_text(count: int, seed: int) -> str:
    """Generate `count` words, split into sentences and lines. Deterministic for a given seed."""
    rng = np.random.default_rng(seed)
    words = rng.choice(_VOCABULARY, count, p=_FREQUENCIES / _FREQUENCIES.sum())
    separators = rng.choice([" ", ", ", ". ", ".\n"], count, p=[0.86, 0.06, 0.05, 0.03])
    starts_sentence = ["." in sep for sep in [".", *separators]]
    parts = zip(words, separators, starts_sentence)
    return "".join(
        (word.title() if is_start else word) + sep for word, sep, is_start in parts
    ).strip()


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at `positions` with out-of-vocabulary placeholders."""
    words = words_of(text)
    for position in positions:
        words[position] = f"new{tag}x{position}"
    return " ".join(words)


def make_document_rows(
    texts: Iterable[str | None], first_id: int = 0, lang="en", source="web"
) -> list[tuple]:
    """Build document rows with consecutive ids."""
    return [
        (i, text, lang, source, len(text or ""))
        for i, text in enumerate(texts, first_id)
    ]


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  spaced \t out\r\n\n\nlines \n",
    "no break wide   \x85 \x1c 😀 𝔘 İß 漢字 é \x00 nul",
    "it's <|endoftext|> they'll   say\n\nSo   x",
    "x" * 30_000,
    generate_text(12_000, 999),
    "again " * 300,
)
# Covers nulls in every column, a very long word and document, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    *make_document_rows(EDGE_CASE_TEXTS, 9000),
    *[(9100, generate_text(60, 901), "en", "web", 1)] * 3,
    (9100, generate_text(60, 902), None, None, None),
    (None, generate_text(60, 903), "en", None, 1),
    (None, None, None, None, None),
    (-(2**63), generate_text(60, 904), None, "web", -1),
]


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame that also includes all `CONFLICTING_COLUMNS`."""
    df = create_small_dataframe(spark, rows, CORPUS_SCHEMAS["documents"])
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a table from `data_dir` into a pandas DataFrame."""
    return pd.read_parquet(table_path(data_dir, name))
