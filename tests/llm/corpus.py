"""Helpers for building small corpora. All texts, pages, chats and credentials in these tests are synthetic."""

import os
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row rank key version score found start bucket hash digest copies spans redacted chapter ids".split()


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose name collisions in operators."""
    return with_conflicting_columns(make_df(spark, schema, rows).repartition(3))


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def tokenizer_file(filename: str = "byte_bpe_50k.json") -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files")
    return str(Path(os.environ["TOKENIZER_DIR"], filename))
