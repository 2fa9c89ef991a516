"""Helpers for generating synthetic text and edge cases that every text operator must handle."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from areascore.frames import create_local_df

_SYLLABLES = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeioü"]
VOCABULARY = [first + second for first in _SYLLABLES for second in _SYLLABLES]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = "text_hash finding key count position seed ids kept length path listed n a.b".split()


def random_words(seed: int, count: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=count)


def random_sentence(seed: int, count: int = 30) -> str:
    return " ".join(random_words(seed, count))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of (doc_id, text) rows with ``CLASHING_COLUMNS`` added."""
    df = create_local_df(spark, rows, "doc_id long, text string")
    return with_clashing_columns(df.repartition(partitions))


def collect_sorted(data: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = data.select(*columns).collect() if isinstance(data, DataFrame) else data
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
