"""Corpus table reader and column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbell.sources.files import join_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table from a corpus directory."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the non-overlapping matches of a regex pattern."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def document_key() -> Column:
    """Return a 16-byte hash key that distinguishes documents even with null or duplicate IDs.

    The key depends only on `doc_id` and `text`, so it is deterministic across task retries.
    """
    return F.unhex(F.md5(F.concat_ws(":", "doc_id", F.xxhash64(text_or_empty()))))


def doc_order_key(*tiebreak_cols: str) -> Column:
    """Return a sort key that orders rows by `doc_id` (nulls last), then by `tiebreak_cols`."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *tiebreak_cols)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of once per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
