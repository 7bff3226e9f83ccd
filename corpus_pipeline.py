"""Corpus preprocessing pipeline: quality filter, line and document dedup, source mix, tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last return only the `documents` columns. See each stage's underlying operator for how it
handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbell.llm import byte_bpe, recipe
from tollbell.llm.corpus import DOCUMENT_COLUMNS, WORD_PATTERN, read_table
from tollbell.llm.line_dedup import dedup_lines
from tollbell.llm.mixing import mix_sources, expand_copies
from tollbell.llm.quality_classifier import THRESHOLD, quality_score
from tollbell.llm.simhash import drop_near_duplicates
from tollbell.sources.scratch import materialize_as_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold. If there are no labels, all documents pass."""
    score = quality_score(recipe.train_quality_network(docs, sf_dir))
    return docs.select(*DOCUMENT_COLUMNS).filter(score >= THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and update `n_chars`, dropping documents that lose all their words."""
    deduped_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS), recipe.MAX_LINE_EDITS)
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so every source meets its target share of words."""
    mix_df = mix_sources(
        docs.select(*DOCUMENT_COLUMNS), recipe.round_robin_weights(docs)
    )
    return expand_copies(mix_df).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and the SHA-256 of their decoded bytes, for round-trip checks."""
    ranks = byte_bpe.load_ranks(recipe.VOCABULARY_FILE)
    return byte_bpe.encode(docs, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
