"""One job per operator, each reading a full table from a corpus directory and reporting per row.

Where the full output is large, such as token ids or deduplicated text, the job returns counts and
digests instead, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbell.llm import byte_bpe, neighbours, recipe
from tollbell.llm.corpus import read_table, text_or_empty
from tollbell.llm.line_dedup import dedup_lines
from tollbell.llm.mixing import mix_sources
from tollbell.llm.quality_classifier import THRESHOLD, is_held_out, quality_score
from tollbell.llm.quality_rules import BASE_RULES, apply_quality_rules
from tollbell.llm.sharding import assign_shards, record_bytes
from tollbell.llm.simhash import find_near_duplicates
from tollbell.llm.suffix_dedup import remove_duplicate_substrings
from tollbell.sources.scratch import materialize_as_parquet


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures and flags for failing a base rule or passing all rules."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated = apply_quality_rules(docs, report=report)
    measures = {name: F.col(name) for name in report}
    base_failed = F.greatest(*(rule(measures) for rule in BASE_RULES.values()))
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mix = mix_sources(docs, recipe.round_robin_weights(docs))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of each embedding with an id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k=5)


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards and compute a checksum of its text.

    `law` names the balancing criterion. `grown_shard` is null because adding a shard would reassign
    most documents.
    """
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize_as_parquet(
        docs.select("doc_id", record_bytes().alias("size"), checksum)
    )
    return assign_shards(sizes, 24, F.col("size")).select(
        *sizes.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""

    @F.arrow_udf("string")
    def ids_sha256(id_lists: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()
        )

    ranks = byte_bpe.load_ranks(recipe.VOCABULARY_FILE)
    return byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(recipe.train_quality_network(docs, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining bytes."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    cleaned = dedup_lines(docs, recipe.MAX_LINE_EDITS)
    return cleaned.select("doc_id", n_removed, "removed_lines", "text")
