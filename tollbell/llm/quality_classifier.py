"""Byte-level text quality classifier.

The network is trained on a bounded sample of labelled documents. Scoring then processes each text
in full, in a single pass with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbell.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_text, train
from tollbell.llm.corpus import text_or_empty
from tollbell.sources.scratch import materialize_as_parquet

THRESHOLD = 0.5


def is_held_out() -> Column:
    """Return whether a document is in the one-third evaluation split. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 8_192,
    max_chunks: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train a binary classifier to predict `label_col` from text, joining `labels` on `doc_id`.

    Up to `max_examples` documents are sampled by a seeded hash, each contributing up to
    `max_chunks` chunks spaced evenly from its first byte to its last. This caps the sample at 16 MB
    by default. The result depends only on the rows and the seed.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are excluded. Duplicate
    rows count once, and null text is treated as empty. If either class has no examples, as with
    empty input, all texts get the same score. Other columns are ignored.
    """

    @F.arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        sampled_chunks = []
        for chunks in (chunk_text(text.as_py()) for text in texts):
            indices = np.linspace(
                0, len(chunks) - 1, min(len(chunks), max_chunks)
            ).round()
            sampled_chunks.append(chunks[indices.astype(int)].tobytes())
        return pa.array(sampled_chunks, pa.binary())

    numeric_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    )
    is_binary = F.col("label").isin(0, 1)
    consistent_labels = (
        numeric_labels.filter(is_binary)
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(is_binary)
    )
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    matched_labels = consistent_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = materialize_as_parquet(
        matched_labels.orderBy(sample_hash).limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.withColumn(
        "text", sample_chunks(text_or_empty().cast("binary"))
    ).distinct()
    sample = examples.orderBy(sample_hash, "text").limit(max_examples).collect()

    texts = [
        np.frombuffer(row.text, np.uint8).reshape(-1, CHUNK_BYTES) for row in sample
    ]
    return train(texts, np.array([row.label for row in sample]), steps, seed)


def quality_score(network: ByteNetwork) -> Column:
    """Return the predicted probability of label 1 for each document's full, untruncated `text`.

    Null text is scored as an empty string, and identical texts get the same score.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [network.probability(text.as_py()) for text in texts], pa.float64()
        )

    return score(text_or_empty().cast("binary"))
