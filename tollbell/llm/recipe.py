"""Production settings shared by the corpus jobs and the corpus pipeline."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame

from tollbell.llm.byte_network import ByteNetwork
from tollbell.llm.corpus import read_table
from tollbell.llm.quality_classifier import fit_classifier, is_held_out

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
MAX_LINE_EDITS = 1
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Weights are assigned per source, manually or by rule. More sources than this indicates bad data.
MAX_SOURCES = 250_000


def train_quality_network(docs: DataFrame, data_dir: str) -> ByteNetwork:
    """Train a classifier on the corpus's quality labels, excluding the one-third holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_classifier(docs, labels.filter(~is_held_out()))


def round_robin_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = [
        row.source for row in docs.select("source").distinct().take(MAX_SOURCES + 1)
    ]
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources: group them before mixing")
    sources.sort(key=lambda source: (source is None, source))
    return dict(zip(sources, itertools.cycle((1, 2, 3))))
