"""Tests for the quality classifier: numerical correctness, label leakage and holdout accuracy."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_same_elements,
    edge_case_documents,
    write_corpus,
    documents,
    random_text,
)
from tests.support import collect_tuples
from tollbell.llm import queries, recipe
from tollbell.llm.byte_network import CHUNK_BYTES, FILTER_BYTES, ByteNetwork, chunk_text
from tollbell.llm.corpus import read_table
from tollbell.llm.quality_classifier import fit_classifier, quality_score


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_holdout_accuracy(spark, sample_dir):
    labels_by_id = dict(
        collect_tuples(
            pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", "quality"
        )
    )
    rows = collect_tuples(queries.quality_scores(spark, sample_dir))
    for doc_id, is_holdout, score, prediction in rows:
        assert (is_holdout, prediction) == (held_out(doc_id), score >= 0.5)
    for label, min_recall in ((0, 0.9), (1, 0.97)):
        predictions = [
            prediction
            for i, is_holdout, _, prediction in rows
            if is_holdout and labels_by_id.get(i) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [(i, "good" if i % 2 else "bad") for i in range(60)]
    corpus_dir = write_corpus(
        tmp_path, docs, [(i, i % 2) for i in range(60) if held_out(i)]
    )
    network = recipe.train_quality_network(
        read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert network.probability(b"good") == network.probability(b"bad") == 0.5


def test_deterministic_training_and_full_text_scoring_with_edge_cases(spark):
    rng = random.Random(1)
    # Texts with odd IDs are clean; the rest are deliberately corrupted for this test.
    docs = [
        (i, random_text(rng, 60).replace(" ", " " if i % 2 else "!! "))
        for i in range(80)
    ]
    labels = [(i, i % 2) for i in range(80)]
    labels += [(1, 1), (2, 1), (3, None), (None, 0), (-1, 7), (-6, 1)]
    docs_df = documents(spark, docs + edge_case_documents())
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    network = fit_classifier(docs_df, labels_df, max_examples=50, steps=60)
    retrained = fit_classifier(
        docs_df.repartition(5), labels_df, max_examples=50, steps=60
    )
    assert np.array_equal(network.filters, retrained.filters)

    clean = docs[1][1].encode()
    corrupted = " ".join(text for _, text in docs[::2]).encode()
    assert network.probability(clean) > 0.5 > network.probability(clean + corrupted)
    rows = collect_tuples(docs_df.select("doc_id", "text", quality_score(network)))
    assert_same_elements([row[:2] for row in rows], docs + edge_case_documents())
    for _, text, score in rows:
        assert (
            0
            <= score
            == pytest.approx(network.probability((text or "").encode()), abs=1e-5)
        )


@pytest.mark.parametrize("size", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 251, 252, 1_000])
def test_chunks_cover_every_filter_position(size):
    text = random.Random(size).randbytes(size)
    chunks = [chunk.tobytes() for chunk in chunk_text(text)]
    windows = [text[i : i + FILTER_BYTES] for i in range(size)]
    assert chunks and all(
        any(window in chunk for chunk in chunks) for window in windows
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = vars(ByteNetwork.untrained(0.5, rng))
    network = ByteNetwork(
        **{name: w + rng.normal(0, 0.2, w.shape) for name, w in weights.items()}
    )
    texts = [rng.bytes(200), rng.bytes(200)]
    labels = np.array([0, 1])

    def compute_loss():
        probabilities = np.array([network.probability(text) for text in texts])
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    gradients = network.gradients(
        np.stack([chunk_text(text) for text in texts]), labels
    )
    for name, gradient in gradients.items():
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-8, gradient.shape)
        vars(network)[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
