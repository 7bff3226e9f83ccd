"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    assert_same_elements,
    edge_case_documents,
    write_corpus,
    documents,
    random_text,
    read_document_rows,
    split_words,
)
from tests.support import collect_tuples
from tollbell.llm import queries, simhash
from tollbell.operators.components import with_connected_component


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(fingerprints, max_distance):
    """Label each fingerprint with the lowest index in its Hamming-distance connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_groups_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    words = random_text(rng, 900).split()
    docs = edge_case_documents() + read_document_rows(sample_dir)
    for doc_id in range(5_000, 5_060):
        words[rng.randrange(len(words))] = "CHANGED"
        docs.append((doc_id, " ".join(words)))
    fingerprints = [reference_simhash(text) for _, text in docs]
    labels = reference_components(fingerprints, 3)
    min_id_by_label = {}
    id_label_pairs = [
        (doc_id, label)
        for (doc_id, _), label in zip(docs, labels)
        if doc_id is not None
    ]
    for doc_id, label in sorted(id_label_pairs):
        min_id_by_label.setdefault(label, doc_id)
    assert len(set(labels)) < len(set(fingerprints))
    assert_same_elements(
        collect_tuples(queries.simhash_groups(spark, write_corpus(tmp_path, docs))),
        [
            (doc[0], f"{fp:016x}", min_id_by_label.get(label))
            for doc, fp, label in zip(docs, fingerprints, labels)
        ],
    )


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_components_match_brute_force_with_skewed_buckets(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 100)
    rng, fingerprints = random.Random(distance), set()
    for base_fp in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]:
        flipped_bits = rng.sample(range(64), rng.randint(distance, distance + 1))
        fingerprints |= {base_fp, base_fp ^ sum(1 << bit for bit in flipped_bits)}
    for _ in range(400):
        fingerprints.add(
            rng.getrandbits(2) << 40
            | sum(1 << b for b in rng.sample(range(32), distance))
        )
    fingerprints = sorted(fingerprints)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        [(fp,) for fp in signed_fingerprints], "fingerprint long"
    )
    component_by_fp = dict(
        collect_tuples(
            with_connected_component(
                df, "fingerprint", simhash.find_hamming_edges(df, distance)
            )
        )
    )
    labels = [component_by_fp[fp] for fp in signed_fingerprints]
    assert [labels.index(label) for label in labels] == reference_components(
        fingerprints, distance
    )


def test_keeps_exactly_one_row_per_group(spark):
    rng = random.Random(2)
    a, b, c = (random_text(rng, 200) for _ in range(3))
    docs = [
        (3, a),
        (3, a),
        (None, a),
        (4, a.replace("ka", "KA")),
        (3, b),
        (None, c),
        (None, c),
    ]
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, docs + [(8, " "), (7, None)])
    )
    expected = [(3, a), (3, b), (None, c), (7, None)]
    assert_same_elements(
        collect_tuples(deduped_df, "doc_id", "text", "doc"),
        [(*doc, "own doc") for doc in expected],
    )
