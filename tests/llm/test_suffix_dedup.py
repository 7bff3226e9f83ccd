"""Tests for merging sorted suffix runs, and for substring dedup against a brute-force reference."""

import hashlib
import os.path
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    assert_same_elements,
    edge_case_documents,
    write_corpus,
    documents,
    random_text,
    read_document_rows,
)
from tests.support import collect_tuples
from tollbell.llm import queries, suffix_dedup, suffix_runs
from tollbell.llm.suffix_runs import merge_runs, pack_run, unpack_run


def brute_force_dedup(docs, width):
    """Yield (doc_id, size, removed spans, kept bytes) for each document."""
    texts = [(text or "").encode() for _, text in docs]
    window_hashes = [
        [hash(t[i : i + width]) for i in range(len(t) - width + 1)] for t in texts
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(docs, texts, window_hashes):
        duplicate_mask = bytearray(len(text))
        for start in (
            i
            for i, window_hash in enumerate(doc_hashes)
            if hash_counts[window_hash] > 1
        ):
            duplicate_mask[start : start + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


def test_suffix_dedup_matches_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    docs = edge_case_documents() + read_document_rows(sample_dir)[:300]
    docs += [(1, "a" * 400), (2, "b" * 401), (3, "cd" * 100_000)]
    for size in (399, 400, 401):
        passage = "".join(rng.choices("abcdefgh", k=size))
        docs += [
            (size, f"{random_text(rng, 70)}<{passage}>"),
            (-size, f"{passage}]{random_text(rng, 70)}"),
        ]
        docs += [(0, passage[::-1]), (0, passage[::-1][:200]), (0, passage[::-1][200:])]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(docs, 400)
    ]
    assert_same_elements(
        collect_tuples(queries.suffix_dedup(spark, write_corpus(tmp_path, docs))),
        expected,
    )


@pytest.mark.parametrize(
    "width, bucket_bytes", [(1, 5_000), (13, 1 << 20), (60, 3_000)]
)
def test_handles_skewed_buckets_and_overlapping_duplicates(
    spark, monkeypatch, width, bucket_bytes
):
    monkeypatch.setattr(suffix_dedup, "_WINDOWS_AT_ONCE", 50)
    monkeypatch.setattr(suffix_dedup, "_SORTED_AT_ONCE_BYTES", 20_000)
    rng = random.Random(width)

    def random_chars(max_length):
        return "".join(rng.choices("aéz", k=rng.randint(0, max_length)))

    common_substring = random_text(rng, 20)[: width - 8]
    docs = [
        (i, random_chars(40) + common_substring + random_chars(40)) for i in range(500)
    ]
    docs += [
        (i, random_chars(4) * rng.randint(1, 40) + random_chars(200))
        for i in range(500, 600)
    ]
    docs += [(600, random_text(rng, 14))] * 300
    rows = collect_tuples(
        suffix_dedup.remove_duplicate_substrings(
            documents(spark, docs), width, bucket_bytes
        )
    )
    assert_same_elements(
        [
            (i, size, [tuple(s.values()) for s in spans], kept_bytes)
            for i, size, spans, kept_bytes in rows
        ],
        brute_force_dedup(docs, width),
    )


@given(
    st.lists(
        st.lists(st.text("ab\x00", max_size=8).map(str.encode), max_size=9), max_size=7
    )
)
def test_merged_runs_are_sorted_with_correct_lcp_lengths(runs):
    packed_runs = [pack_run((key, key[::-1]) for key in run) for run in runs]
    keys = sorted(key for run in runs for key in run)
    lcp_lengths = [len(os.path.commonprefix(pair)) for pair in zip([b"", *keys], keys)]
    merged = list(merge_runs([unpack_run(run) for run in packed_runs]))
    assert merged == [(lcp, key, key[::-1]) for lcp, key in zip(lcp_lengths, keys)]


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(1)
    runs = [
        pack_run((b"x" * 300 + rng.randbytes(4), b"") for _ in range(50))
        for _ in range(16)
    ]
    matched_lengths = []
    original_common_prefix = suffix_runs.common_prefix

    def spy_common_prefix(a, b, known_lcp):
        matched_lengths.append(original_common_prefix(a, b, known_lcp) - known_lcp)
        return known_lcp + matched_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", spy_common_prefix)
    total_lcp_before = sum(lcp for run in runs for lcp, _, _ in unpack_run(run))
    total_lcp_after = sum(
        lcp for lcp, _, _ in merge_runs([unpack_run(run) for run in runs])
    )
    assert sum(matched_lengths) == total_lcp_after - total_lcp_before
