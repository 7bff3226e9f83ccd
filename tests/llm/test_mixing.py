"""Tests for source mixing: per-source targets, budget fitting and seeded document sampling."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_same_elements,
    edge_case_documents,
    write_corpus,
    documents,
    split_words,
)
from tests.support import collect_dicts, collect_tuples
from tollbell.llm import queries
from tollbell.llm.mixing import (
    fit_budget,
    mix_sources,
    expand_copies,
    compute_source_targets,
)


def reference_targets(sizes, weights):
    """Compute targets by repeatedly capping sources at 3x their size and reallocating the rest."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 3)), max_size=8))
def test_targets_are_capped_and_excess_is_redistributed(sources):
    sizes, weights = (
        {i: source[n] for i, source in enumerate(sources)} for n in (0, 1)
    )
    targets = compute_source_targets(sizes, weights, sum(sizes.values()), 3)
    assert {s: float(t) for s, t in targets.items()} == pytest.approx(
        reference_targets(sizes, weights)
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 90), st.integers(1, 5), max_size=4), st.floats(0, 1)
)
def test_fit_budget_finds_closest_sum(histogram, fraction):
    lengths, counts = (
        np.array(list(values), np.int64) for values in (histogram, histogram.values())
    )
    budget = int(fraction * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget)
    candidates = itertools.product(*(range(count + 1) for count in counts))
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(lengths @ selected - budget) == min(
        abs(lengths @ candidate - budget) for candidate in candidates
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(50, 3_050)
    counts = np.full(3_000, 10**7)
    budget = int(lengths @ counts) // 3 + 1
    selected = fit_budget(lengths, counts, budget)
    assert lengths @ selected == budget and np.allclose(
        selected / counts, 1 / 3, atol=1e-3
    )


def test_each_source_meets_its_target(spark, tmp_path):
    rng = random.Random(1)
    source_names = ["B", "a", "hot", "hot", "hot", "hot", "é", "￿", "😀", "", None]
    docs = [
        (i, "w " * rng.randint(1, 60), rng.choice(source_names)) for i in range(1_500)
    ]
    docs += [(*doc, "odd") for doc in edge_case_documents()] + [
        (7, "a b", "tiny"),
        (8, "", "blank"),
    ]
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(set(sizes) - {None}) + [None]
    targets = reference_targets(
        sizes, dict(zip(sorted_sources, itertools.cycle((1, 2, 3))))
    )

    rows = collect_dicts(queries.source_mix(spark, write_corpus(tmp_path, docs)))
    sampled_words = Counter()
    word_counts = [(doc_id, len(split_words(text))) for doc_id, text, _ in docs]
    assert_same_elements([(row["doc_id"], row["size"]) for row in rows], word_counts)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] in [copies * row["size"] for copies in range(4)]
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - targets[source]) <= 0.5
        for source in set(sizes) - {"odd"}
    )
    assert abs(sampled_words["odd"] - targets["odd"]) <= 40_000 / 2


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = documents(
        spark, [(i, "same three words", "ab"[i % 2]) for i in range(3_000)]
    )

    def sample_rows(df, seed):
        mix_df = mix_sources(df, {"a": 1}, total_words=6_000, seed=seed)
        return sorted(
            collect_tuples(expand_copies(mix_df), "doc_id", "source", "cell", "plan")
        )

    baseline = sample_rows(docs_df, 0)
    assert len(baseline) == 2_000 and {row[1:] for row in baseline} == {
        ("a", "own cell", "own plan")
    }
    assert set(Counter(baseline).values()) == {1, 2}
    assert baseline == sample_rows(docs_df.repartition(7), 0) != sample_rows(docs_df, 1)
