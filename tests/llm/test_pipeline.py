"""End-to-end tests for the corpus pipeline, plus empty-input tests for every corpus job."""

import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_same_elements,
    edge_case_documents,
    write_corpus,
    random_text,
    split_words,
)
from tests.support import collect_tuples
from tollbell.llm import queries
from tollbell.llm.corpus import DOCUMENT_COLUMNS, read_table
from tollbell.sources.scratch import materialize_as_parquet


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = [
        (i, f"{random_text(rng, 40 + i)}\nAll rights reserved.", "ab"[i % 2])
        for i in range(90)
    ]
    # Synthetic texts, deliberately corrupted for this test.
    corrupted_docs = [
        (i, random_text(rng, 50).upper().replace(" ", "!! "), "a")
        for i in range(100, 130)
    ]
    duplicate_docs = [
        (200, clean_docs[5][1], "a"),
        (201, clean_docs[6][1].replace(" ", "  ", 3), "a"),
    ]
    labels = [(doc[0], 1) for doc in clean_docs[:60]] + [
        (doc[0], 0) for doc in corrupted_docs[:20]
    ]
    corpus_dir = write_corpus(
        tmp_path, clean_docs + corrupted_docs + duplicate_docs, labels
    )

    df = read_table(spark, corpus_dir, "documents")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or tuple(df.columns) == DOCUMENT_COLUMNS
        df = materialize_as_parquet(stage(spark, df, corpus_dir))
        results.append(sorted(collect_tuples(df)))
    filtered, line_deduped, doc_deduped, mixed, encoded = results

    assert [row[0] for row in filtered] == [*range(90), 200, 201]
    assert [row[0] for row in line_deduped] == [*range(90), 201]
    assert [row[0] for row in line_deduped if "rights" in row[1]] == [0]
    assert all(n_chars == len(text) for _, text, _, _, n_chars in line_deduped)
    assert doc_deduped == line_deduped[:-1]
    words_by_source = Counter(
        source for _, text, _, source, _ in mixed for _ in split_words(text)
    )
    total_words = sum(len(split_words(row[1])) for row in doc_deduped)
    assert set(mixed) < set(doc_deduped)
    assert words_by_source == {
        "a": round(total_words / 3),
        "b": round(2 * total_words / 3),
    }
    digests = [(row[0], hashlib.sha256(row[1].encode()).hexdigest()) for row in mixed]
    assert_same_elements([(row[0], row[-1]) for row in encoded], digests)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases(spark, tmp_path, name, stage):
    docs = [(*doc, None) for doc in edge_case_documents()]
    corpus_dir = write_corpus(tmp_path, docs)
    input_df = read_table(spark, corpus_dir, "documents")
    result_df = stage(spark, input_df, corpus_dir)
    # The input has four texts with no words and one duplicate row.
    assert result_df.count() == len(docs) - {"simhash_dedup": 4, "source_mix": 4}.get(
        name, 0
    )
    assert (
        name == "byte_bpe"
        or result_df.dtypes == input_df.select(*DOCUMENT_COLUMNS).dtypes
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.quality_rules,
        queries.source_mix,
        queries.byte_shards,
        queries.simhash_groups,
        queries.bpe_round_trip,
        queries.quality_scores,
        queries.suffix_dedup,
        queries.line_dedup,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, job):
    assert collect_tuples(job(spark, write_corpus(tmp_path, []))) == []
