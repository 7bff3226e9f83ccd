"""Tests for quality metrics against a Python reference, and for rule ordering and filtering."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_native_plan,
    assert_same_elements,
    edge_case_documents,
    write_corpus,
    documents,
    random_text,
    read_document_rows,
    split_words,
)
from tests.support import collect_tuples
from tollbell.llm import queries
from tollbell.llm.quality_rules import RULES, plan_cascade, apply_quality_rules


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    records = edge_case_documents() + [
        (0, "a a a a a"),
        (1, "a a a a a a"),
        (2, "x\n \nx\n \nx\r"),
    ]
    fragments = ["a ", "b ", "a\n", "#| ", "\n"]
    records += [
        (i, "".join(rng.choices(fragments, k=rng.randint(3, 80))))
        for i in range(3, 200)
    ]
    result_df = queries.quality_rules(spark, write_corpus(tmp_path, records))
    assert_native_plan(result_df)
    rows = collect_tuples(result_df)
    assert_same_elements(
        [row[:-1] for row in rows],
        [(i, *brute_force_metrics(text)) for i, text in records],
    )
    assert not any(base_failed and kept for *_, base_failed, kept in rows)


def test_rejects_low_quality_and_keeps_clean_documents(spark, sample_dir):
    labels_by_id = dict(
        collect_tuples(
            pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", "quality"
        )
    )
    rows = collect_tuples(queries.quality_rules(spark, sample_dir))
    expected = [
        (i, *brute_force_metrics(text)) for i, text in read_document_rows(sample_dir)
    ]
    assert_same_elements([row[:-1] for row in rows], expected)
    clean_kept = [
        kept
        for i, *_, base_failed, kept in rows
        if labels_by_id.get(i) == 1 and not base_failed
    ]
    low_quality_kept = [kept for i, *_, kept in rows if labels_by_id.get(i) == 0]
    assert sum(clean_kept) >= 0.99 * len(clean_kept) and sum(
        low_quality_kept
    ) <= 0.05 * len(low_quality_kept)


def test_each_rule_rejects_its_target_defect(spark):
    rng = random.Random(2)
    clean_text = random_text(rng, 60)
    # Synthetic texts, deliberately corrupted for this test.
    cases = {
        "too_short": "just three words",
        "repeated_passages": f"{clean_text} {clean_text}",
        "symbols": clean_text.replace(" ", "# "),
        "repeated_lines": "".join(f"a\n{word}\nb\na\n" for word in clean_text.split()),
        "teaser_lines": "\n".join(f"{random_text(rng, 8)}..." for _ in range(6)),
        "overlong_words": " ".join(
            random_text(rng, 9).replace(" ", "") for _ in range(12)
        ),
        "few_letters": " ".join(map(str, range(100, 140))),
        "shouting": clean_text.upper(),
        None: clean_text,
    }
    assert set(cases) == {*RULES, None}
    result_df = apply_quality_rules(
        documents(spark, [(0, text, name) for name, text in cases.items()])
    )
    assert_same_elements(
        collect_tuples(result_df, "source", "rejected_by", "kept", "size"),
        [(name, name, name is None, "own size") for name in cases],
    )


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_rows(spark):
    rng = random.Random(3)
    texts = [
        ("x " if i % 2 else "y " if i % 10 else "z ") + random_text(rng, 2_000)
        for i in range(100)
    ]
    rules = {
        "idle": lambda m: m["text"] == "",
        "costly": lambda m: (m["n_repeat_words"] >= 0) & m["text"].startswith("x"),
        "rare": lambda m: (m["n_repeat_words"] >= 0) & m["text"].startswith("z"),
        "cheap": lambda m: m["text"].startswith("x"),
    }
    steps = plan_cascade(documents(spark, list(enumerate(texts))), rules)
    assert [(s.rule, s.reached, s.rejected) for s in steps[:3]] == [
        ("cheap", 100, 50),
        ("rare", 50, 10),
        ("idle", 40, 0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = {
        "all": lambda m: m["n_words"] >= 0,
        "trap": lambda m: F.raise_error(m["text"]).isNull(),
    }
    result_df = apply_quality_rules(
        documents(spark, [(1, "a"), (2, None)]), rules, sample_rows=0
    )
    assert collect_tuples(result_df, "rejected_by") == [("all",), ("all",)]
