"""Tests for line deduplication against a brute-force pairwise edit distance reference."""

import random

import pytest

from tests.llm.support import (
    assert_same_elements,
    edge_case_documents,
    write_corpus,
    documents,
    random_text,
    split_words,
)
from tests.support import collect_tuples
from tollbell.llm import queries
from tollbell.llm.line_dedup import dedup_lines


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_dedup(docs, max_edits):
    seen_lines = set()
    for doc_id, text in sorted(docs):
        lines, removed = text.split("\n"), []
        for line_index, line in enumerate(lines):
            if split_words(line):
                candidates = (
                    other
                    for other in seen_lines
                    if abs(len(other) - len(line)) <= max_edits
                )
                if any(edit_distance(line, other) <= max_edits for other in candidates):
                    removed.append(line_index)
                seen_lines.add(line)
        yield doc_id, "\n".join(
            x for n, x in enumerate(lines) if n not in removed
        ), removed


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_removed_lines_match_brute_force(spark, edits):
    rng, lines = random.Random(edits), ["a hot line", " ", ""]
    for _ in range(350):
        random_line = "".join(rng.choices("ab😀é", k=rng.randint(1, 12)))
        line = rng.choice([rng.choice(lines), random_line])
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "😀"])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    lines += ["a hot line"] * 150
    docs = [
        (i, "\n".join(rng.choices(lines, k=5)))
        for i in rng.sample(range(-200, 200), 120)
    ]
    deduped_df = dedup_lines(documents(spark, docs), edits)
    actual = collect_tuples(deduped_df, "doc_id", "text", "removed_lines", "doc")
    assert_same_elements(
        actual, [(*row, "own doc") for row in brute_force_dedup(docs, edits)]
    )


def test_handles_edge_cases_and_very_long_lines(spark, tmp_path):
    line = random_text(random.Random(1), 20_000)
    variants = {1: line, 2: f"{line[:-9]}!{line[-8:]}", 3: f"!{line}", 4: f"?{line}?"}
    docs = [(i, f"{text}\nends with {str(i) * 3}") for i, text in variants.items()]
    docs += [(None, "ends with 111\nno id"), (5, "twice\ntwice"), (5, "twice\ntwice")]
    actual = collect_tuples(
        queries.line_dedup(spark, write_corpus(tmp_path, edge_case_documents() + docs))
    )
    expected = [
        (i, 0, [], text) for i, text in [*edge_case_documents(), docs[0], docs[3]]
    ]
    expected += [(2, 1, [0], "ends with 222"), (3, 1, [0], "ends with 333")]
    assert_same_elements(
        actual, expected + [(None, 1, [0], "no id")] + [(5, 1, [1], "twice")] * 2
    )
