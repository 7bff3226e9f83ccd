"""Test helpers for building small corpora and checking results. All generated text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_tuples
from tollbell.llm.corpus import WORD_PATTERN

_SYLLABLES = "ka lo mi ne ru ta vo shi pel dor an é ü qu".split()

# Names the operators use for intermediate and output columns, added to inputs to test collisions.
_CONFLICTING_COLUMNS = (
    "doc key row size cell draw plan rank range spans score count data place".split()
)


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate `n_words` random words of one to four syllables each."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words, treating None as empty."""
    return re.findall(WORD_PATTERN, text or "")


def edge_case_documents() -> list[tuple]:
    """Return (id, text) records with nulls, blanks, unusual Unicode, duplicates and a huge text."""
    rng = random.Random(99)
    duplicate_text = f"{random_text(rng, 90)}\n{random_text(rng, 20)}"
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c\n"),
        (-4, "One"),
        (-5, "ÀB c d\x1c\x00 😀😀 é İ\r\n漢字\x85end\n"),
        (-6, duplicate_text),
        (-6, duplicate_text),
        (-7, random_text(rng, 30)),
        (-7, random_text(rng, 40)),
        (None, random_text(rng, 25)),
        (None, None),
        (2**62, "\n".join(random_text(rng, 10_000) for _ in range(4))),
    ]


def documents(spark: SparkSession, records: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text[, source]), adding conflicting columns."""
    df = spark.createDataFrame(_document_table(records)).repartition(3)
    return df.withColumns({name: F.lit(f"own {name}") for name in _CONFLICTING_COLUMNS})


def write_corpus(
    corpus_dir: Path, records: Sequence[tuple], labels: Sequence[tuple] = ()
) -> str:
    """Write documents with conflicting columns and (id, quality) labels; return the directory."""
    table = _document_table(records)
    for name in _CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["own"] * len(records), pa.string()))
    pq.write_table(table, corpus_dir / "documents.parquet")
    label_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in labels], pa.int64()),
        "quality": pa.array([quality for _, quality in labels], pa.int32()),
    }
    pq.write_table(pa.table(label_columns), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def read_document_rows(data_dir: str, *extra_columns: str) -> list[tuple]:
    """Read the documents in `data_dir` as (doc_id, text, *extra_columns) tuples."""
    return collect_tuples(
        pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text", *extra_columns
    )


def assert_same_elements(actual: Iterable, expected: Iterable) -> None:
    """Assert that both iterables have the same elements with the same counts, ignoring order."""
    actual = Counter(map(repr, actual))
    expected = Counter(map(repr, expected))
    extra = actual - expected
    missing = expected - actual
    assert not extra and not missing, [
        text[:300] for text in [*extra][:3] + ["<>", *missing][:4]
    ]


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, cross joins or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def _document_table(records: Sequence[tuple]) -> pa.Table:
    texts = [record[1] for record in records]
    return pa.table(
        {
            "doc_id": pa.array([record[0] for record in records], pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(records), pa.string()),
            "source": pa.array(
                [(*record, "web")[2] for record in records], pa.string()
            ),
            "n_chars": pa.array(
                [None if t is None else len(t) for t in texts], pa.int64()
            ),
        }
    )
