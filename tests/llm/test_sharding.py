"""Tests for shard assignment against a sequential prefix sum reference."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_native_plan,
    assert_same_elements,
    edge_case_documents,
    write_corpus,
    documents,
)
from tests.support import collect_tuples
from tollbell.llm import queries
from tollbell.llm.sharding import assign_shards, write_shards
from tollbell.session import scoped_settings


@pytest.fixture(autouse=True)
def many_ranges(spark):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def assert_balanced_shards(assignments, n_shards):
    """Assert that (shard, slot, id, size) rows are in ID order and sharded by cumulative size."""
    assignments = sorted(assignments, key=lambda row: row[:2])
    sort_keys = [(doc_id is not None, doc_id) for _, _, doc_id, _ in assignments]
    assert sort_keys == sorted(sort_keys)
    total_size = sum(row[3] for row in assignments)
    offset = 0
    next_slot = Counter()
    for shard, slot, _, size in assignments:
        assert (shard, slot) == (
            (2 * offset + size) * n_shards // (2 * total_size),
            next_slot[shard],
        )
        offset += size
        next_slot[shard] += 1


def test_each_document_is_assigned_exactly_one_slot(spark, tmp_path):
    rng = random.Random(1)
    docs = [(rng.randrange(900), "é" * rng.randrange(500)) for _ in range(1_000)]
    docs += edge_case_documents() + [(5, "a third of all rows")] * 500
    result = queries.byte_shards(spark, write_corpus(tmp_path, docs))
    assert_native_plan(result)
    result = result.toArrow()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert_same_elements(
        collect_tuples(result, "doc_id", "size", "text_crc32", "law", "grown_shard"),
        [
            (doc_id, len(data) + 8, zlib.crc32(data), "bytes", None)
            for doc_id, data in encoded
        ],
    )
    assert_balanced_shards(
        collect_tuples(result, "shard", "slot", "doc_id", "size"), 24
    )


def test_handles_fewer_rows_than_shards_and_conflicting_columns(spark):
    docs_df = documents(spark, [(2, "bb"), (1, "aa")]).withColumnsRenamed(
        {"lang": "shard"}
    )
    assignments = collect_tuples(
        assign_shards(docs_df, 8), "doc_id", "shard", "slot", "size", "range"
    )
    passthrough_values = "own size", "own range"
    assert sorted(assignments) == [
        (1, 2, 0, *passthrough_values),
        (2, 6, 0, *passthrough_values),
    ]


def test_writes_one_sorted_file_per_shard(spark, tmp_path):
    write_shards(
        documents(spark, [(i, "text") for i in range(40)]), str(tmp_path / "shards"), 4
    )
    for shard in range(4):
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        assert pq.read_table(file)["doc_id"].to_pylist() == list(
            range(10 * shard, 10 * shard + 10)
        )
