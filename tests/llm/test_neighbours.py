"""Tests for the graph-based approximate nearest neighbour index against brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import collect_tuples
from tollbell.llm import queries
from tollbell.llm.neighbours import build_index, search
from tollbell.llm.proximity_graph import NO_EDGE, robust_prune


def make_vectors_df(spark, records):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in records], pa.int64()),
        "embedding": pa.array(
            [vector for _, vector in records], pa.list_(pa.float64())
        ),
    }
    conflicting_columns = {
        name: F.lit("own") for name in ("shard", "block", "dims", "score", "rank")
    }
    return spark.createDataFrame(pa.table(columns)).withColumns(conflicting_columns)


def validate_and_compute_recall(results, vectors):
    """Validate the ranks and cosine scores, then return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids, hits = range(0, len(vectors), 50), 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return hits / (5 * len(query_ids))


def test_recall_on_sample_data(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    results = collect_tuples(
        queries.find_nearest_neighbours(spark, str(data_root / "sf0.1"))
    )
    assert (
        validate_and_compute_recall(results, np.array(table["embedding"].to_pylist()))
        >= 0.98
    )


def test_recall_across_shards_and_blocks_with_skewed_clusters(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((6_000, 48))
    vectors[::3] = vectors[0] + 0.08 * vectors[::3]
    vectors[1::3] = vectors[1:120:3].repeat(50, axis=0) + 0.05 * vectors[1::3]
    df = make_vectors_df(spark, list(enumerate(vectors)))
    index = build_index(df, shard_rows=2_000)
    assert index.agg(F.sum(F.size("vec_ids")), F.count_distinct("shard")).first() == (
        6_000,
        3,
    )
    results = collect_tuples(search(index, df.filter("vec_id % 50 = 0"), block_rows=50))
    assert validate_and_compute_recall(results, vectors) >= 0.95


def test_ties_break_by_lowest_id_with_many_duplicates(spark):
    rng = np.random.default_rng(2)
    records = [
        (i, [1.0, 2.0, 3.0] if i % 3 == 0 else rng.standard_normal(3))
        for i in range(1_500)
    ]
    df = make_vectors_df(spark, records)
    results = collect_tuples(
        search(build_index(df, shard_rows=800), df.filter("vec_id in (3, 900)"))
    )
    assert [row[2] for row in sorted(results)] == [0, 6, 9, 12, 15] + [0, 3, 6, 9, 12]


def test_invalid_rows_are_ignored(spark):
    valid_records = [(0, [1, 0]), (1, [1e300, 1e300]), (3, [1, 0, 0])] + [
        (2, [-1e-300, 0])
    ] * 2
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    df = make_vectors_df(
        spark, [*valid_records, *enumerate(invalid_vectors, 10), (None, [1, 0])]
    )
    results = sorted(collect_tuples(search(build_index(df), df)))
    assert [row[:3] for row in results if row[0] == 0] == [(0, 1, 1), (0, 2, 2)]
    assert [row[3] for row in results[:2]] == pytest.approx([0.5**0.5, -1])
    assert len(results) == 6


def test_empty_input_returns_no_rows(spark):
    df = make_vectors_df(spark, [])
    assert collect_tuples(search(build_index(df), df)) == []


def test_pruning_keeps_one_edge_per_direction_unless_alpha_is_relaxed():
    angles = np.array([0, 0.1, 0.12, -0.3, 0.5])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)

    def prune_edges(alpha):
        return robust_prune(vectors, np.array([0]), np.array([[4, 3, 2, 1]]), 4, alpha)[
            0
        ].tolist()

    assert prune_edges(1.0) == [1, 3, NO_EDGE, NO_EDGE]
    assert prune_edges(1.5) == [1, 3, 4, NO_EDGE]
