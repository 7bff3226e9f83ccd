"""Approximate nearest neighbour search by cosine similarity, using a sharded graph index.

Vectors are hash-partitioned into shards of bounded size, and a graph is built for each shard.
Queries run against every shard in blocks, and the per-shard results are merged. Both the vector and
query DataFrames have the columns `vec_id` and `embedding`.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbell.llm.proximity_graph import NO_EDGE, beam_search, build_graph
from tollbell.llm.tasks import arrow_schema, to_arrow_table
from tollbell.operators.joins import top_n_per_group
from tollbell.sources.scratch import materialize_as_parquet

_INDEX_SCHEMA = "dims int, shard int, node int, vec_ids array<long>, embedding array<double>, edges array<int>"
_HITS_SCHEMA = "query_id long, vec_id long, score double"

_QUERY_BATCH_SIZE = 128


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8_192,
    degree: int = 32,
    beam_width: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Index all valid vectors, returning a DataFrame with one row per node that can be saved as is.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Duplicate rows are dropped. Identical vectors in a shard share a node, and
    vectors of different dimensions get separate graphs. Other columns are ignored.
    """
    schema = arrow_schema(_INDEX_SCHEMA)

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        unique_vectors, inverse = np.unique(
            _to_matrix(shard["embedding"]), axis=0, return_inverse=True
        )
        ids = shard["vec_id"].to_numpy()[np.argsort(inverse, kind="stable")]
        ids_by_vector = np.split(ids, np.cumsum(np.bincount(inverse))[:-1])
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        edges = build_graph(
            _normalize(unique_vectors[order]), degree, beam_width, alpha
        )
        group_key = shard["dims"][0].as_py(), shard["shard"][0].as_py()
        nodes = [
            (*group_key, node_id, ids_by_vector[i], unique_vectors[i], edges[node_id])
            for node_id, i in enumerate(order)
        ]
        return to_arrow_table(nodes, schema)

    valid_vectors = _filter_valid_vectors(vectors).distinct()
    shard_id = _hash_partition_id(math.ceil(vectors.count() / shard_rows))
    graphs = (
        valid_vectors.withColumn("shard", shard_id)
        .groupBy("dims", "shard")
        .applyInArrow(build_shard_graph, _INDEX_SCHEMA)
    )
    return materialize_as_parquet(graphs)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = 128,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by
    the smaller id. A larger `beam_width` improves recall. A query never matches its own id or a
    vector of a different dimension, and queries that `build_index` would skip return no rows. An id
    with several vectors gets its best score. An empty index or query set returns no rows.
    """
    schema = arrow_schema(_HITS_SCHEMA)

    def search_block(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (nodes.num_rows and query_block.num_rows):
            return schema.empty_table()
        columns = _search_shard(
            nodes.sort_by("node"), query_block, k, max(beam_width, k + 1)
        )
        return pa.table(columns, schema=schema)

    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    query_blocks = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("block", _hash_partition_id(num_blocks))
    )
    query_blocks = query_blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    graphs = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    group_keys = ("dims", "shard", "block")
    hits = (
        graphs.groupBy(*group_keys)
        .cogroup(query_blocks.groupBy(*group_keys))
        .applyInArrow(search_block, _HITS_SCHEMA)
    )
    best_scores = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    top_k = top_n_per_group(best_scores, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, and a null component makes the condition null.
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"),
        embedding.alias("embedding"),
        F.size(embedding).alias("dims"),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(
        F.xxhash64("vec_id", "embedding"), F.lit(max(num_partitions, 1))
    ).cast("int")


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> list[np.ndarray]:
    """Return the query ids, vector ids and scores of each query's top `k` hits in one shard."""
    vectors = _rescale(_to_matrix(nodes["embedding"]))
    edges = _to_matrix(nodes["edges"])
    points = _normalize(vectors)
    # Only a node's k + 1 smallest ids can appear in the results.
    id_lists = nodes["vec_ids"].combine_chunks()
    offsets = id_lists.offsets.to_numpy()
    positions = offsets[:-1, None] + np.arange(k + 1)
    ids = id_lists.values.to_numpy().take(positions, mode="clip")
    is_valid_id = positions < offsets[1:, None]

    results = []
    for batch in query_block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        queries = _rescale(_to_matrix(pa.chunked_array([batch["embedding"]])))
        query_ids = batch["vec_id"].to_numpy()[:, None]
        rows = np.arange(len(queries))[:, None]
        neighbours, _ = beam_search(points, edges, _normalize(queries), beam_width)
        cosines = np.where(
            neighbours == NO_EDGE,
            -np.inf,
            _cosine_similarity(queries[:, None], vectors[neighbours]),
        )

        hit_ids = ids[neighbours].reshape(len(rows), -1)
        scores = np.where(is_valid_id[neighbours], cosines[..., None], -np.inf).reshape(
            hit_ids.shape
        )
        scores[hit_ids == query_ids] = -np.inf
        top_k = np.lexsort((hit_ids, -scores))[:, :k]
        hit_ids = hit_ids[rows, top_k]
        scores = scores[rows, top_k]
        is_hit = np.isfinite(scores)
        results.append(
            (
                np.broadcast_to(query_ids, is_hit.shape)[is_hit],
                hit_ids[is_hit],
                scores[is_hit],
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow, preserving cosines."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=-1) / (
        np.linalg.norm(a, axis=-1) * np.linalg.norm(b, axis=-1)
    )
