"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

See Charikar (STOC 2002) for the fingerprint, and Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing" (CVPR 2012) for the search. Fingerprints that differ in at
most d bits differ in at most d // m bits in one of their m segments. Each fingerprint is therefore
indexed in one hash table per segment, and probes the small Hamming ball around each of its segments.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbell.llm.corpus import (
    document_key,
    doc_order_key,
    unique_column_name,
    text_or_empty,
)
from tollbell.llm.tasks import get_shuffle_partitions
from tollbell.operators.components import with_connected_component
from tollbell.operators.joins import broadcast_if_small
from tollbell.operators.skew import lookup_join
from tollbell.sources.scratch import materialize_as_parquet

HASH_SEED = 42

# Buckets with more fingerprints than this are split into tiles and compared across multiple tasks.
TILE_ROWS = 256

_GROUP_ROWS = 500_000
_PAIRS_AT_ONCE = 1 << 20
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, lowercasing ASCII letters only.

    A text with fewer than `shingle_words` words forms a single shingle. Null text and text without
    words have fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [_simhash(text.as_py() or b"", shingle_words) for text in texts]
        return pa.array(fingerprints, pa.int64())

    return simhash(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, its component's minimum id.

    Two fingerprints are connected if their Hamming distance is at most `max_distance`. Null and
    empty texts are matched like any others, and long texts are not truncated. Rows that share an id
    are each grouped by their own text. A null id can belong to a component but is used as its
    `component_id` only if there is no other id. Empty input returns no rows. Other columns are
    ignored.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one full row per `find_near_duplicates` group: the one with the minimum id."""
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "doc")
    representatives = grouped.filter(F.col("doc") == F.col("first.doc")).select(
        F.col("doc").alias(key_col)
    )
    retained = docs.withColumn(key_col, document_key()).join(
        representatives, key_col, "left_semi"
    )
    return retained.dropDuplicates([key_col]).drop(key_col)


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct fingerprints within `max_distance` bits.

    Each task emits only a spanning forest of its verified pairs, which yields the same connected
    components as emitting every pair.
    """
    n_segments = max(2, max_distance // 2 + 1)
    width = math.ceil(64 / n_segments)
    radius = max_distance // n_segments
    flip_masks = [0] + [1 << bit for bit in range(width) if radius]
    buckets = [
        F.shiftrightunsigned("fingerprint", n * width).bitwiseAND((1 << width) - 1)
        + (n << width)
        for n in range(math.ceil(64 / width))
    ]
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    lookups = _expand_hamming_ball(entries, flip_masks).select(
        "fingerprint", "bucket", F.lit(False).alias("is_entry")
    )
    combined = entries.withColumn("is_entry", F.lit(True)).unionByName(lookups)
    tiled = _assign_tiles(
        combined, broadcast_if_small(_tile_counts(entries, flip_masks))
    )

    estimated_rows = fingerprints.count() * n_segments * (2 + len(flip_masks) // 2)
    n_groups = max(
        4 * get_shuffle_partitions(fingerprints),
        math.ceil(estimated_rows / _GROUP_ROWS),
    )

    def build_edges(table: pa.Table) -> pa.Table:
        return _spanning_forest(table, max_distance)

    group = F.pmod("tile", F.lit(n_groups)).alias("group")
    return (
        tiled.select("*", group)
        .groupBy("group")
        .applyInArrow(build_edges, "a long, b long")
    )


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, key and fingerprint, with its group's representative as `first`."""
    simhash = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    hashed_docs = materialize_as_parquet(
        docs.select("doc_id", document_key().alias("doc"), simhash)
    )
    aggs = [F.min(doc_order_key("doc")).alias("first"), F.count("*").alias("rows")]
    fingerprints = materialize_as_parquet(hashed_docs.groupBy("fingerprint").agg(*aggs))
    members = with_connected_component(
        fingerprints, "fingerprint", find_hamming_edges(fingerprints, max_distance)
    )
    aggs = [F.min("first").alias("first"), F.sum("rows").alias("rows")]
    representatives = materialize_as_parquet(
        members.groupBy("component").agg(*aggs).filter(F.col("rows") > 1).drop("rows")
    )
    duplicates = materialize_as_parquet(
        lookup_join(
            members.select("fingerprint", "component"), representatives, "component"
        )
    )
    return lookup_join(hashed_docs, duplicates, "fingerprint", "left").withColumn(
        "first", F.coalesce("first", doc_order_key("doc"))
    )


def _expand_hamming_ball(entries: DataFrame, flip_masks: list[int]) -> DataFrame:
    """Emit each row once per bucket it probes. In each bucket pair, only the higher id probes."""
    exploded = entries.withColumn("flip", F.explode(F.lit(flip_masks)))
    neighbour = F.col("bucket").bitwiseXOR(F.col("flip"))
    return exploded.filter(neighbour <= F.col("bucket")).withColumn("bucket", neighbour)


def _tile_counts(entries: DataFrame, flip_masks: list[int]) -> DataFrame:
    """Compute the number of entry and lookup splits for skewed buckets and the buckets they probe."""
    skewed_buckets = (
        entries.groupBy("bucket").count().filter(F.col("count") > TILE_ROWS)
    )
    n_parts = F.ceil(F.col("count") / TILE_ROWS)
    entry_parts = F.max(F.when(F.col("flip") == 0, n_parts).otherwise(1))
    aggs = [entry_parts.alias("entry_parts"), F.sum(n_parts).alias("lookup_parts")]
    return materialize_as_parquet(
        _expand_hamming_ball(skewed_buckets, flip_masks).groupBy("bucket").agg(*aggs)
    )


def _assign_tiles(df: DataFrame, tile_counts: DataFrame) -> DataFrame:
    """Salt and replicate rows so each entry-lookup pair in a bucket shares exactly one `tile`."""
    df = df.join(tile_counts, "bucket", "left").fillna(
        1, ["entry_parts", "lookup_parts"]
    )

    def explode_salts(count_col: str, is_salted_side: Column) -> Column:
        salt = F.pmod(F.xxhash64("fingerprint"), F.col(count_col))
        all_salts = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.explode(F.when(is_salted_side, F.array(salt)).otherwise(all_salts))

    is_entry = F.col("is_entry")
    df = df.withColumn("row", explode_salts("entry_parts", is_entry))
    df = df.withColumn("column", explode_salts("lookup_parts", ~is_entry))
    tile = F.xxhash64("bucket", "row", "column")
    return df.select("fingerprint", "is_entry", tile.alias("tile"))


def _spanning_forest(table: pa.Table, max_distance: int) -> pa.Table:
    """Compare lookups with their tile's entries in bounded batches and return a spanning forest."""
    tiles = table["tile"].to_numpy()
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    is_entry = table["is_entry"].to_numpy()
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    entry_order = np.flatnonzero(is_entry)[np.argsort(tiles[is_entry])]
    starts = np.searchsorted(tiles[entry_order], tiles[~is_entry], "left")
    n_candidates = (
        np.searchsorted(tiles[entry_order], tiles[~is_entry], "right") - starts
    )
    entries = nodes[entry_order]
    lookups = nodes[~is_entry]

    roots = np.arange(len(distinct))
    batch_bounds = 1 + np.flatnonzero(
        np.diff(np.cumsum(n_candidates) // _PAIRS_AT_ONCE)
    )
    for batch in np.split(np.arange(len(n_candidates)), batch_bounds):
        counts = n_candidates[batch]
        offsets = np.repeat(starts[batch] - (np.cumsum(counts) - counts), counts)
        a = np.repeat(lookups[batch], counts)
        b = entries[offsets + np.arange(len(offsets))]
        is_match = np.bitwise_count(distinct[a] ^ distinct[b]) <= max_distance
        roots = _union_components(roots, a[is_match], b[is_match])
    is_non_root = roots != np.arange(len(roots))
    signed = distinct.view(np.int64)
    return pa.table({"a": signed[is_non_root], "b": signed[roots[is_non_root]]})


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of each (`a`, `b`) pair and return every node's updated root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    seeds = itertools.repeat(HASH_SEED)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, seeds), "<u8")
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
