"""Exact and fuzzy line-level deduplication across a corpus.

Each line emits its deletion variants as hashed join keys (Bocek, Hunt and Stiller, "Fast Similarity
Search in Large Dictionaries", 2007). A key encodes where the line was split, and each split deletes
zero or one character. Two lines are within k edits if and only if k splits can produce the same
segments from both. All lines sharing a key are therefore near-duplicates of one another, so each is
verified against only the earliest line instead of pairwise.
"""

from __future__ import annotations

import itertools
import os.path
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbell.llm.corpus import (
    WORD_PATTERN,
    document_key,
    evaluate_once,
    doc_order_key,
    unique_column_name,
)
from tollbell.llm.tasks import map_partitions
from tollbell.operators.joins import broadcast_if_small
from tollbell.operators.skew import lookup_join
from tollbell.sources.scratch import materialize_as_parquet

# Options for the first split: (characters deleted, whether it falls in the first half of the line).
_EDIT_KINDS = ((0, True), (0, False), (1, True), (1, False))

_KEYS_PER_ROW = 4_096


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove duplicate lines from `text` and record their line numbers in `removed_lines`.

    Lines are split on "\\n" and numbered from 0. A line is removed if any earlier line, ordered by
    `doc_id` and line number, is within `max_edits` code point insertions, deletions or
    substitutions, even if that earlier line is itself removed. Cost grows as line length to the
    power of `max_edits`, so values above 1 are only practical for short lines.

    Lines with no words are always kept, so null and empty texts are unchanged. Long lines are
    compared in full. Null ids sort last, and different texts sharing an id are ordered by hash.
    Rows with the same id and text are treated as one document and get the same result. Empty input
    returns no rows. Other columns are preserved, but an existing `removed_lines` is overwritten.
    """
    lines = materialize_as_parquet(_hash_lines(docs))
    aggregations = [
        F.min("place").alias("place"),
        F.count("*").alias("copies"),
        F.first("halves").alias("halves"),
    ]
    distinct_lines = materialize_as_parquet(lines.groupBy("digest").agg(*aggregations))

    # `spared` is the position of the one occurrence to keep; null removes every occurrence.
    duplicates = distinct_lines.filter(F.col("copies") > 1).select(
        "digest", F.col("place").alias("spared")
    )
    if max_edits:
        near_duplicates = _find_near_duplicate_lines(
            _find_candidate_lines(docs, distinct_lines, max_edits), max_edits
        )
        duplicates = duplicates.join(
            near_duplicates, "digest", "left_anti"
        ).unionByName(near_duplicates, True)
    removed = lookup_join(lines, materialize_as_parquet(duplicates), "digest")
    removed = removed.filter(~F.col("place").eqNullSafe(F.col("spared"))).select(
        "place.*"
    )
    removed_by_doc = materialize_as_parquet(
        removed.groupBy("doc").agg(F.sort_array(F.collect_set("number")).alias("n"))
    )

    join_key = unique_column_name(docs, "doc")
    annotated = docs.drop("removed_lines").withColumn(join_key, document_key())
    annotated = annotated.join(
        removed_by_doc.toDF(join_key, "removed_lines"), join_key, "left"
    ).drop(join_key)
    removed_lines = F.col("removed_lines")
    deduped_text = evaluate_once(
        F.split("text", "\n"),
        lambda doc_lines: _join_remaining_lines(doc_lines, removed_lines),
    )
    return annotated.withColumns(
        {
            "text": F.when(removed_lines.isNull(), F.col("text")).otherwise(
                deduped_text
            ),
            "removed_lines": F.coalesce(removed_lines, F.array()),
        }
    )


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most `max_edits`, in time linear in string length."""
    if a == b or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = len(os.path.commonprefix([a, b]))
    offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in offsets
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each line's position, digest, and a hash of the unedited half for each edit kind."""
    keyed_docs = docs.select("doc_id", document_key().alias("doc"), "text")
    lines = keyed_docs.select(
        "*", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    half_hashes = []
    for num_deleted, in_first_half in _EDIT_KINDS:
        remaining_len = F.length("line") - num_deleted
        midpoint = F.shiftright(remaining_len, 1)
        unedited_half = (
            F.right("line", remaining_len - midpoint)
            if in_first_half
            else F.left("line", midpoint + 1)
        )
        half_hashes.append(
            F.xxhash64(remaining_len, F.lit(in_first_half), unedited_half)
        )
    return lines.filter(F.col("line").rlike(WORD_PATTERN.removesuffix("+"))).select(
        doc_order_key("doc", "number").alias("place"),
        F.unhex(F.md5("line")).alias("digest"),
        F.array(*half_hashes).alias("halves"),
    )


def _find_candidate_lines(
    docs: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return distinct lines that may share a variant with another, with their text and edit kinds.

    A single edit leaves half of the line intact. If no other line shares that half, none can share
    the corresponding variants, so they can be pruned without losing matches. `rank` orders the
    lines by first occurrence.
    """
    edit_kinds = distinct_lines.select(
        "digest", F.posexplode("halves").alias("cut", "half")
    )
    if max_edits == 1:
        deletion_count = F.lit([num_deleted for num_deleted, _ in _EDIT_KINDS])[
            F.col("cut")
        ]
        half_matches = edit_kinds.groupBy("half").agg(
            ((F.count("*") > 1) & (F.max(deletion_count) > 0)).alias("met")
        )
        shared_halves = materialize_as_parquet(
            half_matches.filter("met").select("half")
        )
        edit_kinds = lookup_join(edit_kinds, shared_halves, "half", "left_semi")
    candidates = materialize_as_parquet(
        edit_kinds.groupBy("digest").agg(F.collect_list("cut").alias("cuts"))
    )
    candidates = distinct_lines.join(broadcast_if_small(candidates), "digest")
    entries = F.collect_list(F.struct("place", "digest", "cuts")).alias("entries")
    candidates_by_doc = materialize_as_parquet(
        candidates.groupBy(F.col("place.doc").alias("doc")).agg(entries)
    )

    def add_line_text(doc_lines: Column) -> Column:
        return F.transform(
            "entries",
            lambda entry: entry.withField("line", doc_lines[entry["place"]["number"]]),
        )

    texts = docs.select(document_key().alias("doc"), "text")
    texts = texts.join(
        broadcast_if_small(candidates_by_doc.select("doc")), "doc", "left_semi"
    )
    candidate_lines = texts.join(candidates_by_doc, "doc").select(
        F.inline(evaluate_once(F.split("text", "\n"), add_line_text))
    )
    sorted_lines = candidate_lines.distinct().orderBy("place")
    return materialize_as_parquet(
        sorted_lines.withColumn("rank", F.monotonically_increasing_id()).drop("place")
    )


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the digests of lines within `max_edits` of an earlier, non-identical line."""

    def generate_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
        for rank, line, edit_kinds in rows:
            for num_deleted, in_first_half in map(_EDIT_KINDS.__getitem__, edit_kinds):
                positions = range(len(line) - num_deleted + 1)
                midpoint = (len(line) - num_deleted) // 2
                half_positions = (
                    positions[: midpoint + 1]
                    if in_first_half
                    else positions[midpoint + 1 :]
                )
                keys = _variant_keys(line, num_deleted, half_positions, max_edits)
                while key_batch := list(itertools.islice(keys, _KEYS_PER_ROW)):
                    yield rank, key_batch

    @F.arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        pairs = zip(lines.to_pylist(), other_lines.to_pylist())
        return pa.array(
            [is_within_edit_distance(a, b, max_edits) for a, b in pairs], pa.bool_()
        )

    key_batches = map_partitions(
        candidates.select("rank", "line", "cuts"),
        generate_keys,
        "rank long, keys array<long>",
    )
    variants = materialize_as_parquet(key_batches).select(
        "rank", F.explode("keys").alias("key")
    )
    rank_bounds = [F.min("rank").alias("earliest"), F.max("rank").alias("latest")]
    shared_keys = (
        variants.groupBy("key")
        .agg(*rank_bounds)
        .filter(F.col("earliest") < F.col("latest"))
    )
    pairs = lookup_join(variants, materialize_as_parquet(shared_keys), "key")
    pairs = (
        pairs.filter(F.col("earliest") < F.col("rank"))
        .select("rank", "earliest")
        .distinct()
    )
    earlier_lines = candidates.select(
        F.col("rank").alias("earliest"), F.col("line").alias("other")
    )
    line_pairs = pairs.join(earlier_lines, "earliest").join(candidates, "rank")
    return materialize_as_parquet(
        line_pairs.filter(is_near_duplicate("line", "other"))
        .select("digest")
        .distinct()
    )


def _variant_keys(
    line: str, num_deleted: int, positions: range, num_splits: int, seed: int = 0
) -> Iterator[int]:
    """Yield a hash for each variant with `num_splits` splits, the first at one of `positions`."""
    if not positions:
        return
    prefix_hashes = _prefix_hashes(line, positions, seed)
    if num_splits == 1:
        remaining_len = len(line) - num_deleted
        suffix_hashes = _prefix_hashes(
            line[::-1],
            range(remaining_len - positions[-1], remaining_len - positions[0] + 1),
            1,
        )
        yield from (
            (prefix_hash ^ suffix_hash) - (1 << 63)
            for prefix_hash, suffix_hash in zip(prefix_hashes, reversed(suffix_hashes))
        )
        return
    for position, prefix_hash in zip(positions, prefix_hashes):
        suffix = line[position + num_deleted :]
        for next_deleted in (0, 1):
            yield from _variant_keys(
                suffix,
                next_deleted,
                range(len(suffix) - next_deleted + 1),
                num_splits - 1,
                prefix_hash,
            )


def _prefix_hashes(text: str, lengths: range, seed: int) -> list[int]:
    """Incrementally hash the prefixes of `text` with the given consecutive lengths."""
    hasher = xxhash.xxh64(text[: lengths[0]].encode(), seed)
    hashes = [hasher.intdigest()]
    for character in text[lengths[0] : lengths[-1]]:
        hasher.update(character.encode())
        hashes.append(hasher.intdigest())
    return hashes


def _join_remaining_lines(lines: Column, removed_indices: Column) -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")
