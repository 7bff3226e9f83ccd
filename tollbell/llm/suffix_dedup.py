"""Exact substring deduplication using a distributed merge sort of suffixes.

The problem is described in Lee et al., "Deduplicating Training Data Makes Language Models Better"
(2022). Tasks sort their suffixes into front-coded runs, the runs are shuffled by bucket, and a loser
tree merges each bucket into its part of the suffix array, along with the longest common prefix (LCP)
lengths.

The suffix array is sparse, but the result is still exact. Each window of `min_bytes` selects an
anchor based only on its content (a minimizer), so identical windows select the same one. Only
suffixes at anchors are sorted, each with the context its windows cover on both sides. Suffixes can
match only if their leading bytes do, so they are bucketed by a hash of those bytes.

Skewed buckets are excluded from the sort. Identical chunks in those buckets are marked as duplicates
directly. The distinct chunks are then sorted again with anchors that leave a longer prefix to hash,
which spreads them over more buckets, until that prefix is the entire window.
"""

from __future__ import annotations

import bisect
import itertools
import math
import struct
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbell.llm.corpus import document_key, evaluate_once, text_or_empty
from tollbell.llm.suffix_runs import (
    Entry,
    common_prefix,
    merge_runs,
    pack_run,
    unpack_run,
)
from tollbell.llm.tasks import (
    arrow_schema,
    to_arrow_table,
    map_partitions,
    get_shuffle_partitions,
)
from tollbell.operators.skew import lookup_join
from tollbell.sources.scratch import materialize_as_parquet

# Anchors are chosen by a polynomial hash of up to this many bytes.
_ANCHOR_BYTES = 32
_HASH_BASE = 0x9E3779B1

# A bucket is skewed if it exceeds this multiple of the target size. Small inputs use a smaller
# target size, down to the minimum.
_SKEW_FACTOR = 4
_MIN_BUCKET_BYTES = 512 << 10

_SORTED_AT_ONCE_BYTES = 48 << 20
_WINDOWS_AT_ONCE = 1 << 16

# Header of a suffix's payload: document key, anchor position, and end of the periodic region it
# represents (0 if none). The text preceding the anchor follows the header.
_ORIGIN_FORMAT = "<16sII"
_ORIGIN_BYTES = struct.calcsize(_ORIGIN_FORMAT)

_SPANS_SCHEMA = "doc binary, start long, end long"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` (`start`, `end`) and `kept` bytes.

    A UTF-8 byte is removed if it is part of a substring of `min_bytes` that also occurs at any other
    position in the input, in the same document or another. All occurrences are removed, including
    overlapping ones. Spans are maximal, sorted and end-exclusive. `kept` is binary because a span
    boundary can split a character. Each merge task holds about `bucket_bytes` at a time.

    Null text is treated as empty, and long texts are not truncated. Every row counts as an
    occurrence and gets its own result, including duplicate rows and rows with a null id. Empty input
    returns no rows. Other columns are ignored.
    """
    data = text_or_empty().cast("binary").alias("data")
    texts = docs.select("doc_id", document_key().alias("doc"), data)
    eligible = texts.filter(F.length("data") >= min_bytes)
    chunks = eligible.select("doc", F.lit(0).cast("long").alias("start"), "data")
    spans = _merge_spans(_find_duplicate_spans(chunks, min_bytes, bucket_bytes))
    deduplicated = evaluate_once(
        F.col("data"), lambda text_bytes: _remove_spans(text_bytes, F.col("spans"))
    )
    return texts.join(materialize_as_parquet(spans), "doc", "left").select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.when(F.isnull("spans"), F.col("data")).otherwise(deduplicated).alias("kept"),
    )


@dataclass(frozen=True)
class _AnchorSplitter:
    """Splits texts into one chunk per anchor. Windows extend at least `core` bytes past their anchor."""

    window: int
    core: int
    buckets: int

    def pieces(self, texts: Iterable[tuple]) -> Iterator[tuple]:
        """Yield (bucket, doc, start, chunk, anchor offset in chunk, end of periodic region or 0)."""
        for doc, offset, data in texts:
            for chunk, group in itertools.groupby(
                self._cut(data), lambda item: item[0]
            ):
                # Periodic text produces consecutive identical chunks, so emit only the first.
                (_, start, anchor_offset), periodic_end = next(group), 0
                for _, repeat_start, _ in group:
                    periodic_end = offset + repeat_start + len(chunk)
                bucket = (
                    xxhash.xxh3_64_intdigest(
                        chunk[anchor_offset : anchor_offset + self.core]
                    )
                    % self.buckets
                )
                yield bucket, doc, offset + start, chunk, anchor_offset, periodic_end

    def _cut(self, data: bytes) -> Iterator[tuple[bytes, int, int]]:
        for block_start in range(0, len(data) - self.window + 1, _WINDOWS_AT_ONCE):
            block = data[block_start : block_start + _WINDOWS_AT_ONCE + self.window - 1]
            anchors = self._anchors(block)
            starts = [0, *((anchors[1:] != anchors[:-1]).nonzero()[0] + 1).tolist()]
            stops = [*starts[1:], len(anchors)]
            for start, stop, anchor in zip(starts, stops, anchors[starts].tolist()):
                yield block[
                    start : stop + self.window - 1
                ], block_start + start, anchor - start

    def _anchors(self, data: bytes) -> np.ndarray:
        """Return each window's leftmost minimum-hash position that leaves `core` bytes in the window."""
        hashes = np.frombuffer(data, np.uint8) * np.uint32(_HASH_BASE)
        hash_width = 1
        while 2 * hash_width <= min(self.core, _ANCHOR_BYTES):
            hashes = (
                hashes[:-hash_width] * pow(_HASH_BASE, hash_width, 1 << 32)
                + hashes[hash_width:]
            )
            hash_width *= 2
        n_positions = len(data) - self.core + 1
        minimizers = hashes[:n_positions].astype(np.uint64) << 32 | np.arange(
            n_positions, dtype=np.uint64
        )
        covered = 1
        n_candidates = self.window - self.core + 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        return minimizers.astype(np.uint32)


def _find_duplicate_spans(
    texts: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the windows occurring more than once."""
    span_dfs = []
    n_candidates = window + 1 - min(_ANCHOR_BYTES, math.ceil(window / 2))
    while True:
        splitter, skewed_buckets = _plan_buckets(
            texts, window, n_candidates, bucket_bytes
        )
        span_dfs.append(
            materialize_as_parquet(_sort_and_match(texts, splitter, skewed_buckets))
        )
        if not skewed_buckets:
            break
        spans, texts = _deduplicate_skewed_pieces(texts, splitter, skewed_buckets)
        span_dfs.append(spans)
        if n_candidates == 1:
            break
        n_candidates = max(1, n_candidates // 8)
    return reduce(DataFrame.unionByName, span_dfs)


def _plan_buckets(
    texts: DataFrame, window: int, n_candidates: int, bucket_bytes: int
) -> tuple[_AnchorSplitter, frozenset[int]]:
    """Return a splitter that chunks and buckets the texts, and the buckets that would be skewed."""
    # On average, a new anchor occurs every (n_candidates + 1) / 2 windows and copies one window.
    size = F.length("data").cast("long")
    estimated_bytes = size + (size - window) * (2 * window / (n_candidates + 1))
    total_bytes = texts.agg(F.sum(estimated_bytes)).first()[0] or 0
    balanced_bytes = max(
        _MIN_BUCKET_BYTES, total_bytes / (2 * get_shuffle_partitions(texts))
    )
    target_bytes = min(bucket_bytes, balanced_bytes)
    splitter = _AnchorSplitter(
        window, window + 1 - n_candidates, max(1, math.ceil(total_bytes / target_bytes))
    )

    def sum_bucket_bytes(rows: Iterator[tuple]) -> Iterable[tuple]:
        bucket_sizes = Counter()
        for bucket, _, _, chunk, _, _ in splitter.pieces(rows):
            bucket_sizes[bucket] += len(chunk)
        return bucket_sizes.items()

    bucket_sizes = (
        map_partitions(texts, sum_bucket_bytes, "bucket long, bytes long")
        .groupBy("bucket")
        .sum("bytes")
    )
    skewed_buckets = bucket_sizes.filter(
        F.col("sum(bytes)") > _SKEW_FACTOR * target_bytes
    )
    return splitter, frozenset(row.bucket for row in skewed_buckets.collect())


def _sort_and_match(
    texts: DataFrame, splitter: _AnchorSplitter, skewed_buckets: frozenset[int]
) -> DataFrame:
    """Return the duplicate spans whose anchors are not in a skewed bucket."""
    schema = arrow_schema(_SPANS_SCHEMA)

    def build_sorted_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
        suffixes, buffered_bytes = defaultdict(list), 0
        for bucket, doc, start, chunk, anchor_offset, periodic_end in splitter.pieces(
            rows
        ):
            if bucket not in skewed_buckets:
                origin = struct.pack(
                    _ORIGIN_FORMAT, doc, start + anchor_offset, periodic_end
                )
                suffixes[bucket].append(
                    (chunk[anchor_offset:], origin + chunk[:anchor_offset])
                )
                buffered_bytes += len(chunk)
            if buffered_bytes >= _SORTED_AT_ONCE_BYTES:
                yield from zip(suffixes, map(pack_run, suffixes.values()))
                suffixes, buffered_bytes = defaultdict(list), 0
        yield from zip(suffixes, map(pack_run, suffixes.values()))

    def merge_and_match(bucket: pa.Table) -> pa.Table:
        merged = merge_runs([unpack_run(run.as_py()) for run in bucket["run"]])
        return to_arrow_table(
            list(_find_anchor_matches(merged, splitter.window, splitter.core)), schema
        )

    runs = map_partitions(texts, build_sorted_runs, "bucket long, run binary")
    return runs.groupBy("bucket").applyInArrow(merge_and_match, _SPANS_SCHEMA)


def _find_anchor_matches(
    suffixes: Iterator[Entry], window: int, core: int
) -> Iterator[tuple]:
    """Yield the duplicate span around each anchor, given the sorted suffixes and their LCP lengths.

    Adjacent suffixes are merged into groups, longest LCP first. Each group is sorted by the reversed
    text preceding its anchors, so the longest match to the left is also an adjacent entry.
    """
    match_extents: dict[bytes, tuple[int, int]] = {}

    def merge_groups(smaller: list, larger: list, right_lcp: int) -> list:
        for member in smaller:
            index = bisect.bisect(larger, member)
            for neighbour in larger[max(index - 1, 0) : index + 1]:
                left_lcp = common_prefix(member[0], neighbour[0])
                if left_lcp + right_lcp >= window:
                    for origin in (member[1], neighbour[1]):
                        left, right = match_extents.get(origin, (0, 0))
                        match_extents[origin] = max(left, left_lcp), max(
                            right, right_lcp
                        )
            larger.insert(index, member)
        return larger

    stack, group = [], []
    for lcp, _, payload in itertools.chain(suffixes, [(0, b"", bytes(_ORIGIN_BYTES))]):
        while stack and stack[-1][0] >= lcp:
            right_lcp, prev_group = stack.pop()
            group = merge_groups(*sorted((prev_group, group), key=len), right_lcp)
        if lcp >= core:
            stack.append((lcp, group))
        origin, reversed_context = (
            payload[:_ORIGIN_BYTES],
            payload[: _ORIGIN_BYTES - 1 : -1],
        )
        group = [(reversed_context, origin)]
        doc, anchor, periodic_end = struct.unpack(_ORIGIN_FORMAT, origin)
        if periodic_end:
            yield doc, anchor - len(reversed_context), periodic_end

    for origin, (left, right) in match_extents.items():
        doc, anchor, _ = struct.unpack(_ORIGIN_FORMAT, origin)
        yield doc, anchor - left, anchor + right


def _deduplicate_skewed_pieces(
    texts: DataFrame, splitter: _AnchorSplitter, skewed_buckets: frozenset[int]
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the chunks in skewed buckets, returning the duplicate spans and distinct chunks."""

    def extract_skewed_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for bucket, doc, start, chunk, _, periodic_end in splitter.pieces(rows):
            if bucket in skewed_buckets:
                yield doc, start, periodic_end or start + len(chunk), chunk

    chunks = materialize_as_parquet(
        map_partitions(texts, extract_skewed_chunks, f"{_SPANS_SCHEMA}, data binary")
    )
    is_duplicate = F.sum(F.col("end") - F.col("start")) > F.length("data")
    first_occurrence = F.min(F.struct("doc", "start"))
    distinct_chunks = materialize_as_parquet(
        chunks.groupBy("data").agg(
            is_duplicate.alias("repeated"), first_occurrence.alias("first")
        )
    )
    digest = F.unhex(F.sha2("data", 256)).alias("data")
    duplicate_digests = distinct_chunks.filter("repeated").select(digest)
    spans = lookup_join(
        chunks.withColumn("data", digest), duplicate_digests, "data", "left_semi"
    )
    return spans.drop("data"), distinct_chunks.select("first.*", "data")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and return them as a sorted array per document."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.distinct().withColumn("is_new", F.col("start") > prev_max_end)
    numbered = flagged.withColumn("span", F.count_if("is_new").over(doc_window))
    bounds = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    merged = numbered.groupBy("doc", "span").agg(bounds.alias("bounds"))
    return merged.groupBy("doc").agg(
        F.sort_array(F.collect_list("bounds")).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    ends = F.array_append(spans["start"], F.length(data).cast("long"))
    # array_join only accepts strings. Casting to string and back preserves the bytes.
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")
