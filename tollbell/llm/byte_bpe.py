"""Byte-level BPE encoding and decoding using a table of merge ranks.

A regex pre-tokenizes each text into pieces, and BPE merges are applied to each piece independently.
Long texts are split into overlapping chunks that are pre-tokenized in parallel. A chunk may start
mid-piece, but the pattern has no lookbehind, so once a chunk reaches a true piece boundary, all of
its later boundaries are also correct. Chunks are stitched together at that boundary.
"""

from __future__ import annotations

import base64
import bisect
import functools
import itertools
import os
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbell.llm.corpus import document_key, text_or_empty
from tollbell.llm.piece_merging import PieceEncoder
from tollbell.llm.tasks import map_partitions, iter_releasing_memory

# Pre-tokenization pattern used by the public 50k byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of trailing pieces in a chunk that may depend on the text that follows it.
_UNSTABLE_TAIL_PIECES = 3

_DECODE_BATCH_IDS = 1 << 17


def load_ranks(filename: str, directory: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a `.tiktoken` file in `directory` (default: `$TOKENIZER_DIR`)."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    pairs = (line.split() for line in lines if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def encode(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Tokenize each document, returning `doc_id` and token `ids`.

    `pattern` must match every character and contain no capturing groups or lookbehinds. Special
    tokens are not supported. Chunk and overlap sizes do not affect the result. Texts that fit in
    one chunk are encoded without a shuffle.

    Null and empty texts produce an empty array. Each input row produces one output row, even if
    its `doc_id` is null or duplicated. Ties in merge rank are resolved leftmost first. Empty input
    returns no rows. Other columns are ignored.
    """
    splitter = regex.compile(pattern)
    # By default, `regex` releases the GIL around every match, which doubles the cost.
    pretokenize = functools.partial(splitter.findall, concurrent=False)
    encoder_bc = docs_df.sparkSession.sparkContext.broadcast(PieceEncoder(ranks))
    doc_id_ddl = f"doc_id {docs_df.schema['doc_id'].dataType.simpleString()}"

    def encode_short_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        return encoder_bc.value.encode(
            (doc_id, pretokenize(text)) for doc_id, text in rows
        )

    def split_into_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, doc_key, text in rows:
            for start in range(0, len(text), chunk_chars):
                yield doc_id, doc_key, start, text[
                    start : start + chunk_chars + overlap_chars
                ]

    def find_piece_boundaries(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, doc_key, start, text, copies in rows:
            stable_pieces = pretokenize(text)[:-_UNSTABLE_TAIL_PIECES]
            bounds = np.cumsum([start, *map(len, stable_pieces)], dtype=np.int32)
            yield doc_id, doc_key, copies, start, text[:chunk_chars], bounds.tobytes()

    def stitch_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (doc_id, _, copies), chunks in itertools.groupby(rows, lambda row: row[:3]):
            *_, chunk_texts, packed_bounds = zip(*chunks)
            chunk_bounds = (array("i", packed) for packed in packed_bounds)
            yield (doc_id, copies), stitch_chunks(
                "".join(chunk_texts), chunk_bounds, splitter
            )

    def encode_long_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (doc_id, copies), ids in encoder_bc.value.encode(stitch_documents(rows)):
            yield from itertools.repeat((doc_id, ids), copies)

    texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
    is_long = F.length("text") > chunk_chars
    long_texts_df = texts_df.filter(is_long).select(
        "doc_id", document_key().alias("doc"), "text"
    )
    chunks_df = map_partitions(
        long_texts_df,
        split_into_chunks,
        f"{doc_id_ddl}, doc binary, start int, text string",
    )
    # The shuffle spreads chunks across tasks and deduplicates repeated rows so they're encoded once.
    deduped_df = chunks_df.groupBy(*chunks_df.columns).count()
    bounds_df = map_partitions(
        deduped_df,
        find_piece_boundaries,
        f"{doc_id_ddl}, doc binary, copies long, start int, text string, bounds binary",
    )
    sorted_df = bounds_df.repartition("doc").sortWithinPartitions("doc", "start")
    output_schema = f"{doc_id_ddl}, ids array<int>"
    short_encoded_df = map_partitions(
        texts_df.filter(~is_long), encode_short_texts, output_schema
    )
    return short_encoded_df.unionByName(
        map_partitions(sorted_df, encode_long_texts, output_schema)
    )


def decode(ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode token IDs to bytes; null if the array is null or contains a null or unknown ID.

    The result is binary rather than a string because a token can end mid-character.
    """
    token_by_id = {rank: token for token, rank in ranks.items()}
    vocab = pa.array(
        [token_by_id.get(rank) for rank in range(max(token_by_id) + 1)], pa.binary()
    )

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in iter_releasing_memory(batches):
            yield from decode_token_ids(id_lists, vocab)

    return decode_udf(ids)


def decode_token_ids(id_lists: pa.Array, vocab: pa.Array) -> Iterator[pa.Array]:
    """Decode each ID list to bytes, in slices because one batch can contain millions of IDs."""
    offsets = id_lists.offsets.to_numpy()
    split_points = np.flatnonzero(np.diff(offsets[:-1] // _DECODE_BATCH_IDS)) + 1
    for start, end in itertools.pairwise([0, *split_points, len(id_lists)]):
        flat_ids = id_lists.values[offsets[start] : offsets[end]]
        in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocab)))
        tokens = vocab.take(pc.if_else(in_range, flat_ids, None))
        token_lists = pa.ListArray.from_arrays(
            offsets[start : end + 1] - offsets[start], tokens
        )
        yield pc.if_else(
            id_lists[start:end].is_valid(), pc.binary_join(token_lists, b""), None
        )


def stitch_chunks(
    text: str, chunk_bounds: Iterable[Sequence[int]], splitter: regex.Pattern
) -> Iterator[str]:
    """Yield the pieces of `text` using the ascending boundary offsets found in each chunk.

    If the overlap is too short for adjacent chunks to share a boundary, the text is re-split until
    the boundaries align.
    """
    position = 0
    for bounds in chunk_bounds:
        while position < bounds[-1]:
            index = bisect.bisect_left(bounds, position)
            if bounds[index] == position:
                yield from (
                    text[start:end] for start, end in itertools.pairwise(bounds[index:])
                )
                position = bounds[-1]
            else:
                match = splitter.match(text, position)
                yield match[0]
                position = match.end()
    yield from splitter.findall(text, position)
