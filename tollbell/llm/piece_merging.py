"""Batched merge step of byte-level BPE, applied to pre-tokenized pieces.

A piece that is already in the vocabulary is emitted as one token. Otherwise, the lowest-ranked
adjacent pair is merged repeatedly until no pair forms a token. Pieces are deduplicated within each
batch, and merging is vectorized across short pieces.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Label = TypeVar("Label")

_PIECES_AT_ONCE = 1 << 17
_TEXT_BATCH_SIZE = 1 << 13

# Vectorized merging is quadratic in piece length, so longer pieces are merged with a heap.
_SHORT_PIECE_BYTES = 64

# Sentinel rank for a pair that is not in the vocabulary. As a token id, it marks the end of a piece.
_NO_TOKEN = np.iinfo(np.int32).max


class PieceEncoder:
    """BPE encoder with a precomputed rank for every mergeable token pair in the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = dict(ranks)
        self._tokens = pa.array(list(ranks), pa.binary())
        self._token_ids = np.array(list(ranks.values()), np.int32)
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        # Append a sentinel so binary search always returns an in-bounds index.
        pairs, pair_ranks = zip(*merges, (np.iinfo(np.int64).max, _NO_TOKEN))
        self._pairs = np.array(pairs)
        self._pair_ranks = np.array(pair_ranks, np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._byte_pair_ranks = self._rank_of(self._byte_ids[:, None], self._byte_ids)

    def encode(
        self, texts: Iterable[tuple[Label, Iterable[str]]]
    ) -> Iterator[tuple[Label, np.ndarray]]:
        """Yield `(label, token_ids)` for each `(label, pieces)` pair, in input order."""
        labels, batch, num_pieces = [], [], 0
        for label, pieces in texts:
            labels.append(label)
            batch.append(pa.array(pieces, pa.binary()))
            num_pieces += len(batch[-1])
            if num_pieces >= _PIECES_AT_ONCE or len(batch) >= _TEXT_BATCH_SIZE:
                yield from zip(labels, self._encode_batch(batch))
                labels, batch, num_pieces = [], [], 0
        if batch:
            yield from zip(labels, self._encode_batch(batch))

    def _encode_batch(self, texts: list[pa.Array]) -> Iterator[np.ndarray]:
        pieces = pa.concat_arrays(texts).dictionary_encode()
        merged = self._merge(pieces.dictionary).take(pieces.indices)
        text_offsets = merged.offsets.to_numpy()[np.cumsum([0, *map(len, texts)])]
        ids = merged.values.to_numpy()
        return (
            ids[start:end].copy() for start, end in itertools.pairwise(text_offsets)
        )

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece."""
        vocab_idx = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_short = pc.binary_length(pieces).to_numpy() <= _SHORT_PIECE_BYTES
        single_token_idx = np.flatnonzero(vocab_idx >= 0)
        short_idx, long_idx = (
            np.flatnonzero((vocab_idx < 0) & mask) for mask in (is_short, ~is_short)
        )
        long_piece_ids = [
            merge_piece(piece, self._ranks)
            for piece in pieces.take(long_idx).to_pylist()
        ]
        piece_indices, id_lists = zip(
            (
                single_token_idx,
                _to_list_array(self._token_ids[vocab_idx[single_token_idx], None]),
            ),
            (long_idx, pa.array(long_piece_ids, pa.list_(pa.int32()))),
            *(
                (short_idx[rows], _to_list_array(ids))
                for rows, ids in self._in_step(pieces.take(short_idx))
            ),
        )
        return pa.concat_arrays(id_lists).take(
            np.argsort(np.concatenate(piece_indices))
        )

    def _in_step(self, pieces: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run vectorized merges, yielding piece indices and token ids grouped by final token count.

        A matrix holds the pieces that currently have `width` tokens. Each iteration merges one pair
        per row, shrinking it by one column, and pieces with that byte length are then appended.
        """
        lengths = pc.binary_length(pieces).to_numpy()
        data = np.frombuffer(b"".join(pieces.to_numpy(zero_copy_only=False)), np.uint8)
        starts = np.cumsum(lengths) - lengths
        max_length = lengths.max(initial=0)
        piece_indices = np.empty(0, np.int64)
        ids = ranks = np.empty((0, max_length + 1), np.int32)
        for width in range(max_length, -1, -1):
            new_indices = np.flatnonzero(lengths == width)
            raw_bytes = data[starts[new_indices, None] + np.arange(width)]
            pair_ranks = self._byte_pair_ranks[raw_bytes[:, :-1], raw_bytes[:, 1:]]
            piece_indices = np.concatenate([piece_indices, new_indices])
            ids, ranks = _pad_and_stack(ids, self._byte_ids[raw_bytes]), _pad_and_stack(
                ranks, pair_ranks
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ranks)), merge_pos]
            can_merge = min_ranks != _NO_TOKEN
            yield piece_indices[~can_merge], ids[~can_merge, :-1]

            keep_mask = can_merge[:, None] & (
                np.arange(width + 1) != merge_pos[:, None] + 1
            )
            piece_indices, merge_pos, min_ranks = (
                piece_indices[can_merge],
                merge_pos[can_merge],
                min_ranks[can_merge],
            )
            ids, ranks = (
                matrix[keep_mask].reshape(len(piece_indices), width)
                for matrix in (ids, ranks)
            )
            rows = np.arange(len(piece_indices))
            ids[rows, merge_pos] = min_ranks
            ranks[rows, merge_pos] = self._rank_of(min_ranks, ids[rows, merge_pos + 1])
            # At position 0, index -1 wraps around to the end sentinel, which never merges.
            ranks[rows, merge_pos - 1] = self._rank_of(
                ids[rows, merge_pos - 1], min_ranks
            )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_TOKEN
        )


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair until no pair forms a token, in O(n log n) time."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Tokens form a doubly linked list indexed by start offset; an end of 0 marks a deleted entry.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        prev_start = prev_starts[start]
        next_end = ends[end]
        if start and (rank := get_rank(piece[prev_start:end])) is not None:
            heapq.heappush(heap, (rank, prev_start, start, end))
        if next_end and (rank := get_rank(piece[start:next_end])) is not None:
            heapq.heappush(heap, (rank, start, end, next_end))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _pad_and_stack(matrix: np.ndarray, new_rows: np.ndarray) -> np.ndarray:
    """Return `matrix` with `new_rows` appended, right-padded with `_NO_TOKEN`."""
    padded = np.full((len(new_rows), matrix.shape[1]), _NO_TOKEN, np.int32)
    padded[:, : new_rows.shape[1]] = new_rows
    return np.vstack([matrix, padded])


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
