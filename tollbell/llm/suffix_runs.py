"""Front coding and longest common prefix (LCP) aware merging for sorted runs of byte strings.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (IPDPS 2020).
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence

import zstandard

# A run starts with the size of its header. For each entry, the header stores the LCP length with
# the previous key, the length of the remaining key bytes, and the payload length.
_SIZE_BYTES = 4
_HEADER_FORMAT = "<III"

# Sentinel LCP length for an exhausted run, which makes it lose every comparison.
_EXHAUSTED = -1

Entry = tuple[int, bytes, bytes]


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first `known` bytes already match."""
    end = min(len(a), len(b))
    if known == end or a[known] != b[known]:
        return known
    difference = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (difference.bit_length() + 7) // 8


def pack_run(entries: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Sort (key, payload) pairs and serialize them as a compressed, front-coded run."""
    lengths, data, prev_key = [], [], b""
    for key, payload in sorted(entries):
        lcp = common_prefix(prev_key, key)
        lengths.append(struct.pack(_HEADER_FORMAT, lcp, len(key) - lcp, len(payload)))
        data += (payload, key[lcp:])
        prev_key = key
    header = b"".join(lengths)
    return zstandard.compress(
        b"".join([len(header).to_bytes(_SIZE_BYTES), header, *data])
    )


def unpack_run(run: bytes) -> Iterator[Entry]:
    """Yield a packed run's entries in order, as (LCP length with the previous key, key, payload)."""
    data, key = zstandard.decompress(run), b""
    offset = _SIZE_BYTES + int.from_bytes(data[:_SIZE_BYTES])
    for lcp, suffix_len, payload_len in struct.iter_unpack(
        _HEADER_FORMAT, data[_SIZE_BYTES:offset]
    ):
        payload_end = offset + payload_len
        key = key[:lcp] + data[payload_end : payload_end + suffix_len]
        yield lcp, key, data[offset:payload_end]
        offset = payload_end + suffix_len


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge unpacked runs into a single sorted run using a loser tree.

    Each node stores the loser of its comparison and the loser's LCP length with the winner. Of two
    keys, the one with the longer LCP with the last emitted key is smaller. Bytes are compared only
    when the LCP lengths are equal, starting from that offset.
    """
    n_runs = len(runs)
    heads: list[Entry] = [(_EXHAUSTED, b"", b"")] * n_runs
    losers: list[int | None] = [None] * n_runs
    loser_lcps = [0] * n_runs

    def advance(candidate: int) -> tuple[int, int]:
        """Propagate a run's next key up the tree and return the winning run and its LCP length."""
        heads[candidate] = next(runs[candidate], (_EXHAUSTED, b"", b""))
        lcp = heads[candidate][0]
        node = (n_runs + candidate) >> 1
        while node:
            other, other_lcp = losers[node], loser_lcps[node]
            if other is None:
                losers[node], loser_lcps[node] = candidate, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], candidate, lcp = (
                    candidate,
                    lcp,
                    other,
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                key = heads[candidate][1]
                other_key = heads[other][1]
                loser_lcps[node] = pair_lcp = common_prefix(key, other_key, lcp)
                if other_key[pair_lcp : pair_lcp + 1] < key[pair_lcp : pair_lcp + 1]:
                    losers[node], candidate = candidate, other
            node >>= 1
        return candidate, lcp

    winner, lcp = 0, _EXHAUSTED
    for run_index in range(n_runs):
        winner, lcp = advance(run_index)
    while lcp != _EXHAUSTED:
        yield lcp, heads[winner][1], heads[winner][2]
        winner, lcp = advance(winner)
