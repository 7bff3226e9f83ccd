"""Construction and beam search of the robust-pruned proximity graph for a single shard.

See Subramanya et al., "DiskANN" (NeurIPS 2019). Points are inserted in batches that double in size,
as in Manohar et al., "ParlayANN" (PPoPP 2024), so that searches can be vectorized with numpy. Points
are unit vectors in random order. Adjacency lists are stored one row per point, padded with `NO_EDGE`.
"""

from __future__ import annotations

import numpy as np

NO_EDGE = -1

_ENTRY_POINTS = 64
_EXPAND_BATCH_SIZE = 8
_INSERT_BATCH_SIZE = 256
_PRUNE_BATCH_SIZE = 128
_PAIRS_AT_ONCE = 1024

# Each beam candidate is packed into one integer so that a plain sort orders by distance. From high
# to low bits, it holds the distance, the point id plus one, and an unvisited flag.
_UNVISITED = 1
_EMPTY_SLOT = np.int64(np.float32(np.inf).view(np.int32)) << 32


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build adjacency lists with up to `degree` pruned edges per point, plus one to the next point.

    The extra edge makes every point reachable and lets searches escape near-duplicate clusters.
    """
    # Allocate twice the degree so reverse edges can accumulate between pruning passes.
    edges = np.full((len(points), 2 * degree), NO_EDGE, dtype=np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted, _INSERT_BATCH_SIZE), len(points)),
        )
        _, visited = beam_search(
            points[:num_inserted], edges, points[new_nodes], beam_width
        )
        edges[new_nodes, :degree] = robust_prune(
            points, new_nodes, visited, degree, alpha
        )
        _add_reverse_edges(points, edges, new_nodes, degree, alpha)
        num_inserted += len(new_nodes)
    nodes = np.arange(len(points), dtype=np.int32)
    return np.column_stack(
        [robust_prune(points, nodes, edges, degree, alpha), np.roll(nodes, -1)]
    )


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's `beam_width` nearest points found, nearest first, and its visited points."""
    # Each query has one flag per point, preceded by a sentinel slot that NO_EDGE maps to.
    stride = len(points) + 1
    query_offsets = np.arange(len(queries))[:, None] * stride + 1
    unseen = np.ones(len(queries) * stride, dtype=bool)
    unseen[query_offsets + NO_EDGE] = False
    beam = np.full((len(queries), beam_width), _EMPTY_SLOT)
    frontier = (query_offsets + np.arange(min(_ENTRY_POINTS, len(points)))).ravel()
    visited = []
    while True:
        new_indices = _sorted_unique(frontier.compress(unseen.take(frontier)))
        unseen[new_indices] = False
        query_indices = new_indices // stride
        point_ids = new_indices - query_offsets.take(query_indices)
        candidates = _pack_candidates(
            _dot_products(queries, query_indices, points, point_ids), point_ids
        )
        beam = np.sort(
            np.hstack(
                [
                    beam,
                    _to_padded_matrix(
                        candidates, query_indices, len(beam), _EMPTY_SLOT
                    ),
                ]
            )
        )[:, :beam_width]

        rows, columns = (beam & _UNVISITED).astype(bool).nonzero()
        if not len(rows):
            return _unpack_point_ids(beam), np.hstack(visited)
        should_expand = _positions_within_rows(rows, len(beam)) < _EXPAND_BATCH_SIZE
        rows = rows[should_expand]
        columns = columns[should_expand]
        beam[rows, columns] -= _UNVISITED
        expanded_ids = _unpack_point_ids(beam[rows, columns])
        visited.append(_to_padded_matrix(expanded_ids, rows, len(beam), NO_EDGE))
        frontier = (query_offsets[rows] + edges.take(expanded_ids, 0)).ravel()


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` directionally diverse neighbours for each node from its candidates.

    A candidate is pruned once a selected neighbour is `alpha` times closer to it than the node is.
    Candidates are selected nearest first, but those admitted only by the `alpha` relaxation go last.
    """
    selected = np.full((len(nodes), degree), NO_EDGE, dtype=np.int32)
    for start in range(0, len(nodes), _PRUNE_BATCH_SIZE):
        batch = slice(start, start + _PRUNE_BATCH_SIZE)
        candidate_ids = -np.sort(-candidates[batch], axis=1)
        candidate_ids = candidate_ids[
            :, : max(1, (candidate_ids != NO_EDGE).sum(axis=1).max())
        ]
        vectors = points.take(candidate_ids, 0)
        rows = np.arange(len(candidate_ids))
        cosines = vectors @ np.ascontiguousarray(vectors.mT)
        node_dist = _cosine_to_euclidean(np.vecdot(vectors, points[nodes[batch], None]))
        is_eligible = candidate_ids != NO_EDGE
        selected_dist = np.full(node_dist.shape, np.inf, dtype=np.float32)
        for slot in range(degree):
            # Unit vectors are at most 2 apart, so a penalty of 4 ranks a candidate after the rest.
            best_idx = np.where(
                is_eligible,
                np.where(selected_dist > node_dist, node_dist, node_dist + 4),
                np.inf,
            ).argmin(1)
            selected[batch, slot] = np.where(
                is_eligible[rows, best_idx], candidate_ids[rows, best_idx], NO_EDGE
            )
            selected_dist = np.minimum(
                selected_dist, _cosine_to_euclidean(cosines[rows, best_idx])
            )
            is_eligible &= alpha * selected_dist > node_dist
            is_eligible[rows, best_idx] = False
            if not is_eligible.any():
                break
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add edges back to `new_nodes` from their neighbours in place, pruning rows that overflow."""
    rows, columns = (edges[new_nodes] != NO_EDGE).nonzero()
    order = np.argsort(edges[new_nodes[rows], columns], kind="stable")
    sources = new_nodes[rows[order]]
    targets = edges[new_nodes[rows], columns][order]
    nodes, group_starts, counts = np.unique(
        targets, return_index=True, return_counts=True
    )
    out_degrees = (edges[nodes] != NO_EDGE).sum(axis=1)
    capacity = edges.shape[1]

    extended_edges = np.pad(
        edges[nodes], [(0, 0), (0, counts.max())], constant_values=NO_EDGE
    )
    positions = np.arange(len(sources)) + np.repeat(out_degrees - group_starts, counts)
    extended_edges[np.repeat(np.arange(len(nodes)), counts), positions] = sources
    overflows = out_degrees + counts > capacity
    edges[nodes] = np.where(overflows[:, None], NO_EDGE, extended_edges[:, :capacity])
    edges[nodes[overflows], :degree] = robust_prune(
        points, nodes[overflows], extended_edges[overflows], degree, alpha
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities between unit vectors to Euclidean distances."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _dot_products(
    a: np.ndarray, a_indices: np.ndarray, b: np.ndarray, b_indices: np.ndarray
) -> np.ndarray:
    """Compute dot products of the indexed row pairs, in batches that fit in the CPU cache."""
    products = np.empty(len(a_indices), dtype=np.float32)
    for start in range(0, len(products), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        products[batch] = np.vecdot(
            a.take(a_indices[batch], 0), b.take(b_indices[batch], 0)
        )
    return products


def _pack_candidates(cosines: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
    # Non-negative floats keep their sort order when reinterpreted as integers.
    distances = _cosine_to_euclidean(cosines).view(np.int32).astype(np.int64)
    return distances << 32 | (point_ids + 1) << 1 | _UNVISITED


def _unpack_point_ids(candidates: np.ndarray) -> np.ndarray:
    return (candidates.astype(np.int32) >> 1) - 1


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate an array of positive numbers."""
    values = np.sort(values)
    return values.compress(np.diff(values, prepend=0) > 0)


def _positions_within_rows(rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each entry's 0-based position within its row. `rows` must be sorted ascending."""
    return np.arange(len(rows)) - np.searchsorted(rows, np.arange(n_rows)).take(rows)


def _to_padded_matrix(
    values: np.ndarray, rows: np.ndarray, n_rows: int, fill_value: int
) -> np.ndarray:
    """Scatter `values` into the rows of a padded matrix. `rows` must be sorted ascending."""
    positions = _positions_within_rows(rows, n_rows)
    matrix = np.full(
        (n_rows, positions.max(initial=0) + 1), fill_value, dtype=values.dtype
    )
    matrix[rows, positions] = values
    return matrix
