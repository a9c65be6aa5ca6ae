"""Construction and beam search of a robust-pruned directed graph over one shard's vectors.

Based on Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a Single Node"
(2019). Points are inserted in batches that grow with the graph, as in Manohar et al., "ParlayANN" (2024),
so that search and pruning can be vectorised across each batch with numpy.

The inner product is not a metric, so edges are chosen between points that encode each vector's direction and
log norm. This links high-norm vectors, which rank highest for most queries, and searches start from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tableferry.llm.arrays import concat_ranges, mark_run_starts

# A search uses the first nodes as entry points and expands a few nodes per step.
_NUM_ENTRY_POINTS = 32
_EXPANSIONS_PER_STEP = 4
_BATCH_GROWTH_RATE = 0.5
_SEARCHES_PER_BATCH = 128
_DISTANCES_PER_BATCH = 2**19
_SENTINEL_DISTANCE = 1e300


@dataclass(frozen=True)
class GraphParams:
    """Graph construction parameters.

    Each node keeps at most ``degree`` of the candidates found by a search with beam width ``build_beam``.
    A candidate is pruned if a selected neighbour is closer to it than the node is, by a factor of at least
    ``relaxation``.
    """

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2

    def __post_init__(self) -> None:
        if self.degree < 1 or self.build_beam < 1 or self.relaxation < 1:
            raise ValueError(
                "degree, build_beam and relaxation must each be at least 1"
            )


def get_insertion_order(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return indices with the highest-norm vectors first, as entry points, and the rest shuffled.

    Shuffling prevents a whole cluster from being inserted in one batch.
    """
    order = np.argsort(-_as_points(vectors)[:, -1], kind="stable")
    np.random.default_rng(seed).shuffle(order[_NUM_ENTRY_POINTS:])
    return order


def build_graph(vectors: np.ndarray, params: GraphParams) -> np.ndarray:
    """Return each node's out-neighbours, given distinct, non-zero ``vectors`` ordered by :func:`get_insertion_order`.

    Unused slots are padded with the node's own index. Every node is reachable from the entry points; the
    last slot is reserved for the edges that guarantee this.
    """
    points = _as_points(vectors)
    num_nodes = len(vectors)
    edges = np.repeat(
        np.arange(num_nodes, dtype=np.int32)[:, None], params.degree + 1, axis=1
    )
    num_inserted = 1
    while num_inserted < num_nodes:
        batch = np.arange(
            num_inserted,
            min(num_nodes, num_inserted + 1 + int(_BATCH_GROWTH_RATE * num_inserted)),
        )
        query_indices, candidates = _find_nearest_points(
            points[:num_inserted], edges, points[batch], params.build_beam
        )[1]
        _set_neighbours(points, edges, batch[query_indices], candidates, params)
        _add_reverse_edges(points, edges, batch, params)
        num_inserted += len(batch)
    _link_unreachable(points, edges, params.build_beam)
    return edges


def search_graph(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return the ``beam`` visited nodes with the largest inner products for each query, padded with -1."""
    scaled_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
    return _beam_search(
        vectors / np.abs(vectors).max(),
        np.zeros(len(vectors)),
        edges,
        scaled_queries,
        beam,
    )[0]


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select each node's neighbours from its row of ``candidates``. Both are padded with the node's own index.

    Candidates are selected nearest first. A candidate is occluded if a selected neighbour is at least as close
    to it as the node is. Occluded candidates that the relaxation allows are considered last, so that
    near-duplicates cannot fill the slots needed for long-range edges.
    """
    offsets = points[candidates] - points[nodes][:, None]
    rows = np.arange(len(nodes))
    gram = offsets @ offsets.transpose(0, 2, 1)
    sq_dist_to_node = np.einsum("ijj->ij", gram).copy()
    # Raising a candidate to ``deferred_priority`` ranks it after every candidate that is not yet occluded.
    priority = np.where(candidates == nodes[:, None], np.inf, sq_dist_to_node)
    deferred_priority = sq_dist_to_node + sq_dist_to_node.max() + 1
    selected = np.empty((len(nodes), params.degree), np.int32)
    for slot in range(params.degree):
        best = priority.argmin(axis=1)
        selected[:, slot] = np.where(
            priority[rows, best] < np.inf, candidates[rows, best], nodes
        )
        sq_dist_to_selected = (
            sq_dist_to_node
            + sq_dist_to_node[rows, best][:, None]
            - 2 * gram[rows, best]
        )
        np.maximum(
            priority,
            deferred_priority * (sq_dist_to_selected <= sq_dist_to_node),
            out=priority,
        )
        priority[params.relaxation**2 * sq_dist_to_selected <= sq_dist_to_node] = (
            priority[rows, best]
        ) = np.inf
    return selected


def _as_points(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return np.hstack((vectors / max_abs / norms, np.log(max_abs) + np.log(norms)))


def _find_nearest_points(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    return _beam_search(
        points, np.einsum("ij,ij->i", points, points) / 2, edges, queries, beam
    )


def _beam_search(
    points: np.ndarray,
    costs: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search for the nodes that minimise ``cost - dot(point, query)`` for each query.

    Returns the final beams and the (query index, node) pair of every expansion.
    """
    beams, expansions = [], []
    for start in range(0, len(queries), _SEARCHES_PER_BATCH):
        search = _BeamSearchBatch(
            points, costs, edges, queries[start : start + _SEARCHES_PER_BATCH], beam
        )
        expansions += [
            (start + query_indices, nodes) for query_indices, nodes in search.run()
        ]
        beams.append(search.found())
    return np.vstack(beams), np.hstack(expansions)


class _BeamSearchBatch:
    """A batch of greedy beam searches that run in lockstep.

    Each beam is a sorted row of doubles. The low bits of each value pack the node index and an expanded flag,
    so a single sort keeps the distance, node and flag together.
    """

    def __init__(
        self,
        points: np.ndarray,
        costs: np.ndarray,
        edges: np.ndarray,
        queries: np.ndarray,
        beam: int,
    ):
        self._points = points
        self._costs = costs
        self._edges = edges
        self._targets = queries
        self._low_bits = 2 ** (len(points).bit_length() + 1) - 1
        self._seen = np.zeros(len(queries) * len(points), bool)
        self._beams = np.full((len(queries), beam), _SENTINEL_DISTANCE)

    def run(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Expand the best unexpanded nodes until none remain, yielding each step's query indices and nodes."""
        active = np.arange(len(self._targets))
        self._offer(
            active,
            np.tile(
                np.arange(min(_NUM_ENTRY_POINTS, len(self._points))),
                (len(active), 1, 1),
            ),
        )
        while True:
            beams = self._beams[active]
            unexpanded = (beams.view(np.int64) & 1 == 0) & (beams < _SENTINEL_DISTANCE)
            if not (unfinished := unexpanded.any(axis=1)).any():
                return
            active = active[unfinished]
            unexpanded = unexpanded[unfinished]
            slots = np.argsort(~unexpanded, axis=1, kind="stable")[
                :, :_EXPANSIONS_PER_STEP
            ]
            is_new = np.take_along_axis(unexpanded, slots, axis=1)
            selected = active[:, None], np.where(is_new, slots, slots[:, :1])
            self._beams.view(np.int64)[selected] |= 1
            nodes = self._nodes(self._beams[selected])
            yield active[is_new.nonzero()[0]], nodes[is_new]
            self._offer(active, self._edges.take(nodes, axis=0))

    def found(self) -> np.ndarray:
        return np.where(self._beams < _SENTINEL_DISTANCE, self._nodes(self._beams), -1)

    def _nodes(self, beams: np.ndarray) -> np.ndarray:
        return (beams.view(np.int64) & self._low_bits) >> 1

    def _offer(self, active: np.ndarray, candidate_lists: np.ndarray) -> None:
        """Merge the unseen nodes in ``candidate_lists`` into each active beam."""
        seen_indices = candidate_lists + len(self._points) * active[:, None, None]
        unseen = np.empty(candidate_lists.shape, bool)
        for i in range(candidate_lists.shape[1]):
            unseen[:, i] = ~self._seen.take(seen_indices[:, i])
            self._seen[seen_indices[:, i]] = True
        nodes = candidate_lists.reshape(len(active), -1)
        products = self._points.take(nodes, axis=0) @ self._targets[active][:, :, None]
        packed_keys = (self._costs.take(nodes) - products[:, :, 0]).view(
            np.int64
        ) & ~self._low_bits | nodes << 1
        new_entries = np.where(
            unseen.reshape(nodes.shape),
            packed_keys.view(np.float64),
            _SENTINEL_DISTANCE,
        )
        self._beams[active] = np.sort(np.hstack((self._beams[active], new_entries)))[
            :, : self._beams.shape[1]
        ]


def _set_neighbours(
    points: np.ndarray,
    edges: np.ndarray,
    src_nodes: np.ndarray,
    dst_nodes: np.ndarray,
    params: GraphParams,
) -> None:
    """Prune the candidate edges from ``src_nodes`` to ``dst_nodes`` and overwrite each source's neighbours."""
    order = np.argsort(src_nodes, kind="stable")
    nodes, starts, counts = np.unique(
        src_nodes[order], return_index=True, return_counts=True
    )
    dst_nodes = dst_nodes[order]
    by_count = np.argsort(-counts, kind="stable")
    while len(by_count):
        width = counts[by_count[0]]
        batch, by_count = np.split(
            by_count,
            [max(1, _DISTANCES_PER_BATCH // (width * max(width, points.shape[1])))],
        )
        candidates = np.repeat(nodes[batch, None], width, axis=1)
        candidates[np.arange(width) < counts[batch, None]] = dst_nodes[
            concat_ranges(starts[batch], counts[batch])
        ]
        edges[nodes[batch], :-1] = robust_prune(
            points, nodes[batch], candidates, params
        )


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, params: GraphParams
) -> None:
    """Add edges back to each new node from its neighbours, pruning them together with the existing edges."""

    def get_out_edges(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, slots = np.nonzero(edges[nodes] != nodes[:, None])
        return nodes[rows], edges[nodes[rows], slots]

    new_nodes, neighbours = get_out_edges(batch)
    existing_src, existing_dst = get_out_edges(np.unique(neighbours))
    _set_neighbours(
        points,
        edges,
        np.concatenate((existing_src, neighbours)),
        np.concatenate((existing_dst, new_nodes)),
        params,
    )


def _link_unreachable(points: np.ndarray, edges: np.ndarray, beam: int) -> None:
    """Chain unreachable nodes from their nearest reachable node, since pruning can remove all of a node's in-edges."""
    reachable = np.zeros(len(points), bool)
    frontier = np.arange(min(_NUM_ENTRY_POINTS, len(points)))
    while len(frontier):
        reachable[frontier] = True
        frontier = np.unique(edges[frontier][~reachable[edges[frontier]]])
    if len(unreachable := np.flatnonzero(~reachable)):
        nearest = _find_nearest_points(points, edges, points[unreachable], beam)[0][
            :, 0
        ]
        order = np.argsort(nearest, kind="stable")
        nearest = nearest[order]
        unreachable = unreachable[order]
        edges[
            np.where(mark_run_starts(nearest), nearest, np.roll(unreachable, 1)), -1
        ] = unreachable
