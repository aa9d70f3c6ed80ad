"""Hierarchical navigable small world (HNSW) graph for a single shard.

See Malkov and Yashunin (2018), "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs". Nodes are numbered from the highest level down, so each
layer contains a prefix of the nodes and is stored as one 2D adjacency array. Searches and
insertions are vectorized, advancing a whole batch one step at a time. Each step expands a fixed
fraction of the beam, so a wider beam does not need more steps.
"""

from dataclasses import dataclass

import numpy as np

from pulsefold.llm.batches import lengths_to_segment_ids, ranges, find_run_starts

NO_NODE = -1

_BATCH_SIZE = 256
_STEPS_PER_BEAM = 12
_TRIAL_QUERIES, _TRIAL_NEIGHBOURS = 128, 5
_ROUNDING_TOLERANCE = 1e-6

# Each candidate is packed into one integer that sorts by distance: the distance bits, the node id,
# and a flag that is set until the node is expanded. An empty slot sorts last and holds `NO_NODE`.
_UNEXPANDED_FLAG = 1
_EMPTY_SLOT = np.int64(2**63 - 2)


@dataclass(frozen=True)
class Graph:
    """Unit `vectors` and the adjacency array of each layer, ordered from the bottom up."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from unit vectors, which must be in random order.

        Each layer is `degree` times smaller than the one below. A node has up to `degree`
        neighbours per layer, and twice as many in the bottom layer.
        """
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while (size := len(layers[-1]) // degree) > 1:
            layers.append(np.full((size, degree), NO_NODE, np.int32))
        graph = cls(vectors, layers)
        for start in range(0, len(vectors), _BATCH_SIZE):
            graph._insert(
                np.arange(start, min(start + _BATCH_SIZE, len(vectors))), degree, beam
            )
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest nodes found for each unit vector, padded with `NO_NODE`."""
        entry_points = np.zeros((len(queries), 1), np.intp)
        for layer in self.layers[:0:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1)
        return self._search_layer(self.layers[0], queries, entry_points, beam)

    def beam_for(self, target_recall: float, min_beam: int) -> int:
        """Increase the beam width from `min_beam` until searches reach `target_recall`.

        The last few nodes are held out and used as queries, simulating queries from other shards.
        Tuning also stops when recall plateaus, since the remaining neighbours are then unreachable.
        """
        size = len(self.vectors) - _TRIAL_QUERIES
        if size <= max(min_beam, _TRIAL_QUERIES):
            return min_beam
        queries = self.vectors[size:]
        base_layer = self.layers[0][:size]
        pruned_layer = np.where(base_layer < size, base_layer, NO_NODE)
        subgraph = Graph(self.vectors[:size], [pruned_layer, *self.layers[1:]])
        kth_score = np.partition(queries @ subgraph.vectors.T, -_TRIAL_NEIGHBOURS)[
            :, [-_TRIAL_NEIGHBOURS]
        ]

        def measure_recall(beam: int) -> float:
            nearest = subgraph.search(queries, beam)[:, :_TRIAL_NEIGHBOURS]
            hits = (
                subgraph._similarity(queries, nearest)
                >= kth_score - _ROUNDING_TOLERANCE
            )
            return hits.sum() / (_TRIAL_QUERIES * _TRIAL_NEIGHBOURS)

        beam, recall = min_beam, measure_recall(min_beam)
        while (
            recall < target_recall
            and (new_recall := measure_recall(new_beam := beam + beam // 2 + 1))
            > recall
        ):
            beam, recall = new_beam, new_recall
        return beam

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        queries = self.vectors[new_nodes]
        nearest = np.full((len(new_nodes), 1), 0 if new_nodes[0] else NO_NODE)
        for layer in reversed(self.layers):
            nodes = new_nodes[new_nodes < len(layer)]
            nearest = self._search_layer(
                layer, queries, nearest[:, :1], beam if len(nodes) else 1
            )
            if len(nodes):
                # Nodes in this batch are not reachable yet, so add them as candidates explicitly.
                vectors = self.vectors[nodes]
                batch_peers = nodes[
                    np.argsort(-(vectors @ vectors.T), axis=1)[:, : degree + 1]
                ]
                batch_peers[batch_peers == nodes[:, None]] = NO_NODE
                neighbours = self._select(
                    nodes, np.hstack([nearest[: len(nodes)], batch_peers]), degree
                )
                self._connect(layer, nodes, neighbours)

    def _similarity(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, products)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Beam-search one layer until each query's `beam` nearest nodes have all been expanded."""
        beams = np.full((len(queries), beam), _EMPTY_SLOT)
        beams[:, :1] = self._candidates(queries, entry_points)
        # The extra last column is a sentinel, indexed by `NO_NODE`.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        step_size = max(1, beam // _STEPS_PER_BEAM)
        visited[active[:, None], entry_points] = True
        while len(active := active[(beams[active] & _UNEXPANDED_FLAG).any(axis=1)]):
            pool = beams[active]
            row_starts = active[:, None] * visited.shape[1]
            nearest = np.sort(np.where(pool & _UNEXPANDED_FLAG, pool, _EMPTY_SLOT))[
                :, :step_size
            ]
            np.bitwise_and(
                pool, ~_UNEXPANDED_FLAG, out=pool, where=pool <= nearest[:, -1:]
            )
            frontier = _unpack_node_ids(
                np.where(nearest == _EMPTY_SLOT, nearest[:, :1], nearest)
            )
            neighbours = layer.take(frontier, axis=0).reshape(len(active), -1)
            neighbours = _deduplicate_nodes(
                np.where(visited.take(row_starts + neighbours), NO_NODE, neighbours)
            )
            visited.put(row_starts + neighbours, True)
            merged = np.hstack([pool, self._candidates(queries[active], neighbours)])
            beams[active] = np.sort(merged)[:, :beam]
        return _unpack_node_ids(beams)

    def _candidates(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        distances = np.abs(1 - self._similarity(queries, nodes), dtype=np.float32)
        packed = distances.view(np.int32).astype(np.int64) << 32 | (
            nodes << 1 | _UNEXPANDED_FLAG
        )
        return np.where(nodes == NO_NODE, _EMPTY_SLOT, packed)

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select the nearest candidates, pruning any closer to a selected one than to the node."""
        scores = self._similarity(self.vectors[nodes], candidates)
        vectors = self.vectors.take(candidates, axis=0)
        rows = np.arange(len(nodes))
        selected = np.full((len(nodes), max_degree), NO_NODE, np.int32)
        for slot in range(max_degree):
            best = scores.argmax(axis=1)
            has_candidate = scores[rows, best] > -np.inf
            selected[has_candidate, slot] = candidates[rows, best][has_candidate]
            scores[(vectors @ vectors[rows, best][:, :, None])[:, :, 0] > scores] = (
                -np.inf
            )
            scores[rows, best] = -np.inf
        return selected

    def _connect(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add bidirectional edges, then prune any node that exceeds the layer's maximum degree."""
        row, column = np.nonzero(neighbours != NO_NODE)
        src = nodes[row]
        dst = neighbours[row, column].astype(np.intp)
        edges = np.unique(
            np.concatenate([src * len(layer) + dst, dst * len(layer) + src])
        )
        sources, targets = np.divmod(edges, len(layer))
        run_starts = find_run_starts(sources)
        updated_nodes = sources[run_starts]
        n_added = np.diff(run_starts, append=len(edges))
        max_degree = layer.shape[1]
        n_existing = (layer[updated_nodes] != NO_NODE).sum(axis=1)
        adjacency = np.full(
            (len(updated_nodes), max_degree + n_added.max(initial=0)), NO_NODE, np.int32
        )
        adjacency[:, :max_degree] = layer[updated_nodes]
        adjacency[lengths_to_segment_ids(n_added), ranges(n_existing, n_added)] = (
            targets
        )
        overflow_rows = np.flatnonzero(n_existing + n_added > max_degree)
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            batch = overflow_rows[start : start + _BATCH_SIZE]
            candidates = adjacency[batch, : (n_existing + n_added)[batch].max()]
            adjacency[batch, :max_degree] = self._select(
                updated_nodes[batch], candidates, max_degree
            )
        layer[updated_nodes] = adjacency[:, :max_degree]


def _unpack_node_ids(candidates: np.ndarray) -> np.ndarray:
    return candidates.astype(np.int32) >> 1


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    """Deduplicate the nodes in each row, and drop columns that contain only `NO_NODE`."""
    nodes = np.sort(nodes)
    nodes[:, :-1][nodes[:, :-1] == nodes[:, 1:]] = NO_NODE
    nodes = np.sort(nodes)
    return nodes[:, (nodes.max(axis=0) == NO_NODE).sum() :]
