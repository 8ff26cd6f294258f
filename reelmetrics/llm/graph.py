"""A hierarchical navigable small-world graph over one shard of unit vectors.

Every layer holds a sample of the layer below. A search walks greedily through
the small upper layers to a good entrance, then explores the bottom layer with a
beam. Inserts and searches run for many vectors at once on numpy arrays.
"""

from __future__ import annotations

import numpy as np

#: Neighbours a vector asks for when it enters, and at most keeps.
ASKED, KEPT = 12, 24
#: Beam width while building.
BUILD_BEAM = 48
#: Candidates that every search expands in one step.
EXPANDED = 4


def _beam_search(vectors, neighbours, queries, entrance, width):
    """The ``width`` nearest vectors found for each query: indexes (-1 where fewer) and cosines, best first."""
    n = len(queries)
    seen = np.zeros((n, len(vectors)), bool)
    rows = np.arange(n)[:, None]
    ids = np.full((n, width), -1)
    near = np.full((n, width), -np.inf)
    ids[:, 0], near[:, 0] = entrance, np.einsum("ij,ij->i", queries, vectors[entrance])
    seen[rows[:, 0], entrance] = True
    expanded = np.zeros((n, width), bool)
    while True:
        waiting = np.where(expanded | (ids < 0), -np.inf, near)
        step = np.argpartition(-waiting, min(EXPANDED, width) - 1, axis=1)[:, :EXPANDED]
        active = np.isfinite(np.take_along_axis(waiting, step, 1))
        alive = active.any(1)
        if not alive.any():
            return ids, near
        np.put_along_axis(expanded, step, np.take_along_axis(expanded, step, 1) | active, 1)
        r, s = rows[alive], step[alive]
        around = np.where(active[alive][:, :, None], neighbours[np.take_along_axis(ids[alive], s, 1)], -1).reshape(len(r), -1)
        around.sort(axis=1)
        new = (around >= 0) & ~seen[r, around]
        new[:, 1:] &= around[:, 1:] != around[:, :-1]
        seen[np.broadcast_to(r, around.shape)[new], around[new]] = True
        found = np.full(around.shape, -np.inf)
        at, _ = np.nonzero(new)
        found[new] = np.einsum("ij,ij->i", queries[r[at, 0]], vectors[around[new]])
        all_near = np.concatenate([near[alive], found], 1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
        near[alive] = np.take_along_axis(all_near, best, 1)
        ids[alive] = np.take_along_axis(np.concatenate([ids[alive], np.where(new, around, -1)], 1), best, 1)
        expanded[alive] = np.take_along_axis(np.concatenate([expanded[alive], np.zeros(around.shape, bool)], 1), best, 1)


def _spread(vectors: np.ndarray, center: np.ndarray, candidates: np.ndarray, most: int) -> list[int]:
    """Neighbours closer to ``center`` than to each other, then the closest others, up to ``most``."""
    candidates = candidates[np.argsort(-(vectors[candidates] @ center), kind="stable")]
    to_center = vectors[candidates] @ center
    between = vectors[candidates] @ vectors[candidates].T
    chosen: list[int] = []
    for i in range(len(candidates)):
        if len(chosen) == most:
            break
        if not chosen or between[i, chosen].max() < to_center[i]:
            chosen.append(i)
    rest = [i for i in range(len(candidates)) if i not in set(chosen)]
    return candidates[[*chosen, *rest[: most - len(chosen)]]].tolist()


class Graph:
    def __init__(self, vectors: np.ndarray, seed: int = 0):
        """``vectors``: one unit vector per row."""
        self.vectors = vectors
        level = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(vectors))) / np.log(ASKED)).astype(int)
        self.order = np.argsort(-level, kind="stable")
        self.layers: list[np.ndarray] = []
        for layer in range(level.max(initial=0), -1, -1):
            self._add_layer(self.order[: int((level >= layer).sum())])

    def _add_layer(self, members: np.ndarray) -> None:
        neighbours = np.full((len(self.vectors), KEPT), -1)
        entrance = self._enter(self.vectors[members], self.layers)
        # Entrances must already be in the layer; members of the layer above come first.
        present = 1
        while present < len(members):
            batch = members[present : present + max(8, present // 4)]
            place = entrance[present : present + len(batch)]
            inside = np.isin(place, members[:present])
            found, _ = _beam_search(self.vectors, neighbours, self.vectors[batch], np.where(inside, place, members[0]), BUILD_BEAM)
            asked: dict[int, list[int]] = {}
            for node, near in zip(batch.tolist(), found):
                # Members of one batch do not meet in the search, so they are offered to each other.
                close = batch[np.argsort(-(self.vectors[batch] @ self.vectors[node]))[: ASKED // 2]]
                options = np.unique(np.concatenate([near[near >= 0], close[close != node]]))
                chosen = _spread(self.vectors, self.vectors[node], options, ASKED)
                asked.setdefault(node, []).extend(chosen)
                for other in chosen:
                    asked.setdefault(other, []).append(node)
            for node, more in asked.items():
                options = np.unique([*neighbours[node][neighbours[node] >= 0].tolist(), *more])
                if len(options) > KEPT:
                    options = np.array(_spread(self.vectors, self.vectors[node], options, KEPT))
                neighbours[node] = -1
                neighbours[node, : len(options)] = options
            present += len(batch)
        self.layers.append(neighbours)

    def _enter(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        at = np.full(len(queries), self.order[0] if len(self.order) else 0)
        for neighbours in layers:
            at = _beam_search(self.vectors, neighbours, queries, at, 1)[0][:, 0]
        return at

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Indexes and cosines of the nearest vectors found with a beam of ``width``."""
        return _beam_search(self.vectors, self.layers[-1], queries, self._enter(queries, self.layers[:-1]), min(width, len(self.vectors)))
