"""Hierarchical navigable small-world graphs over the unit vectors of one shard.

Vectors come in random order. Layer 0 holds all of them, each layer above the first
sixteenth of the one below. In every layer a vector is linked to near vectors in
different directions. A search starts in the top layer, takes the best vector found
as its start one layer down, and in layer 0 keeps a beam of the nearest ones. Many
searches advance together, one hop at a time, so that the work is done on arrays.
"""

from __future__ import annotations

import numpy as np

LINKS, SHRINK, BUILD_BEAM = 24, 16, 48
#: Vectors that are inserted, or searched for, at a time.
AT_ONCE = 512


def _beam(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest vectors met by each query, and their similarities; the last vector is a dummy."""
    dummy = len(vectors) - 1
    ids = np.full((len(queries), width), dummy)
    near = np.full((len(queries), width), -np.inf, dtype=np.float32)
    seen = np.zeros((len(queries), len(vectors)), dtype=bool)
    seen[:, dummy] = True
    seen[np.arange(len(queries)), start] = True
    ids[:, 0], near[:, 0] = start, np.einsum("qd,qd->q", queries, vectors[start])
    open_ = near > -np.inf
    live = np.arange(len(queries))
    while len(live):
        best = np.where(open_[live], near[live], -np.inf).argmax(1)
        going = open_[live, best]
        live, best = live[going], best[going]
        open_[live, best] = False
        found = links[ids[live, best]]
        fresh = ~seen[live[:, None], found]
        seen[live[:, None], found] = True
        similar = np.where(fresh, np.einsum("qd,qmd->qm", queries[live], vectors[found]), -np.inf)
        similar = np.concatenate([near[live], similar], axis=1)
        keep = np.argpartition(-similar, width - 1, axis=1)[:, :width]
        near[live] = np.take_along_axis(similar, keep, 1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], found], axis=1), keep, 1)
        open_[live] = np.take_along_axis(np.concatenate([open_[live], fresh], axis=1), keep, 1)
    return ids, near


def _spread(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """At most LINKS of the candidates of each row: near ones first, none nearer to a chosen one than to the row's vector."""
    if len(ids) > 4 * AT_ONCE:
        return np.concatenate([_spread(vectors, ids[i:i + 4 * AT_ONCE], near[i:i + 4 * AT_ONCE]) for i in range(0, len(ids), 4 * AT_ONCE)])
    dummy = len(vectors) - 1
    order = np.argsort(-near, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    between = np.einsum("qid,qjd->qij", vectors[ids], vectors[ids])
    chosen = np.zeros(ids.shape, dtype=bool)
    for i in range(ids.shape[1]):
        blocked = (chosen & (between[:, i] > near[:, i, None])).any(1)
        chosen[:, i] = ~blocked & (ids[:, i] != dummy) & (chosen.sum(1) < LINKS)
    # Places left over go to the nearest of the others, which keeps dense groups connected.
    rank = np.argsort(~chosen * 2 + (ids == dummy), axis=1, kind="stable")[:, :LINKS]
    out = np.take_along_axis(ids, rank, 1)
    return np.pad(out, ((0, 0), (0, LINKS - out.shape[1])), constant_values=dummy)


def _insert(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, ids: np.ndarray, near: np.ndarray) -> None:
    """Link the ``new`` vectors to their candidates and back."""
    dummy = len(vectors) - 1
    links[new] = _spread(vectors, ids, near)
    source, target = np.repeat(new, LINKS), links[new].ravel()
    source, target = source[target != dummy], target[target != dummy]
    closeness = np.einsum("ed,ed->e", vectors[source], vectors[target])
    order = np.lexsort((-closeness, target))
    source, target, closeness = source[order], target[order], closeness[order]
    first = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]])) if len(target) else np.zeros(0, dtype=int)
    place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
    back = np.full((len(first), LINKS), dummy)
    row = np.repeat(np.arange(len(first)), np.diff([*first, len(target)]))
    back[row[place < LINKS], place[place < LINKS]] = source[place < LINKS]
    touched = target[first]
    ids = np.concatenate([links[touched], back], axis=1)
    ids[:, LINKS:][(back[:, :, None] == links[touched][:, None, :]).any(2)] = dummy
    similar = np.where(ids == dummy, -np.inf, np.einsum("qd,qmd->qm", vectors[touched], vectors[ids]))
    links[touched] = _spread(vectors, ids, similar)


class Graph:
    """A searchable graph over ``vectors``, unit rows in random order; ``layers`` are those of an earlier build."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = np.concatenate([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float32)
        if layers is not None:
            self.layers = layers
            return
        sizes = [len(vectors)]
        while sizes[-1] > SHRINK * 4:
            sizes.append(sizes[-1] // SHRINK)
        self.layers: list[np.ndarray] = []  # top first
        for size in reversed(sizes):
            self._add_layer(size)

    def _add_layer(self, size: int) -> None:
        dummy = len(self.vectors) - 1
        links = np.full((len(self.vectors), LINKS), dummy)
        done = 0
        while done < size:
            new = np.arange(done, min(size, max(LINKS, 2 * done), done + AT_ONCE))
            queries = self.vectors[new]
            among = queries @ queries.T
            np.fill_diagonal(among, -np.inf)
            ids, near = np.broadcast_to(new, among.shape), among
            if len(new) > BUILD_BEAM:
                keep = np.argpartition(-among, BUILD_BEAM - 1, axis=1)[:, :BUILD_BEAM]
                ids, near = np.take_along_axis(ids, keep, 1), np.take_along_axis(near, keep, 1)
            if done:
                start = self._descend(queries)
                found = _beam(self.vectors, links, queries, np.where(start < done, start, 0), BUILD_BEAM)
                ids, near = np.concatenate([ids, found[0]], axis=1), np.concatenate([near, found[1]], axis=1)
            _insert(self.vectors, links, new, np.where(near == -np.inf, dummy, ids), near)
            done = new[-1] + 1
        self.layers.append(links)

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """The best vector for each query that the finished upper layers lead to."""
        start = np.zeros(len(queries), dtype=int)
        for links in self.layers:
            ids, near = _beam(self.vectors, links, queries, start, 4)
            start = ids[np.arange(len(queries)), near.argmax(1)]
        return start

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of about the ``width`` nearest vectors of each query; unused places are -inf."""
        layers, self.layers = self.layers, self.layers[:-1]
        start = self._descend(queries)
        self.layers = layers
        return _beam(self.vectors, layers[-1], queries, start, width)
