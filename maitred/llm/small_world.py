"""A hierarchical navigable small-world graph over vectors, by inner product.

Vectors are put in random order.  Layer 0 holds all of them and each further layer the first
sixteenth of the one below, so a layer is a prefix and its links are one flat array of
places.  Each node has ``LINKS`` links that it chose itself and room for as many that others
made to it.  A search starts in the top layer and goes down; on each layer it keeps the best
``width`` nodes found and follows the links of those not yet followed.  Many searches run
side by side as array operations, and nodes are added in batches.

Inner products prefer long vectors.  One more component gives all stored vectors the same
length; it is zero in a query, so it changes no product with one.
"""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 96
#: Nodes whose links are followed in one step of a search.
STEP_NODES = 4
#: Marks for visited nodes held at once.
MARKS = 8 << 20


class SmallWorld:
    """The graph over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.random.default_rng(11).permutation(len(vectors))
        own = vectors[self.order].astype(np.float32)
        square = np.einsum("nd,nd->n", own, own)
        fill = np.sqrt(np.maximum(square.max(initial=0) - square, 0))
        self.vectors = np.concatenate([own, fill[:, None]], axis=1)
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(-(-sizes[-1] // LINKS))
        self.layers = [np.full((size, 2 * LINKS), -1, np.int32) for size in sizes]
        for layer in range(len(sizes) - 1, -1, -1):
            self._fill(layer)

    def _fill(self, layer: int) -> None:
        """Link all nodes of a layer, in batches that search what is linked already."""
        links = self.layers[layer]
        done, step = 0, 4 * LINKS
        while done < len(links):
            new = np.arange(done, min(len(links), done + step))
            own = self.vectors[new]
            near = own @ own.T
            np.fill_diagonal(near, -np.inf)
            found, score = np.broadcast_to(new, near.shape), near
            if done:
                old, old_score = self._search(own, layer, BUILD_WIDTH, done)
                found = np.concatenate([old, found], axis=1)
                score = np.concatenate([old_score, score], axis=1)
            found, score = best(found, score, BUILD_WIDTH)
            self._link(links, new, *self._spread(found, score))
            done, step = done + len(new), min(1024, 2 * step)

    def _spread(self, found: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Up to LINKS links for each row of candidates, nearest first; one that is nearer
        to a chosen link than to the node comes only after all others."""
        ahead = np.zeros(found.shape, bool)
        chosen = np.zeros(len(found), np.int64)
        for a in range(0, len(found), 256):
            own = self.vectors[found[a:a + 256]]
            among, limit = own @ own.transpose(0, 2, 1), score[a:a + 256]
            taken, count = ahead[a:a + 256], chosen[a:a + 256]
            for k in range(found.shape[1]):
                hidden = (taken[:, :k] & (among[:, k, :k] > limit[:, k, None])).any(axis=1)
                taken[:, k] = ~hidden & (count < LINKS) & np.isfinite(limit[:, k])
                count += taken[:, k]
        order = np.argsort(~ahead, axis=1, kind="stable")[:, :LINKS]
        return np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)

    def _link(self, links: np.ndarray, new: np.ndarray, found: np.ndarray,
              score: np.ndarray) -> None:
        """Store the links of new nodes, and the way back where it is among the nearest."""
        real = np.isfinite(score)
        links[new, :found.shape[1]] = np.where(real, found, -1)
        target, source, near = found[real], np.repeat(new, real.sum(axis=1)), score[real]
        held = np.unique(target)
        back = links[held, LINKS:]
        known = back >= 0
        near = np.concatenate([near, np.einsum(
            "nd,nd->n", self.vectors[np.repeat(held, known.sum(axis=1))],
            self.vectors[back[known]])])
        target = np.concatenate([target, np.repeat(held, known.sum(axis=1))])
        source = np.concatenate([source, back[known]])
        order = np.lexsort((-near, target))
        target, source = target[order], source[order]
        opens = np.flatnonzero(np.diff(target, prepend=-1))
        place = np.arange(len(target)) - np.repeat(opens, np.diff(np.append(opens, len(target))))
        kept = place < LINKS
        links[held, LINKS:] = -1
        links[target[kept], LINKS + place[kept]] = source[kept]

    def _search(self, queries: np.ndarray, layer: int, width: int,
                size: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``width`` of the first ``size`` nodes of a layer for each query, with
        their scores (minus infinity where fewer were found)."""
        at = np.zeros((len(queries), 1), np.int64)
        for above in range(len(self.layers) - 1, layer, -1):
            at = self._follow(queries, above, at, 2 * STEP_NODES, len(self.layers[above]))[0]
        # Places in the layer above that are not linked here yet can't be entered.
        at = np.where(at < size, at, 0)
        return self._follow(queries, layer, at, width, size)

    def _follow(self, queries: np.ndarray, layer: int, at: np.ndarray, width: int,
                size: int) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.zeros((len(queries), width), np.int64)
        scores = np.full((len(queries), width), -np.inf, np.float32)
        step = max(1, MARKS // size)
        for a in range(0, len(queries), step):
            part = slice(a, a + step)
            nodes[part], scores[part] = self._walk(queries[part], self.layers[layer], at[part],
                                                   width, size)
        return nodes, scores

    def _walk(self, queries: np.ndarray, links: np.ndarray, at: np.ndarray, width: int,
              size: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        nodes = np.zeros((n, width), np.int32)
        scores = np.full((n, width), -np.inf, np.float32)
        waiting = np.full((n, width), -np.inf, np.float32)  # scores of nodes to follow
        seen = np.full(n * size, -1, np.int32)
        live, row, flat = np.arange(n), np.repeat(np.arange(n), at.shape[1]), at.ravel()
        while len(live):
            # ``row`` counts in ``live``.  A node met twice in one step is kept once.
            key = live[row] * size + flat
            new = np.flatnonzero(seen[key] < 0)
            seen[key[new]] = new
            new = new[seen[key[new]] == new]
            row, flat = row[new], flat[new]
            near = np.einsum("nd,nd->n", self.vectors[flat], queries[live[row]])
            good = near > scores[live].min(axis=1)[row]
            row, flat, near = row[good], flat[good], near[good]
            count = np.bincount(row, minlength=len(live))
            if len(row):
                place = width + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                shape = len(live), width + int(count.max())
                all_nodes, all_scores = np.zeros(shape, np.int32), np.full(shape, -np.inf, np.float32)
                all_waiting = all_scores.copy()
                all_nodes[:, :width], all_scores[:, :width] = nodes[live], scores[live]
                all_waiting[:, :width] = waiting[live]
                all_nodes[row, place], all_scores[row, place] = flat, near
                all_waiting[row, place] = near
                top = np.argpartition(all_scores, shape[1] - width, axis=1)[:, -width:]
                nodes[live], scores[live], waiting[live] = (
                    np.take_along_axis(x, top, 1) for x in (all_nodes, all_scores, all_waiting))
            live = live[waiting[live].max(axis=1) > -np.inf]
            if len(live):
                own = waiting[live]
                pick = np.argpartition(own, width - STEP_NODES, axis=1)[:, -STEP_NODES:]
                real = np.take_along_axis(own, pick, 1) > -np.inf
                waiting[live[:, None], pick] = -np.inf
                row = np.repeat(np.nonzero(real)[0], links.shape[1])
                flat = links[np.take_along_axis(nodes[live], pick, 1)[real]].ravel()
                there = (flat >= 0) & (flat < size)
                row, flat = row[there], flat[there]
        return nodes, scores

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query, rows of the given vectors that are likely the nearest, and whether
        each place holds one."""
        queries = np.concatenate([queries.astype(np.float32),
                                  np.zeros((len(queries), 1), np.float32)], axis=1)
        found, scores = self._search(queries, 0, SEARCH_WIDTH, len(self.vectors))
        return self.order[found], np.isfinite(scores)


def best(found: np.ndarray, score: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest ``width`` scores of each row, in order."""
    if score.shape[1] > width:
        top = np.argpartition(-score, width, axis=1)[:, :width]
        found, score = np.take_along_axis(found, top, 1), np.take_along_axis(score, top, 1)
    order = np.argsort(-score, axis=1)
    return np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
