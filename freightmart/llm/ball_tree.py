"""Exact maximum inner product search over one shard of integer vectors, using branch and bound on a ball tree.

See Ram and Gray, "Maximum Inner-Product Search Using Cone Trees" (2012): for a query q, the score of any vector
in a ball with centre c and radius r is at most dot(q, c) + r|q|.
"""

import heapq
from itertools import count

import numpy as np

NO_SCORE = -(2**63 - 1)
_LEAF_SIZE = 256
_ROUNDING_TOLERANCE = 1e-9


class Ball:
    """A ball tree node that bounds a subset of matrix rows. Children are built lazily when a search visits it."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self._points, self.rows = points, rows
        self.centre = points[rows].mean(axis=0)
        distances = np.linalg.norm(points[rows] - self.centre, axis=1)
        self._farthest = rows[distances.argmax()]
        self.radius = distances.max() + _ROUNDING_TOLERANCE * (
            distances.max() + np.linalg.norm(self.centre)
        )

    def halves(self) -> list["Ball"]:
        """Split at the median along the axis between two distant points. Duplicate points also split evenly."""
        deltas = self._points[self.rows] - self._points[self._farthest]
        projections = deltas @ deltas[np.einsum("ij,ij->i", deltas, deltas).argmax()]
        return [
            Ball(self._points, child_rows)
            for child_rows in np.array_split(self.rows[np.argsort(projections)], 2)
        ]


def search(
    queries: np.ndarray,
    thresholds: np.ndarray,
    excluded_rows: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores and their row indices in ``vectors``, by descending score, then row index.

    Each query skips its own row (``excluded_rows``) and scores below its threshold, the kth best from other shards.
    Unfilled slots hold ``NO_SCORE``. Queries traverse the tree as a batch. Nodes are visited by descending upper
    bound, each only by the queries for which that bound is at least the current kth best score.
    """
    points = vectors.astype(float)
    float_queries = queries.astype(float)
    query_norms = np.linalg.norm(float_queries, axis=1)
    if query_norms.max() * np.linalg.norm(points, axis=1).max() < 2**52:
        # Below this bound, all products and sums are exact in floating point, which is much faster.
        queries, vectors = float_queries, points
    thresholds = thresholds.copy()
    best_scores = np.full((len(queries), k), NO_SCORE)
    best_rows = np.zeros((len(queries), k), np.int64)
    heap, tiebreaker = [], count()

    def enqueue(ball: Ball, active: np.ndarray) -> None:
        upper_bounds = (
            float_queries[active] @ ball.centre + query_norms[active] * ball.radius
        )
        heapq.heappush(
            heap, (-upper_bounds.max(), next(tiebreaker), ball, active, upper_bounds)
        )

    enqueue(Ball(points, np.arange(len(points))), np.arange(len(queries)))
    while heap:
        *_, ball, active, upper_bounds = heapq.heappop(heap)
        active = active[upper_bounds >= thresholds[active]]
        if len(active) and len(ball.rows) > _LEAF_SIZE:
            for child in ball.halves():
                enqueue(child, active)
        elif len(active):
            scores = (queries[active] @ vectors[ball.rows].T).astype(np.int64)
            is_match = (scores >= thresholds[active, None]) & (
                ball.rows != excluded_rows[active, None]
            )
            has_match = is_match.any(axis=1)
            active = active[has_match]
            scores = np.hstack(
                [
                    best_scores[active],
                    np.where(is_match[has_match], scores[has_match], NO_SCORE),
                ]
            )
            rows = np.hstack([best_rows[active], np.tile(ball.rows, (len(active), 1))])
            top_k = np.lexsort((rows, -scores))[:, :k]
            best_scores[active], best_rows[active] = (
                np.take_along_axis(array, top_k, 1) for array in (scores, rows)
            )
            thresholds[active] = np.maximum(thresholds[active], best_scores[active, -1])
    return best_scores, best_rows
