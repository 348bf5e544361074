"""Exact maximum inner product search within one task: a block of queries against one shard.

Pruning follows Teflioudi et al., "LEMP: Fast Retrieval of Large Entries in a Matrix Product"
(2015). A vector ``p`` meets a query's threshold ``t`` only if its cosine with the query ``q`` is at
least ``t / (|q| |p|)``. Substituting a bucket's maximum norm for ``|p|`` gives the local cosine
threshold. Above 1 the bucket is skipped. Near 1 the direction of ``p`` is so constrained that
individual coordinates rule out most vectors. Otherwise only norm-based pruning applies.
"""

import numpy as np

_BUCKET_ROWS = 256
_MIN_BUCKET_NORM_RATIO = 0.9
_MIN_BUCKET_ROWS = 32
_QUERY_BATCH_SIZE = 256
_FOCUS_COORDINATES = 4
_COORDINATE_PRUNING_FROM = 0.9
# Bounds are computed in floating point and widened by this much; scores are computed exactly.
TOLERANCE = 1e-6


class Shard:
    """Integer vectors sorted by descending norm and split into buckets of similar norm."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = _lengths(vectors)
        order = np.argsort(-norms, kind="stable")
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._lengths = norms[order]
        self._directions = _directions(self._vectors, self._lengths)
        self._buckets = list(self._cut_buckets())
        self.verified = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> np.ndarray:
        """Return ``(query index, id, score)`` rows for each query's top ``k``, excluding its id.

        Scores below a query's threshold may be omitted. ``verified`` counts the products computed.
        """
        results = [np.empty((0, 3), np.int64)]
        for start in range(0, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            results.append(
                self._search(ids[batch], queries[batch], thresholds[batch], k)
            )
            results[-1][:, 0] += start
        return np.concatenate(results)

    def _cut_buckets(self):
        start, neg_norms = 0, -self._lengths
        while start < len(neg_norms):
            cutoff = np.searchsorted(
                neg_norms, neg_norms[start] * _MIN_BUCKET_NORM_RATIO, "right"
            )
            end = np.clip(cutoff, start + _MIN_BUCKET_ROWS, start + _BUCKET_ROWS)
            yield slice(start, end)
            start = end

    def _search(
        self, ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> np.ndarray:
        norms = _lengths(queries)
        thresholds = thresholds.copy()
        directions = _directions(queries, norms)
        hits = np.empty((0, 3), np.int64)
        for bucket in self._buckets:
            upper_bounds = np.outer(norms, self._lengths[bucket])
            # For integer vectors the bound is 0 or at least 1, and 0 only meets a threshold <= 0.
            min_cosines = (
                thresholds[:, None] / np.maximum(upper_bounds, 0.5) - TOLERANCE
            )
            if (min_cosines[:, 0] > 1).all():
                break
            rows, columns = self._candidates(
                directions, self._directions[bucket], min_cosines
            )
            columns += bucket.start
            not_self_match = ids[rows] != self._ids[columns]
            rows = rows[not_self_match]
            columns = columns[not_self_match]
            scores = _exact_products(
                queries[rows], self._vectors[columns], upper_bounds.max()
            )
            hits, ranks = _rank_hits(
                np.vstack([hits, np.c_[rows, self._ids[columns], scores]])
            )
            kth_hits = hits[ranks == k - 1]
            thresholds[kth_hits[:, 0]] = np.maximum(
                thresholds[kth_hits[:, 0]], kth_hits[:, 2]
            )
            hits = hits[ranks < k]
        return hits

    def _candidates(
        self, queries: np.ndarray, bucket: np.ndarray, min_cosines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the unit vector pairs that meet their cosine thresholds."""
        thresholds = min_cosines[:, 0]
        cosines = np.full(min_cosines.shape, -np.inf)

        norm_rows = np.flatnonzero(thresholds < _COORDINATE_PRUNING_FROM)
        num_candidates = (min_cosines[norm_rows] <= 1).any(axis=0).sum()
        cosines[norm_rows, :num_candidates] = (
            queries[norm_rows] @ bucket[:num_candidates].T
        )

        coord_rows = np.flatnonzero(
            (thresholds >= _COORDINATE_PRUNING_FROM) & (thresholds <= 1)
        )
        feasible = _candidate_mask(queries[coord_rows], bucket, thresholds[coord_rows])
        rows, columns = np.nonzero(feasible & (min_cosines[coord_rows] <= 1))
        rows = coord_rows[rows]
        cosines[rows, columns] = np.einsum("ij,ij->i", queries[rows], bucket[columns])

        self.verified += len(norm_rows) * num_candidates + len(rows)
        return np.nonzero(cosines >= min_cosines)


def _candidate_mask(
    queries: np.ndarray, bucket: np.ndarray, min_cosines: np.ndarray
) -> np.ndarray:
    """Flag the unit vectors that could meet ``min_cosines``, by each query's largest coordinates.

    Two vectors' angles to a coordinate axis differ by no more than their angle to each other.
    """
    feasible = np.ones((len(queries), len(bucket)), bool)
    max_angle = np.arccos(min_cosines)
    for focus_coords in np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES].T:
        angle = np.arccos(
            np.clip(queries[np.arange(len(queries)), focus_coords], -1, 1)
        )
        lower = np.cos(np.minimum(angle + max_angle, np.pi)) - TOLERANCE
        upper = np.cos(np.maximum(angle - max_angle, 0)) + TOLERANCE
        feasible &= (bucket.T[focus_coords] >= lower[:, None]) & (
            bucket.T[focus_coords] <= upper[:, None]
        )
    return feasible


def _exact_products(left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    """Compute row-wise inner products, using Python ints near the int64 limit so overflow raises."""
    if bound < 2**62:
        return np.einsum("ij,ij->i", left, right)
    return (left.astype(object) * right.astype(object)).sum(axis=1).astype(np.int64)


def _rank_hits(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return hits sorted by query, descending score and ascending id, with zero-based ranks."""
    hits = hits[np.lexsort((hits[:, 1], ~hits[:, 2], hits[:, 0]))]
    return hits, np.arange(len(hits)) - np.searchsorted(hits[:, 0], hits[:, 0])


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def _directions(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(norms, 1)[:, None]
