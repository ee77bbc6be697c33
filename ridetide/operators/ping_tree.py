"""Task-local nearest-driver search, using branch and bound vectorized across requests with NumPy."""

from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_REQUEST_BATCH_SIZE = 2048

# Bits per axis of the Z-order curve. The search ID occupies the upper bits of the same 64-bit key.
_CURVE_BITS = 14

# Number of pings on each side of a request along the curve used to compute its initial distance bound.
_INITIAL_CANDIDATES = 4


class _Level(NamedTuple):
    low: np.ndarray
    high: np.ndarray
    earliest: np.ndarray
    latest: np.ndarray
    children: np.ndarray


class PingTree:
    """Spatial index with one bounding-box tree per search ID, stored level by level. Search IDs start at 0.

    Times are offsets from the start of the search's time slot. A ping in that slot is valid for all requests at or
    after its time. A ping from the previous slot has a negative offset and stays valid for ``lifetime``.
    A box therefore contains a valid ping if and only if its earliest current-slot ping or its latest
    previous-slot ping is valid, and that ping also gives an upper bound on the nearest distance.
    """

    def __init__(
        self,
        search_ids: np.ndarray,
        coords: np.ndarray,
        times: np.ndarray,
        lifetime: int,
        reach: float,
    ) -> None:
        self._place, self._reach = coords, reach
        self._serves_from = np.where(times >= 0, times, lifetime)
        self._serves_until = np.where(times < 0, times + lifetime, -1)

        # Use quantiles as bin edges so the curve keeps its resolution where pings are dense.
        self._steps = np.sort(coords, axis=0)[
            :: len(coords) // ((1 << _CURVE_BITS) - 1) + 1
        ]
        sort_keys = self._curve_position(search_ids, coords)
        self._order = order = np.argsort(sort_keys)
        self._positions = sort_keys[order]

        level = _Level(
            coords[order],
            coords[order],
            order,
            order,
            np.zeros(len(order) + 1, dtype=np.int64),
        )
        self._levels = [level]
        tree_ids = search_ids[order]
        while (tree_ids[1:] == tree_ids[:-1]).any():
            starts = np.flatnonzero(
                (np.arange(len(tree_ids)) - np.searchsorted(tree_ids, tree_ids))
                % _FAN_OUT
                == 0
            )
            level = _Level(
                np.minimum.reduceat(level.low, starts),
                np.maximum.reduceat(level.high, starts),
                _argmin_per_group(self._serves_from, level.earliest, starts),
                _argmin_per_group(-self._serves_until, level.latest, starts),
                np.append(starts, len(tree_ids)),
            )
            self._levels.append(level)
            tree_ids = tree_ids[starts]
        self._root_search = tree_ids

    def nearest(
        self, search_ids: np.ndarray, coords: np.ndarray, times: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each request's nearest valid ping (-1 if none is within ``reach``) and the distance."""
        best_pings = np.full(len(search_ids), -1)
        best_sq_dist = np.full(len(search_ids), self._reach**2)

        def update_nearest(requests: np.ndarray, pings: np.ndarray) -> np.ndarray:
            request_times = times[requests]
            is_valid = (self._serves_from[pings] <= request_times) | (
                self._serves_until[pings] >= request_times
            )
            requests = requests[is_valid]
            pings = pings[is_valid]
            sq_dist = _squared_length(
                self._place.take(pings, axis=0) - coords.take(requests, axis=0)
            )
            np.minimum.at(best_sq_dist, requests, sq_dist)
            is_nearest = sq_dist == best_sq_dist[requests]
            best_pings[requests[is_nearest]] = pings[is_nearest]
            return is_valid

        searchable_requests = np.flatnonzero(np.isin(search_ids, self._root_search))
        for start in range(0, len(searchable_requests), _REQUEST_BATCH_SIZE):
            requests = searchable_requests[start : start + _REQUEST_BATCH_SIZE]
            update_nearest(
                requests.repeat(2 * _INITIAL_CANDIDATES),
                self._curve_neighbours(search_ids[requests], coords[requests]),
            )
            boxes = np.searchsorted(self._root_search, search_ids[requests])
            for level in reversed(self._levels):
                points = coords.take(requests, axis=0)
                closest = np.minimum(
                    np.maximum(points, level.low.take(boxes, axis=0)),
                    level.high.take(boxes, axis=0),
                )
                within_bound = np.flatnonzero(
                    _squared_length(closest - points) < best_sq_dist[requests]
                )
                requests, boxes = requests[within_bound], boxes[within_bound]
                earliest = level.earliest[boxes]
                is_earliest_valid = self._serves_from[earliest] <= times[requests]
                is_valid = update_nearest(
                    requests, np.where(is_earliest_valid, earliest, level.latest[boxes])
                )
                requests, boxes = _expand_to_children(
                    requests[is_valid], boxes[is_valid], level.children
                )
        return best_pings, np.sqrt(best_sq_dist)

    def _curve_position(self, search_ids: np.ndarray, coords: np.ndarray) -> np.ndarray:
        """Return a key that sorts by search ID, then by Z-order, which keeps nearby pings in the same boxes."""
        bins = np.array(
            [
                np.searchsorted(edges, axis)
                for edges, axis in zip(self._steps.T, coords.T)
            ]
        )
        x, y, z = sum((bins & (1 << bit)) << (2 * bit) for bit in range(_CURVE_BITS))
        return (search_ids << (3 * _CURVE_BITS)) | x | (y << 1) | (z << 2)

    def _curve_neighbours(
        self, search_ids: np.ndarray, coords: np.ndarray
    ) -> np.ndarray:
        """Return each request's neighbouring pings in Z-order within its search, flattened in request order."""
        start, end = (
            np.searchsorted(self._positions, ids << (3 * _CURVE_BITS))
            for ids in (search_ids, search_ids + 1)
        )
        insertion_idx = np.searchsorted(
            self._positions, self._curve_position(search_ids, coords)
        )
        neighbour_idx = insertion_idx[:, None] + np.arange(
            -_INITIAL_CANDIDATES, _INITIAL_CANDIDATES
        )
        return self._order[
            np.clip(neighbour_idx, start[:, None], end[:, None] - 1).ravel()
        ]


def _squared_length(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _argmin_per_group(
    values: np.ndarray, pings: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    """Return the index of the ping with the minimum value in each contiguous group of ``pings``."""
    return np.minimum.reduceat(values[pings] * len(values) + pings, group_starts) % len(
        values
    )


def _expand_to_children(
    requests: np.ndarray, boxes: np.ndarray, children: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each (request, box) pair into one pair per child box."""
    counts = children[boxes + 1] - children[boxes]
    offsets = np.repeat(children[boxes] - (np.cumsum(counts) - counts), counts)
    return np.repeat(requests, counts), offsets + np.arange(counts.sum())
