"""One date's transportation problem, solved inside a task.

Bikes are sent along shortest augmenting paths, in which adding a move costs ``max_detour`` times
its length while cancelling one saves only its length. No chain of exchanges can then shorten the
plan by more than that factor, and far fewer exchanges are needed than for the exact optimum
(Raghvendra, "A robust and optimal online algorithm for minimum metric bipartite matching", 2016).
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

# The most distances held at once. Beyond it, they are computed in blocks whenever needed.
MAX_CELLS = 4_000_000
_EPSILON = 1e-13


class Distances:
    """Great-circle angles from the stations with spare bikes to those that lack some."""

    def __init__(self, givers: np.ndarray, takers: np.ndarray):
        self.givers, self.takers = givers, takers
        self.block = max(1, MAX_CELLS // len(takers))
        self.table = (
            angle(givers[:, None], takers) if len(givers) <= self.block else None
        )

    def rows(self, givers: np.ndarray) -> np.ndarray:
        if self.table is None:
            return angle(self.givers[givers, None], self.takers)
        return self.table[givers]

    def of(self, givers: np.ndarray, takers: np.ndarray) -> np.ndarray:
        return angle(self.givers[givers], self.takers[takers])


def angle(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The angles between points on the unit sphere."""
    chord = np.sqrt(sum((a[..., axis] - b[..., axis]) ** 2 for axis in range(3)))
    return 2 * np.arcsin(np.minimum(chord / 2, 1.0))


def plan_day(day: pa.Table, max_detour: float) -> pa.Table:
    """The moves for one date's stations, whose non-zero surpluses add up to zero."""
    day = day.sort_by("station_id")
    station = day["station_id"].to_numpy()
    surplus = day["surplus"].to_numpy()
    lat = np.radians(day["latitude"].to_numpy())
    lng = np.radians(day["longitude"].to_numpy())
    points = np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )
    gives = surplus > 0
    distances = Distances(points[gives], points[~gives])

    spare = surplus[gives]
    lacking = -surplus[~gives]
    moves = Counter()
    while spare.any():
        _augment_flow(
            spare,
            lacking,
            moves,
            *_find_shortest_paths(distances, spare, lacking, moves, max_detour),
        )
    givers, takers = np.array(list(moves)).T
    return pa.table(
        {
            "plan_date": pa.repeat(day["plan_date"][0], len(moves)),
            "from_station_id": station[gives][givers],
            "to_station_id": station[~gives][takers],
            "bikes": np.array(list(moves.values()), dtype=np.int64),
            "angle": distances.of(givers, takers),
        }
    )


def _find_shortest_paths(
    distances: Distances,
    spare: np.ndarray,
    lacking: np.ndarray,
    moves: Counter,
    max_detour: float,
) -> tuple[list[int], list[int], list[int]]:
    """Bellman-Ford from all spare bikes at once.

    Returns the takers that still lack bikes, nearest first; for each taker, the giver to serve
    it; and for each giver, the taker whose move it would cancel for that, or -1.
    """
    move_givers, move_takers = np.array(list(moves), dtype=int).reshape(-1, 2).T
    savings = distances.of(move_givers, move_takers)
    giver_cost = np.where(spare > 0, 0.0, np.inf)
    taker_cost = np.full(len(lacking), np.inf)
    cancels = np.full(len(spare), -1)
    served_by = np.full(len(lacking), -1)
    changed = np.flatnonzero(spare)
    while len(changed):
        for start in range(0, len(changed), distances.block):
            givers = changed[start : start + distances.block]
            offers = max_detour * distances.rows(givers) + giver_cost[givers, None]
            better = np.flatnonzero(offers.min(axis=0) < taker_cost - _EPSILON)
            best = offers[:, better].argmin(axis=0)
            taker_cost[better], served_by[better] = offers[best, better], givers[best]
        freed = taker_cost[move_takers] - savings
        better = np.flatnonzero(freed < giver_cost[move_givers] - _EPSILON)
        np.minimum.at(giver_cost, move_givers[better], freed[better])
        best = better[freed[better] == giver_cost[move_givers[better]]]
        changed = move_givers[best]
        cancels[changed] = move_takers[best]
    waiting = np.flatnonzero(lacking)
    return (
        waiting[np.argsort(taker_cost[waiting])].tolist(),
        served_by.tolist(),
        cancels.tolist(),
    )


def _augment_flow(
    spare: np.ndarray,
    lacking: np.ndarray,
    moves: Counter,
    waiting: list[int],
    served_by: list[int],
    cancels: list[int],
) -> None:
    """Send each waiting taker as many bikes as its path can still carry."""
    for taker in waiting:
        giver, bikes = served_by[taker], lacking[taker]
        added, cancelled = [(giver, taker)], []
        while bikes and not spare[giver] and cancels[giver] >= 0:
            other = cancels[giver]
            cancelled.append((giver, other))
            bikes = min(bikes, moves[giver, other])
            giver = served_by[other]
            added.append((giver, other))
        bikes = min(bikes, spare[giver])
        if not bikes:
            continue
        spare[giver] -= bikes
        lacking[taker] -= bikes
        for move in added:
            moves[move] += bikes
        for move in cancelled:
            moves[move] -= bikes
            if not moves[move]:
                del moves[move]
