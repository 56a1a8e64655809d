"""Exact search for similar sets within one region of the Jaccard metric.

The distance of two sets is 1 minus their Jaccard similarity.  Sets are linked when their
distance is at most `RADIUS`.  Only the connected groups of links are wanted, so a set is no
longer compared once it belongs to the same group.
"""

from __future__ import annotations

import numpy as np

RADIUS = 0.2  # linked: 100 * shared >= 80 * all
PIVOTS = 8
SMALL = 512  # sets that are compared directly


class Sets:
    """Many sets of hashes in one array; set k lies between two bounds."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values, self.bounds, self.size = values, bounds, np.diff(bounds)

    def __getitem__(self, k: int) -> np.ndarray:
        return self.values[self.bounds[k] : self.bounds[k + 1]]

    def distances(self, members: np.ndarray, pivot: int) -> np.ndarray:
        """Jaccard distance of each member to the pivot."""
        own = self[pivot]
        at = positions(self.bounds, members)
        place = np.minimum(np.searchsorted(own, self.values[at]), len(own) - 1)
        hit = np.concatenate([[0], np.cumsum(own[place] == self.values[at])])
        ends = np.concatenate([[0], np.cumsum(self.size[members])])
        shared = hit[ends[1:]] - hit[ends[:-1]]
        return 1 - shared / (self.size[members] + len(own) - shared)


def positions(bounds: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Places of the values of the given sets, one set after the other."""
    size = bounds[members + 1] - bounds[members]
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[members] - (ends - size), size)


def _direct(sets: Sets, members: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all groups among the members, found through lists of who has which value."""
    links: list[tuple[int, int]] = []
    left = np.ones(len(members), dtype=bool)
    at = positions(sets.bounds, members)
    who = np.repeat(np.arange(len(members)), sets.size[members])
    order = np.argsort(sets.values[at], kind="stable")
    value, who = sets.values[at][order], who[order]
    listed = len(members)
    size = sets.size[members]
    for first in range(len(members)):
        if not left[first]:
            continue
        left[first] = False
        queue = [first]
        while queue:
            one = queue.pop()
            remaining = int(left.sum())
            if not remaining:
                break
            if remaining < listed // 2:  # drop those that belong to a group from the lists
                keep = left[who]
                value, who, listed = value[keep], who[keep], remaining
            own = sets[members[one]]
            low, high = np.searchsorted(value, own, "left"), np.searchsorted(value, own, "right")
            span = high - low
            ends = np.cumsum(span)
            shared = np.bincount(
                who[np.arange(ends[-1]) + np.repeat(low - (ends - span), span)], minlength=len(members)
            )
            near = np.flatnonzero(left & (100 * shared >= 80 * (size + len(own) - shared)))
            left[near] = False
            links += [(int(members[one]), int(members[k])) for k in near]
            queue += near.tolist()
    return links


def connect(sets: Sets, members: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect every group among the members.

    Pivots divide the members into Voronoi regions.  A member also joins the region of
    another pivot if its distances to the two differ by at most twice the radius, since
    only then can it be linked to a member there.  Members that share little or nothing
    with all pivots form one more region: two linked sets of which one is disjoint from the
    other's pivot both lie at least 1 - 2 * RADIUS away from their own.  Each region is
    joined in the same way, or directly once it is small or its regions hardly divide it.
    """
    if len(members) <= SMALL:
        return _direct(sets, members)
    step = len(members) // PIVOTS
    away = np.stack([sets.distances(members, int(p)) for p in members[::step][:PIVOTS]])
    nearest = away.min(axis=0)
    slack = 1e-9
    regions = [members[(row <= nearest + 2 * RADIUS + slack) & (row < 1)] for row in away]
    regions.append(members[nearest >= 1 - 2 * RADIUS - slack])
    if sum(map(len, regions)) > 1.5 * len(members) or max(map(len, regions)) > 0.9 * len(members):
        return _direct(sets, members)
    return [link for region in regions if len(region) > 1 for link in connect(sets, region)]
