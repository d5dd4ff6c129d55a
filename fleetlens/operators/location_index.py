"""A grid of known places that finds the nearest one without looking at all of them.

Places are points on the unit sphere, dealt into cubes. That way neither the poles nor the 180th meridian need
special care, and the straight distance between two points grows with the distance on the ground. A search
looks at the cube of a point and those around it. What lies beyond is further away than a cube's side, so a
place within that distance is the nearest. Points without one are searched again with cubes twice as large,
until the cubes around hold everything.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from ..functions.geo import EARTH_RADIUS_M

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pairs of points and places that are compared at once.
MOST_PAIRS = 1_000_000


def _squared_half_chord(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """The haversine of the angle between two points."""
    p1, p2 = np.radians(lat1), np.radians(lat2)
    return np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2


class LocationIndex:
    """Places by cube, for sides of 2 ** -level."""

    def __init__(self, ids: np.ndarray, lat: np.ndarray, lon: np.ndarray):
        self.ids, self.lat, self.lon = ids, lat, lon
        # The finest cubes that matter hold two places on average.
        self.levels = [self._sorted(-1)]
        while len(self.levels) < 19 and len(ids) > 2 * len(np.unique(self.levels[-1][0])):
            self.levels.append(self._sorted(len(self.levels) - 1))

    @staticmethod
    def _cubes(lat: np.ndarray, lon: np.ndarray, level: int) -> tuple[np.ndarray, int]:
        """Number of each point's cube, and what the number grows by from one layer of cubes to the next."""
        p, l = np.radians(lat), np.radians(lon)
        layers = 2 ** (level + 1) + 3
        x, y, z = (np.floor((v + 1) * 2.0 ** level).astype(np.int64) + 1
                   for v in (np.cos(p) * np.cos(l), np.cos(p) * np.sin(l), np.sin(p)))
        return (x * layers + y) * layers + z, layers

    def _sorted(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        cubes, _ = self._cubes(self.lat, self.lon, level)
        order = np.argsort(cubes, kind="stable")
        return cubes[order], order

    def nearest(self, lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id and distance in metres of the place nearest to each point, ties to the smaller id."""
        found, distance = np.zeros(len(lat), self.ids.dtype), np.full(len(lat), np.inf)
        left = np.arange(len(lat))
        for level in range(len(self.levels) - 2, -2, -1):
            if not len(left):
                break
            cubes, order = self.levels[level + 1]
            own, layers = self._cubes(lat[left], lon[left], level)
            # Cubes above each other have consecutive numbers: nine columns of three are all that lie around.
            columns = own[:, None] + np.array([(x * layers + y) * layers for x in (-1, 0, 1) for y in (-1, 0, 1)])
            start, end = np.searchsorted(cubes, columns - 1), np.searchsorted(cubes, columns + 1, side="right")
            parts = np.cumsum((end - start).sum(1)) // MOST_PAIRS
            for part in np.unique(parts):
                some = parts == part
                self._compare(lat, lon, left[some], order, start[some], end[some], found, distance)
            side = 2 * EARTH_RADIUS_M * np.arcsin(min(1.0, 2.0 ** -level / 2)) if level >= 0 else np.inf
            left = left[distance[left] > side * (1 - 1e-9)]
        return found, distance

    def _compare(self, lat, lon, points, order, start, end, found, distance) -> None:
        """Note the nearest of the places `order[start:end]` of each point."""
        sizes = (end - start).ravel()
        place = order[np.repeat(start.ravel() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        point = np.repeat(np.repeat(points, start.shape[1]), sizes)
        metres = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(_squared_half_chord(lat[point], lon[point], self.lat[place], self.lon[place]), 0, 1)))
        best = np.lexsort((self.ids[place], metres, point))
        best = best[np.flatnonzero(np.diff(point[best], prepend=-1))]
        found[point[best]], distance[point[best]] = self.ids[place[best]], metres[best]
