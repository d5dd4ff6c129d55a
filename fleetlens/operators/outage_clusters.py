"""Connection failures that hit many vehicles at the same place and time.

Lost connections are clustered by density. Points lie on the unit sphere, so that neither the poles nor the
180th meridian need special care, and are dealt into cubes of space and time; only points of touching cubes are
compared. The vehicles near an outage are counted where its cube lies, so that pairs of outages and reports, which
grow with the square of the traffic, are never moved or written. Clusters grow over small cells of points that are
all near each other, so a failure that hits ten thousand cars at once leaves a few links between cells and no list
of all pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, finite_position, haversine_m
from ..functions.timecols import MICROS_PER_SECOND
from ..session import Scratch
from .activity import connection_outages
from .components import connected_components

# Ship this module's task-side kernels by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Width of the cubes that vehicles are counted in, as multiples of the distance in place and time. Wide cubes
#: need fewer copies of the reports along their sides.
_WIDE = (8, 8, 8, 20)

#: Most pairs a task compares at once.
_PAIRS_AT_ONCE = 1_000_000


def _axes(metres: float, seconds: float) -> list[Column]:
    """Place and time of a row, in cubes of the given size."""
    p, l = F.radians("latitude"), F.radians("longitude")
    place = [F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)]
    return [v * F.lit(EARTH_RADIUS_M / metres) for v in place] + [F.unix_micros("at") / F.lit(seconds * MICROS_PER_SECOND)]


def _near(points: DataFrame, rows: DataFrame, metres: float, seconds: float) -> DataFrame:
    """Every pair of one of `points` (p) and one of `rows` (r) at most `metres` and `seconds` apart.

    Cubes are twice as wide as that, so a point reaches into two along each axis.
    """
    cubes = [f"cube_{i}" for i in range(4)]
    axes = _axes(2 * metres, 2 * seconds)
    for cube, v in zip(cubes, axes):
        points = points.withColumn(cube, F.explode(F.sequence(F.floor(v - 0.5001), F.floor(v + 0.5001))))
    p, r = points.alias("p"), rows.withColumns({cube: F.floor(v) for cube, v in zip(cubes, axes)}).alias("r")
    apart = F.abs(F.unix_micros("p.at") - F.unix_micros("r.at"))
    return p.join(r, cubes).where((apart <= int(seconds * MICROS_PER_SECOND)) & (
        haversine_m("p.latitude", "p.longitude", "r.latitude", "r.longitude") <= metres))


def _close(points: np.ndarray, rows: np.ndarray, reach: np.ndarray, axis: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Parts of `points`, each with all of `rows` that may be within `reach` of one of them, as positions.

    Large inputs are cut along one axis after the other into slices as wide as the reach.
    """
    if axis == points.shape[1] or len(points) * len(rows) <= _PAIRS_AT_ONCE // 10:
        yield np.arange(len(points)), np.arange(len(rows))
        return
    cut = np.floor((points[:, axis] - points[:, axis].min()) / reach[axis])
    for i in np.unique(cut):
        p = np.flatnonzero(cut == i)
        v = points[p, axis]
        r = np.flatnonzero((rows[:, axis] >= v.min() - reach[axis]) & (rows[:, axis] <= v.max() + reach[axis]))
        for inner_p, inner_r in _close(points[p], rows[r], reach, axis + 1):
            yield p[inner_p], r[inner_r]


def _vehicles_near(points: np.ndarray, rows: np.ndarray, vehicle: np.ndarray, metres: float, seconds: float) -> np.ndarray:
    """For each of `points`, how many different vehicles have one of `rows` near it.

    Both hold microseconds and x, y, z in metres; `rows` are sorted by `vehicle`.
    """
    chord = 2 * EARTH_RADIUS_M * np.sin(min(metres / (2 * EARTH_RADIUS_M), np.pi / 2))
    micros = int(seconds * MICROS_PER_SECOND)
    found = np.zeros(len(points), dtype="int64")
    for p, r in _close(points, rows, np.array([micros, metres, metres, metres])):
        if not len(p) or not len(r):
            continue
        # |r - p|² = |r|² + |p|² - 2rp, as one product of matrices; seen from a point nearby, it keeps its digits.
        places, times, who = rows[r, 1:] - points[p[0], 1:], rows[r, 0], vehicle[r]
        places = np.vstack([-2 * places.T, (places ** 2).sum(axis=1), np.ones(len(r))])
        step = max(1, _PAIRS_AT_ONCE // len(r))
        for part in (p[i:i + step] for i in range(0, len(p), step)):
            here, at = points[part, 1:] - points[p[0], 1:], points[part, :1]
            near = np.column_stack([here, np.ones(len(part)), (here ** 2).sum(axis=1)]) @ places <= chord ** 2
            near &= (times >= at - micros) & (times <= at + micros)
            i, j = np.divmod(np.flatnonzero(near), len(r))
            first = np.diff(i * (who[-1] + 1) + who[j], prepend=-1) != 0
            found[part] = np.bincount(i[first], minlength=len(part))
    return found


def _crowds(outages: DataFrame, reports: DataFrame, metres: float, seconds: float, min_vehicles: int) -> DataFrame:
    """(id, lost, heard) of outages with at least `min_vehicles` vehicles lost near them: how many vehicles were
    lost and how many reported near it.

    Every row goes to all cubes it reaches into, so that each outage finds all its neighbours in its own one.
    """
    cubes = [f"cube_{i}" for i in range(4)]
    rows = outages.select("id", "vin", "at", "latitude", "longitude").unionByName(reports.withColumn("id", F.lit(None).cast("long")))
    axes = [v / width for v, width in zip(_axes(metres, seconds), _WIDE)]
    home = F.lit(True)
    for cube, v, width in zip(cubes, axes, _WIDE):
        rows = rows.withColumn(cube, F.explode(F.sequence(F.floor(v - 1.0001 / width), F.floor(v + 1.0001 / width))))
        home = home & (F.col(cube) == F.floor(v))
    rows = rows.select(*cubes, F.when(home, F.col("id")).alias("id"), F.col("id").isNotNull().alias("lost"), "vin",
                       F.unix_micros("at").alias("at"), "latitude", "longitude")

    def count(cube: pa.Table) -> pa.Table:
        column = {c: cube[c].to_numpy() for c in ("lost", "at", "latitude", "longitude")}
        p, l = np.radians(column["latitude"]), np.radians(column["longitude"])
        places = np.column_stack([column["at"].astype("float64"), *(EARTH_RADIUS_M * v for v in (np.cos(p) * np.cos(l), np.cos(p) * np.sin(l), np.sin(p)))])
        vehicle = cube["vin"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(vehicle, kind="stable")
        points = np.flatnonzero(cube["id"].is_valid().to_numpy())
        gone = order[column["lost"][order]]
        lost = _vehicles_near(places[points], places[gone], vehicle[gone], metres, seconds)
        points, lost = points[lost >= min_vehicles], lost[lost >= min_vehicles]
        heard = _vehicles_near(places[points], places[order], vehicle[order], metres, seconds) if len(points) else lost
        return pa.table({"id": cube["id"].take(pa.array(points)).cast(pa.int64()), "lost": lost, "heard": heard})

    return rows.groupBy(*cubes).applyInArrow(count, "id long, lost long, heard long")


def shared_outages(archive: DataFrame, metres: float = 500.0, seconds: float = 60.0, min_vehicles: int = 3) -> DataFrame:
    """Outages that vehicles share: began, first_vin, outages, vehicles, latitude, longitude.

    An outage lies where and when its vehicle was last heard; without a finite position it is left out. It is a
    core if outages of at least `min_vehicles` vehicles are near it, itself included, and they are at least half
    of all vehicles that reported near it. Cores near each other belong to one shared outage, along with all
    outages near any of them. `began` and `first_vin` name its earliest core; the position is the mean.
    """
    scratch = Scratch(archive.sparkSession, "shared-outages")
    where = ["vin", "at", "latitude", "longitude"]
    outages = connection_outages(archive, carry=("latitude", "longitude")).withColumnRenamed("last_seen", "at")
    outages = scratch.table(outages.where(finite_position()).select(F.monotonically_increasing_id().alias("id"), *where), "outages")
    reports = archive.withColumnRenamed("device_ts", "at").where("vin IS NOT NULL AND at IS NOT NULL").where(finite_position()).select(*where)

    crowds = _crowds(outages, reports, metres, seconds, min_vehicles).where("2 * lost >= heard")
    # All points of such a cell are near each other: its diagonal is just under `metres`.
    cell = F.array(*map(F.floor, _axes(0.999 * metres / 3 ** 0.5, seconds)))
    cores = scratch.table(outages.join(crowds, "id").withColumn("cell", cell), "shared")
    cores = scratch.table(cores.join(cores.groupBy("cell").agg(F.min("id").alias("node")), "cell").select("id", "node", *where), "cores")

    reached = scratch.table(_near(cores, outages, metres, seconds).select("p.node", "r.id").distinct(), "reached")
    links = reached.withColumnRenamed("node", "a").join(cores.select("id", F.col("node").alias("b")), "id").select("a", "b").distinct()
    groups = connected_components(links, scratch)
    members = (reached.join(groups, "node", "left").select(F.coalesce("component", "node").alias("component"), "id").distinct()
               .join(outages, "id").join(cores.select("id", F.lit(True).alias("core")), "id", "left"))
    return members.groupBy("component").agg(
        F.min(F.when(F.col("core"), F.struct("at", "vin"))).alias("first"), F.count(F.lit(1)).alias("outages"),
        F.countDistinct("vin").alias("vehicles"), F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
    ).select(F.col("first.at").alias("began"), F.col("first.vin").alias("first_vin"), "outages", "vehicles", "latitude", "longitude")
