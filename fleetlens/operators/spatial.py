"""Spatial views: grid-cell densities, snapping to known locations, origin-destination flows."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geo import CELLS_PER_DEGREE, finite_position, grid_cell
from ..functions.timecols import MICROS_PER_SECOND, bucket, seconds_between
from ..session import materialize
from ..sources.locations import usable_locations
from . import hotspots
from .activity import connection_outages, once_per_seq
from .location_index import LocationIndex

# Ship this module's task-side helpers by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Locations handed to each task at once when snapping. The location file is small and fixed, so
#: this is normally one slice; a larger file is processed slice by slice and the slices' winners
#: are reduced per report, which stays exact.
LOCATION_SLICE = 50_000


def grid_cell_density(rows: DataFrame) -> DataFrame:
    """Reports and distinct vehicles per 0.01-degree cell."""
    per_vehicle = (rows.select(grid_cell("latitude").alias("cell_lat"), grid_cell("longitude").alias("cell_lon"), "vin")
                   .groupBy("cell_lat", "cell_lon", "vin").agg(F.count(F.lit(1)).alias("_n")))
    return per_vehicle.groupBy("cell_lat", "cell_lon").agg(
        F.sum("_n").alias("reports"), F.count("vin").alias("vehicles"))


def top_cells(density: DataFrame, top: int = 10) -> DataFrame:
    """The `top` cells by distinct vehicles, then reports, then cell indices ascending."""
    order = [F.desc("vehicles"), F.desc("reports"), F.asc("cell_lat"), F.asc("cell_lon")]
    best = density.orderBy(*order).limit(top)
    # At most `top` rows reach this window.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "cell_lat", "cell_lon", "reports", "vehicles")


_SNAP_TYPE = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("distance_m", T.DoubleType())])


def _snap_udf(index: LocationIndex):
    @F.pandas_udf(_SNAP_TYPE)
    def snap(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        ids, metres = index.nearest(lat.to_numpy(dtype="float64"), lon.to_numpy(dtype="float64"))
        return pd.DataFrame({"line_no": ids, "distance_m": metres})
    return snap


def snap_to_locations(points: DataFrame, scanned_locations: DataFrame) -> DataFrame:
    """`points` (with finite latitude/longitude) plus line_no and distance_m of the nearest usable
    location by haversine distance, ties to the smaller line_no.

    The location list is checked for size and shipped to tasks as grids of at most `LOCATION_SLICE`; with
    several slices each report keeps the best over all of them.
    """
    locs = usable_locations(scanned_locations).select("line_no", "latitude", "longitude")
    total = locs.count()
    if total == 0:
        return points.limit(0).select("*", F.lit(None).cast("long").alias("line_no"),
                                      F.lit(None).cast("double").alias("distance_m"))
    n_slices = -(-total // LOCATION_SLICE)
    if n_slices == 1:
        slices = [locs.orderBy("line_no").collect()]
    else:
        keyed = locs.withColumn("_slice", F.pmod(F.xxhash64("line_no"), F.lit(n_slices)))
        slices = [keyed.where(F.col("_slice") == i).drop("_slice").orderBy("line_no").collect()
                  for i in range(n_slices)]
    results = []
    for rows in slices:
        if not rows:
            continue
        index = LocationIndex(np.array([r["line_no"] for r in rows], dtype="int64"),
                              np.array([r["latitude"] for r in rows], dtype="float64"),
                              np.array([r["longitude"] for r in rows], dtype="float64"))
        results.append(points.withColumn("_snap", _snap_udf(index)("latitude", "longitude")))
    if len(results) == 1:
        snapped = results[0]
    else:
        snapped = results[0]
        for extra in results[1:]:
            snapped = snapped.unionByName(extra)
        keys = [c for c in points.columns]
        snapped = snapped.groupBy(*keys).agg(
            F.min_by("_snap", F.struct(F.col("_snap.distance_m"), F.col("_snap.line_no"))).alias("_snap"))
    return snapped.select(*points.columns, F.col("_snap.line_no").alias("line_no"),
                          F.col("_snap.distance_m").alias("distance_m"))


def archive_points(archive: DataFrame) -> DataFrame:
    """Archived reports once per seq with a finite position: (seq, vin, latitude, longitude)."""
    return once_per_seq(archive.where(finite_position()).select("seq", "vin", "latitude", "longitude"))


def nearest_location(archive: DataFrame, scanned_locations: DataFrame) -> DataFrame:
    """(seq, line_no, distance_m): each archived report snapped to its nearest known location."""
    return snap_to_locations(archive_points(archive), scanned_locations).select("seq", "line_no", "distance_m")


def location_visits(snaps: DataFrame, archive: DataFrame, scanned_locations: DataFrame,
                    radius_m: float = 25.0) -> DataFrame:
    """Per usable location: reports snapped within `radius_m` and their distinct vehicles (0 when none)."""
    vins = once_per_seq(archive.select("seq", "vin"))
    near = snaps.where(F.col("distance_m") <= radius_m).join(vins, "seq", "left")
    per_line = near.groupBy("line_no").agg(F.count(F.lit(1)).alias("reports"),
                                           F.countDistinct("vin").alias("vehicles"))
    lines = usable_locations(scanned_locations).select("line_no")
    return (lines.join(per_line, "line_no", "left")
            .select("line_no", F.coalesce("reports", F.lit(0).cast("long")).alias("reports"),
                    F.coalesce("vehicles", F.lit(0).cast("long")).alias("vehicles")))


def _cells(prefix: str, report: str, per_degree: int = CELLS_PER_DEGREE) -> list[Column]:
    return [grid_cell(f"{report}.latitude", per_degree).alias(f"{prefix}_lat"),
            grid_cell(f"{report}.longitude", per_degree).alias(f"{prefix}_lon")]


def _located(report: str) -> Column:
    return finite_position(f"{report}.latitude", f"{report}.longitude")


def trip_start_positions(trip_rows: DataFrame) -> DataFrame:
    """(latitude, longitude) of each trip's first report, when finite."""
    return trip_rows.where(_located("origin")).select("origin.latitude", "origin.longitude")


def trip_od_matrix(trip_rows: DataFrame) -> DataFrame:
    """Closed trips counted per (origin cell, destination cell); origin is the trip's first report,
    destination the report that ends it."""
    return (trip_rows.where(_located("origin") & _located("destination"))
            .groupBy(*_cells("from", "origin"), *_cells("to", "destination")).agg(F.count(F.lit(1)).alias("trips")))


def trips_anonymous_export(trip_rows: DataFrame, min_vehicles: int = 5, grids: Sequence[int] = (100, 10, 1)) -> DataFrame:
    """Closed trips counted per hour, origin cell and destination cell, where no row shows fewer than
    `min_vehicles` vehicles.

    `grids` gives cells per degree, finest first. A group with enough vehicles is released; the trips of all
    others are grouped again on the next coarser grid. What no grid releases is withheld.
    """
    hour_us = 3600 * MICROS_PER_SECOND
    left = materialize(trip_rows.where(_located("origin") & _located("destination")).select(
        F.timestamp_micros(bucket("start_ts", 3600) * F.lit(hour_us)).alias("hour"), "vin", F.struct("origin.latitude", "origin.longitude").alias("origin"),
        F.struct("destination.latitude", "destination.longitude").alias("destination")))
    released = []
    for grid in grids:
        places = _cells("from", "origin", grid) + _cells("to", "destination", grid)
        keys = ["hour", "from_lat", "from_lon", "to_lat", "to_lon"]
        placed = left.select("*", *places)
        groups = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("trips"), F.countDistinct("vin").alias("vehicles"))
        groups = materialize(groups.where(F.col("vehicles") >= min_vehicles))
        released.append(groups.select("hour", F.lit(grid).alias("cells_per_degree"), *keys[1:], "trips", "vehicles"))
        left = placed.join(groups, keys, "left_anti").select(*left.columns)
    return reduce(DataFrame.unionAll, released)


def idle_time_per_cell(idle_rows: DataFrame) -> DataFrame:
    """Closed idle periods and total idle seconds per cell of the period's first report."""
    return (idle_rows.where(F.col("end_ts").isNotNull() & _located("origin")).groupBy(*_cells("cell", "origin"))
            .agg(F.count(F.lit(1)).alias("periods"), F.sum(seconds_between("end_ts", "start_ts")).alias("idle_seconds")))


def supply_demand_hourly(run_rows: DataFrame, latest: Column) -> DataFrame:
    """Per (cell, UTC hour): cars standing free at the hour's first instant, trips started, trips ended.

    A trip starts where its first report lies and ends where the report that ends it lies; a free car
    stands where its idle period began. An open idle period lasts up to and including `latest`.
    """
    hour_us = 3600 * MICROS_PER_SECOND
    last = F.coalesce(F.unix_micros("end_ts") - 1, F.unix_micros(latest))
    first_hour = F.ceil(F.unix_micros("start_ts") / F.lit(hour_us))
    last_hour = F.floor(last / F.lit(hour_us))

    # A trip has two hours, its start and its end; an idle period has every hour that begins within it.
    booked = F.col("state") == "booked"
    hours = F.when(booked, F.array(bucket("start_ts", 3600), bucket("end_ts", 3600))).when(
        (F.col("state") == "available") & (first_hour <= last_hour), F.sequence(first_hour, last_hour))
    ends = booked & (F.col("at") == 1)
    events = run_rows.select("state", "run", "end_run", F.posexplode(hours).alias("at", "h")).select(
        F.when(ends, F.col("end_run.latitude")).otherwise(F.col("run.latitude")).alias("latitude"),
        F.when(ends, F.col("end_run.longitude")).otherwise(F.col("run.longitude")).alias("longitude"), "h",
        (~booked).cast("int").alias("free"), (booked & ~ends).cast("int").alias("started"), ends.cast("int").alias("ended"))
    return (events.where(F.col("h").isNotNull() & finite_position())
            .groupBy(grid_cell("latitude").alias("cell_lat"), grid_cell("longitude").alias("cell_lon"), "h")
            .agg(F.sum("free").alias("free_cars"), F.sum("started").alias("trips_started"),
                 F.sum("ended").alias("trips_ended"))
            .select("cell_lat", "cell_lon", F.timestamp_micros(F.col("h") * F.lit(hour_us)).alias("hour"), "free_cars",
                    "trips_started", "trips_ended"))


def connection_dead_zones(archive: DataFrame) -> DataFrame:
    """Per cell: reports, outages that began there, vehicles affected, outages per report and silent seconds.

    An outage lies where the vehicle was last heard; one whose last report has no finite position is left
    out. Open outages count, but add no silent seconds.
    """
    cell = [grid_cell("latitude").alias("cell_lat"), grid_cell("longitude").alias("cell_lon")]
    located = archive.where(F.col("vin").isNotNull() & F.col("device_ts").isNotNull() & finite_position())
    reports = once_per_seq(located.select("seq", "latitude", "longitude")).groupBy(*cell).agg(
        F.count(F.lit(1)).alias("reports"))
    outages = connection_outages(archive, carry=("latitude", "longitude")).where(finite_position()).groupBy(*cell).agg(
        F.count(F.lit(1)).alias("outages"), F.countDistinct("vin").alias("vehicles"),
        F.sum(seconds_between("resumed_at", "last_seen")).alias("silent_s"))
    none = F.lit(0).cast("long")
    return (reports.join(outages, ["cell_lat", "cell_lon"], "left")
            .select("cell_lat", "cell_lon", "reports", F.coalesce("outages", none).alias("outages"),
                    F.coalesce("vehicles", none).alias("vehicles"),
                    (F.coalesce("outages", none) / F.col("reports")).alias("outage_share"),
                    F.coalesce("silent_s", F.lit(0.0)).alias("silent_s")))


def vehicles_per_centre(points: DataFrame, summary: DataFrame) -> DataFrame:
    """Reports and distinct key vins per centre of a hotspot model summary."""
    centres = hotspots.centres_of(summary)
    spark = points.sparkSession
    schema = "centre_rank INT, latitude DOUBLE, longitude DOUBLE"
    frame = spark.createDataFrame([(i, c[0], c[1]) for i, c in enumerate(centres, start=1)], schema)
    if not centres:
        return frame.select("*", F.lit(0).cast("long").alias("reports"), F.lit(0).cast("long").alias("vehicles"))
    assigned = hotspots.assign(points.select("key_vin", "latitude", "longitude"), centres)
    counts = assigned.groupBy("centre_rank").agg(F.count(F.lit(1)).alias("reports"),
                                                F.countDistinct("key_vin").alias("vehicles"))
    return (frame.join(counts, "centre_rank", "left")
            .select("centre_rank", "latitude", "longitude",
                    F.coalesce("reports", F.lit(0).cast("long")).alias("reports"),
                    F.coalesce("vehicles", F.lit(0).cast("long")).alias("vehicles")))


def zone_occupancy_hourly(snaps: DataFrame, archive: DataFrame, zones: DataFrame, radius_m: float = 25.0) -> DataFrame:
    """Per zone label and device-time hour: reports snapped within `radius_m` of a known location of
    the zone, and the distinct vehicles among them. Shows how busy each zone is through the day."""
    reports = once_per_seq(archive.where(F.col("device_ts").isNotNull()).select("seq", "vin", "device_ts"))
    near = (snaps.where(F.col("distance_m") <= radius_m).join(reports, "seq")
            .join(zones.where(F.col("zone").isNotNull()), "line_no"))
    hour_us = 3600 * MICROS_PER_SECOND
    per_vehicle = (near.groupBy("zone", (bucket("device_ts", 3600) * F.lit(hour_us)).alias("_h"), "vin")
                   .agg(F.count(F.lit(1)).alias("_n")))
    return (per_vehicle.groupBy("zone", "_h")
            .agg(F.sum("_n").alias("reports"), F.count("vin").alias("vehicles"))
            .select("zone", F.timestamp_micros("_h").alias("hour"), "reports", "vehicles"))
