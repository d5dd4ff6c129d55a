"""Hotspots of many groups at once: one k-means sweep per interval, hour, fleet or micro-batch.

A sample of each group's positions is fitted first. Where it holds all of them, that fit is the group's. In
other groups it gives the starting centres, and in each further round all positions of all unfinished fits
find their nearest centre; blocks of a group are summed in separate tasks and Spark adds the sums up, so one
large group spreads over the cluster and thousands of small ones share it. k is capped at the distinct
positions, centres are ranked by (latitude, longitude), and the silhouette uses squared distances in closed
form.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .hotspots import K_RANGE, MAX_ITER, SEED, TOLERANCE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Positions of a group that choose its starting centres.
START_SAMPLE = 1000

#: Rounds of k-means on the sample of a group that has more positions; the other rounds use all of them.
START_ROUNDS = 10

#: Positions of one group that a task takes at a time.
BLOCK_POSITIONS = 20_000


def _kmeans(x: np.ndarray, w: np.ndarray, k: int, rng: np.random.RandomState, max_iter: int,
            tol: float) -> np.ndarray:
    """Weighted k-means: k-means++ seeding (a position is drawn in proportion to its reports) and
    Lloyd iterations with weighted means."""
    n = len(x)
    centres = [x[rng.choice(n, p=w / w.sum())]]
    d2 = ((x - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k:
        mass = w * d2
        total = mass.sum()
        if total <= 0:
            break
        idx = rng.choice(n, p=mass / total)
        centres.append(x[idx])
        d2 = np.minimum(d2, ((x - x[idx]) ** 2).sum(axis=1))
    c = np.array(centres)
    for _ in range(max_iter):
        labels = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        counts = np.bincount(labels, weights=w, minlength=len(c))
        sums = np.stack([np.bincount(labels, weights=w * x[:, 0], minlength=len(c)),
                         np.bincount(labels, weights=w * x[:, 1], minlength=len(c))], axis=1)
        moved = c.copy()
        nonempty = counts > 0
        moved[nonempty] = sums[nonempty] / counts[nonempty, None]
        shift = np.sqrt(((moved - c) ** 2).sum(axis=1)).max()
        c = moved
        if shift <= tol:
            break
    return c


def _partial_sums(x: np.ndarray, w: np.ndarray, fit: dict[str, np.ndarray],
                  spread: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Per centre of one fit: reports, and sums and squared sums of the offsets of its positions."""
    c = np.column_stack([fit["latitude"], fit["longitude"]])
    label = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    off = x - c[label]

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(label, weights=w * values, minlength=len(c))

    q = total((off ** 2).sum(axis=1))
    if spread is not None:
        q += np.bincount(label, weights=spread, minlength=len(c))
    return {"n": total(np.ones(len(x))), "d_lat": total(off[:, 0]), "d_lon": total(off[:, 1]), "q": q}


def _silhouette_sums(x: np.ndarray, w: np.ndarray, fit: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Per centre of one measured fit: the sum of its reports' silhouettes.

    The mean squared distance from a point to a cluster is its squared distance to the cluster's mean plus
    the cluster's variance; within the own cluster the point itself does not count.
    """
    c, n = np.column_stack([fit["latitude"], fit["longitude"]]), fit["n"]
    means = np.column_stack([fit["m_lat"], fit["m_lon"]])
    label = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    rows = np.arange(len(x))
    spread = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2) + fit["var"]
    spread[:, n == 0] = np.inf
    own = spread[rows, label] * n[label] / np.maximum(n[label] - 1, 1)
    spread[rows, label] = np.inf
    other = spread.min(axis=1)
    top = np.maximum(own, other)
    score = np.where((n[label] > 1) & np.isfinite(other) & (top > 0), (other - own) / np.where(top > 0, top, 1), 0.0)
    return {"s": np.bincount(label, weights=w * score, minlength=len(c))}


def fit_group(x: np.ndarray, w: np.ndarray, ks: Sequence[int] = K_RANGE, spread: np.ndarray | None = None,
              draws: int = 1) -> list[tuple[int, float, int, float, float, int]]:
    """Best-silhouette k-means of one group held in memory: (k, silhouette, centre_rank, latitude, longitude,
    reports) per centre; nothing for fewer than two positions.

    A position stands for `w` reports, whose squared distances from it add up to `spread`. Of `draws` starts
    for every k the one with the least sum of squared distances counts.
    """
    best = None
    for k in (k for k in ks if k <= len(x)):
        random, tried = np.random.RandomState(SEED), []
        for _ in range(draws):
            c = _kmeans(x, w, k, random, MAX_ITER, TOLERANCE)
            c = c[np.lexsort((c[:, 1], c[:, 0]))]
            fit = {"latitude": c[:, 0], "longitude": c[:, 1]}
            sums = _partial_sums(x, w, fit, spread)
            tried.append((sums["q"].sum(), len(tried), fit, sums))
        _, _, fit, sums = min(tried, key=lambda t: t[:2])
        some = np.maximum(sums["n"], 1)
        d_lat, d_lon = sums["d_lat"] / some, sums["d_lon"] / some
        fit |= {"n": sums["n"], "m_lat": fit["latitude"] + d_lat, "m_lon": fit["longitude"] + d_lon,
                "var": np.maximum(sums["q"] / some - d_lat ** 2 - d_lon ** 2, 0)}
        score = _silhouette_sums(x, w, fit)["s"].sum() / w.sum()
        if best is None or score > best[1]:
            best = k, score, fit
    if best is None:
        return []
    k, score, fit = best
    return [(k, score, i, lat, lon, round(n)) for i, (lat, lon, n) in enumerate(zip(fit["latitude"], fit["longitude"], fit["n"]), 1)]


def _over_blocks(blocks: DataFrame, fits: DataFrame, group: str, sums: Callable, names: Sequence[str]) -> DataFrame:
    """Add the columns `names`, which `sums` computes per block of positions and centre, to `fits`."""
    columns = [c for c in fits.columns if c != "_blocks"]
    keys = [*columns, "_blocks"]
    numbers = [c for c in columns if c != group]
    schema = ", ".join([*(f"`{c}` {fits.schema[c].dataType.simpleString()}" for c in keys), *(f"{n} double" for n in names)])

    def measure(positions: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
        if positions.empty or centres.empty:
            return pd.DataFrame(columns=[*keys, *names])
        x, w = positions[["latitude", "longitude"]].to_numpy(), positions["w"].to_numpy(dtype="float64")
        centres = centres.sort_values(["k", "centre_rank"])
        values = {c: centres[c].to_numpy() for c in numbers}
        cuts = [*np.flatnonzero(np.diff(values["k"], prepend=-1)), len(centres)]
        parts = [sums(x, w, {c: v[a:b] for c, v in values.items()}) for a, b in zip(cuts, cuts[1:])]
        return centres.assign(**{n: np.concatenate([p[n] for p in parts]) for n in names})[[*keys, *names]]

    spread = fits.withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    partial = blocks.groupBy(group, "_block").cogroup(spread.groupBy(group, "_block")).applyInPandas(measure, schema)
    return partial.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in names])


def _slots(df: DataFrame) -> int:
    """Partitions for steps with few bytes but much work per row, which would else be gathered in one task."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def in_blocks(points: DataFrame, group: str, weight: str | None) -> DataFrame:
    """Distinct positions per group with `w`, their reports, spread over blocks of a bounded size."""
    mass = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    positions = materialize(points.groupBy(group, "latitude", "longitude").agg(mass.alias("w")))
    sizes = positions.groupBy(F.col(group).alias("_g")).agg(
        F.count(F.lit(1)).alias("_positions"), F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_POSITIONS)).cast("int").alias("_blocks"))
    return (positions.join(sizes, F.col(group).eqNullSafe(F.col("_g"))).drop("_g")
            .withColumn("_block", F.pmod(F.xxhash64("latitude", "longitude"), F.col("_blocks")).cast("int"))
            .repartition(_slots(points), group, "_block"))


def _sample_fits(blocks: DataFrame, group: str, ks: Sequence[int]) -> DataFrame:
    """Fits to a sample of each group's positions, chosen by their hashes: the best one, with silhouette and
    points, where the sample holds the whole group, else starting centres for every k."""
    kind = blocks.schema[group].dataType.simpleString()
    by_hash = Window.partitionBy(group).orderBy(F.xxhash64("latitude", "longitude"), "latitude", "longitude")
    sample = blocks.withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= START_SAMPLE)
    names = [group, "_blocks", "k", "silhouette", "centre_rank", "latitude", "longitude", "points"]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x, w = pdf[["latitude", "longitude"]].to_numpy(), pdf["w"].to_numpy(dtype="float64")
        if len(x) == pdf["_positions"].iloc[0]:
            rows = fit_group(x, w, ks)
        else:
            fits = [(k, _kmeans(x, w, k, np.random.RandomState(SEED), START_ROUNDS, TOLERANCE)) for k in ks if k <= len(x)]
            rows = [(k, None, i, *c, None) for k, centres in fits for i, c in enumerate(centres, 1)]
        return pd.DataFrame([(pdf[group].iloc[0], pdf["_blocks"].iloc[0], *row) for row in rows], columns=names)

    return sample.repartition(_slots(blocks), group).groupBy(group).applyInPandas(
        fit, f"`{group}` {kind}, _blocks int, k int, silhouette double, centre_rank int, latitude double, longitude double, points long")


def best_hotspots_per_group(points: DataFrame, group: str, ks: Sequence[int] = K_RANGE,
                            weight: str | None = None) -> DataFrame:
    """Best-silhouette hotspots of each value of `group` (null is one of them): (group, k, silhouette,
    centre_rank, latitude, longitude, points), points counting reports. With `weight`, each input row stands
    for that many reports. Groups with fewer than two distinct positions have no rows.
    """
    sums = ["n", "d_lat", "d_lon", "q"]
    shift = [F.when(F.col("n") > 0, F.col(d) / F.col("n")).otherwise(F.lit(0.0)) for d in ("d_lat", "d_lon")]
    centre = [group, "_blocks", "k", "centre_rank", "latitude", "longitude"]
    fit = Window.partitionBy(group, "k")
    blocks = in_blocks(points, group, weight).persist(StorageLevel.MEMORY_AND_DISK)
    report = [group, "k", "silhouette", "centre_rank", "latitude", "longitude", "points"]
    try:
        fits = materialize(_sample_fits(blocks, group, ks))
        whole, moving = fits.where(F.col("silhouette").isNotNull()).select(*report), fits.where(F.col("silhouette").isNull()).select(*centre)
        if moving.isEmpty():
            return whole
        finished = moving.limit(0)
        for _ in range(MAX_ITER - START_ROUNDS):
            moved = _over_blocks(blocks, moving, group, _partial_sums, sums).select(
                group, "_blocks", "k", "centre_rank", (F.col("latitude") + shift[0]).alias("latitude"),
                (F.col("longitude") + shift[1]).alias("longitude"),
                F.max(F.hypot(*shift)).over(fit).alias("_shift"))
            moved = materialize(moved)
            settled = moved.where(F.col("_shift") <= TOLERANCE).select(*centre)
            finished = finished.unionByName(settled)
            moving = moved.where(F.col("_shift") > TOLERANCE).select(*centre)
            if moving.isEmpty():
                break
        rank = F.row_number().over(fit.orderBy("latitude", "longitude"))
        fits = finished.unionByName(moving).withColumn("centre_rank", rank)
        # The variance around the mean is the mean squared offset from the centre less the mean's own.
        measured = _over_blocks(blocks, fits, group, _partial_sums, sums).select(
            *centre, "n", (F.col("latitude") + shift[0]).alias("m_lat"), (F.col("longitude") + shift[1]).alias("m_lon"),
            F.when(F.col("n") > 0, F.greatest(F.col("q") / F.col("n") - F.pow(shift[0], 2) - F.pow(shift[1], 2), F.lit(0.0)))
            .otherwise(F.lit(0.0)).alias("var"))
        scored = materialize(_over_blocks(blocks, materialize(measured), group, _silhouette_sums, ["s"]))
    finally:
        blocks.unpersist()
    scored = scored.withColumn("silhouette", F.sum("s").over(fit) / F.sum("n").over(fit))
    best = F.max(F.struct("silhouette", -F.col("k"))).over(Window.partitionBy(group))
    chosen = scored.withColumn("_best", -best["col2"]).where(F.col("k") == F.col("_best"))
    return whole.unionByName(chosen.withColumn("points", F.round("n").cast("long")).select(*report))


def hotspot_drift(hourly: DataFrame, hour_col: str = "hour") -> DataFrame:
    """For each hour's centres, the nearest centre of the previous hour and how far it lies (degrees).

    Each hour has at most ten centres, so the previous hour's centres travel as one small array per
    hour and the match is an array expression, not a join of all pairs.
    """
    prev = (hourly.groupBy(hour_col)
            .agg(F.collect_list(F.struct("centre_rank", "latitude", "longitude")).alias("_prev"))
            .select((F.col(hour_col) + F.expr("INTERVAL 1 HOUR")).alias(hour_col), "_prev"))
    joined = hourly.join(prev, hour_col, "left")
    nearest = F.array_min(F.transform("_prev", lambda c: F.struct(
        (F.pow(F.col("latitude") - c["latitude"], 2) + F.pow(F.col("longitude") - c["longitude"], 2)).alias("d2"),
        c["centre_rank"].alias("rank"), c["latitude"].alias("lat"), c["longitude"].alias("lon"))))
    return joined.select(
        hour_col, "k", "silhouette", "centre_rank", "latitude", "longitude", "points",
        nearest["rank"].alias("prev_centre_rank"), nearest["lat"].alias("prev_latitude"),
        nearest["lon"].alias("prev_longitude"), F.sqrt(nearest["d2"]).alias("moved_deg"))
