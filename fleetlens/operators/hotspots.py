"""Hotspots: where vehicles gather, found with k-means over reported positions.

Positions are clustered in raw degrees with Euclidean distance, and every report weighs one: a
parked car counts once per report. Reports at one position become one point weighted by their count,
which changes no result and shrinks the input. Fits use MLlib's distributed k-means (k-means||
initialisation, seed 42, at most 20 Lloyd iterations, tolerance 1e-4, weighted). A fit's centres are
a handful of numbers, so everything derived from them -- cluster sizes, cost and the silhouette -- is
computed in two passes over the points for a whole sweep of k, each partition reducing its points to
per-centre partial sums that Spark adds up; assigning rows to centres is a column expression with the
centres as literals.

Centres are ranked 1.. by (latitude, longitude); a point belongs to its nearest centre, ties going to
the lower rank. The silhouette uses squared Euclidean distance like MLlib's evaluator, in closed
form: the mean squared distance from p to cluster C is |p - mean(C)|² + var(lat_C) + var(lon_C).
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's task-side kernels by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42
MAX_ITER = 20
TOLERANCE = 1e-4
K_RANGE = tuple(range(2, 11))

Centres = list[tuple[float, float]]

LAT, LON = "latitude", "longitude"

#: Column holding the number of reports a weighted position stands for.
WEIGHT = "w"


def distinct_points_at_least(points: DataFrame, n: int) -> int:
    """min(number of distinct positions, n); stops reading once n are found."""
    return points.select(LAT, LON).distinct().limit(n).count()


def fit_kmeans(features: DataFrame, k: int, seed: int = SEED, max_iter: int = MAX_ITER,
               tol: float = TOLERANCE):
    """MLlib k-means model fitted on an assembled `features` DataFrame (weighted when it has `w`).

    MLlib keeps its own copy of the points as vectors only when the frame it gets is not persisted itself.
    Selecting from a persisted frame gives one that is not, so the rows are turned into vectors once and not
    again in every iteration.
    """
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features")
    weight = [WEIGHT] if WEIGHT in features.columns else []
    if weight:
        km = km.setWeightCol(WEIGHT)
    return km.fit(features.select("features", *weight))


def ranked(centres: Iterable) -> Centres:
    return sorted((float(c[0]), float(c[1])) for c in centres)


#: Points per partition of the persisted copy the fits iterate over. K-means iterations are short
#: jobs, so small inputs run on few partitions and large ones on many.
POINTS_PER_PARTITION = 100_000

#: Points that fits running side by side may hold in all, as each keeps a copy; about 2 GB.
POINTS_AT_ONCE = 20_000_000


def weighted_positions(points: DataFrame) -> DataFrame:
    """Distinct (latitude, longitude) with `w`, the number of reports at that position.

    Every report weighs one, so a position reported n times is one point of weight n: k-means,
    cluster sizes, cost and silhouette come out exactly as with the repeated points, while the data
    shrinks to distinct positions (parked cars repeat theirs every minute), reduced map-side.
    """
    if WEIGHT in points.columns:
        return points.groupBy(LAT, LON).agg(F.sum(WEIGHT).cast("long").alias(WEIGHT))
    return points.groupBy(LAT, LON).agg(F.count(F.lit(1)).alias(WEIGHT))


def prepare(points: DataFrame) -> tuple[DataFrame, int]:
    """Persisted weighted (latitude, longitude, w, features) copy of the points, sized for iterative
    fitting, and the number of distinct positions. The caller unpersists it."""
    pts = weighted_positions(points).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = pts.count()
        parts = max(1, -(-n // POINTS_PER_PARTITION))
        prepared = (VectorAssembler(inputCols=[LAT, LON], outputCol="features")
                    .transform(pts.repartition(parts)).persist(StorageLevel.MEMORY_AND_DISK))
        prepared.count()
    finally:
        pts.unpersist()
    return prepared, n


def sweep_prepared(prepared: DataFrame, ks: Sequence[int] = K_RANGE, seed: int = SEED, max_iter: int = MAX_ITER,
                   tol: float = TOLERANCE, parallelism: int | None = None) -> dict[int, Centres]:
    """Ranked centres for each k in `ks` up to the number of distinct points (none below two).
    Fits run concurrently; each is a distributed job over the persisted points."""
    distinct = distinct_points_at_least(prepared, max(ks) + 1)
    if distinct < 2:
        return {}
    ks = [k for k in ks if k <= distinct]

    def one(k: int) -> Centres:
        return ranked(fit_kmeans(prepared, k, seed, max_iter, tol).clusterCenters())
    workers = parallelism or len(ks)
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(ks)))) as pool:
        return dict(zip(ks, pool.map(one, ks)))


def sweep_and_score(points: DataFrame, ks: Sequence[int] = K_RANGE, parallelism: int | None = None) -> list[dict]:
    """Fit every k of `ks` and score the fits, reading the source once into a persisted copy."""
    prepared, n = prepare(points)
    try:
        fits = sweep_prepared(prepared, ks, parallelism=parallelism or max(1, POINTS_AT_ONCE // max(1, n)))
        return score(prepared, fits)
    finally:
        prepared.unpersist()


def squared_distance(centre: tuple[float, float], lat: Column | None = None, lon: Column | None = None) -> Column:
    lat = F.col(LAT) if lat is None else lat
    lon = F.col(LON) if lon is None else lon
    return F.pow(lat - F.lit(centre[0]), 2) + F.pow(lon - F.lit(centre[1]), 2)


def nearest(centres: Centres, lat: Column | None = None, lon: Column | None = None) -> Column:
    """Struct (d2, rank) of the nearest centre: squared distance and 1-based rank, ties to the lower rank;
    null without centres."""
    options = [F.struct(squared_distance(c, lat, lon).alias("d2"), F.lit(i).alias("rank"))
               for i, c in enumerate(centres, start=1)]
    if not options:
        return F.lit(None).cast("struct<d2: double, rank: int>")
    return options[0] if len(options) == 1 else F.least(*options)


def assign(points: DataFrame, centres: Centres) -> DataFrame:
    """Points with centre_rank, centre_latitude, centre_longitude and distance_deg of the nearest centre (null
    without centres)."""
    near = nearest(centres)
    lat_of = F.element_at(F.array(*[F.lit(c[0]) for c in centres]).cast("array<double>"), near["rank"])
    lon_of = F.element_at(F.array(*[F.lit(c[1]) for c in centres]).cast("array<double>"), near["rank"])
    return points.select("*", near["rank"].alias("centre_rank"), lat_of.alias("centre_latitude"),
                         lon_of.alias("centre_longitude"), F.sqrt(near["d2"]).alias("distance_deg"))


_PARTIAL_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()), T.StructField("rank", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("s_lat", T.DoubleType()), T.StructField("s_lon", T.DoubleType()),
    T.StructField("q_lat", T.DoubleType()), T.StructField("q_lon", T.DoubleType()), T.StructField("cost", T.DoubleType()),
])
_SIL_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()), T.StructField("rank", T.IntegerType()), T.StructField("s_sum", T.DoubleType()),
])


def _nearest_np(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """0-based index of the nearest centre (ties to the lower index) and its squared distance."""
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    idx = d.argmin(axis=1)
    return idx, d[np.arange(len(x)), idx]


def _cluster_partials(batches, fits: dict[int, np.ndarray]):
    """Per (k, rank) partial sums over one partition: count, sums and squared sums of the offsets from
    the centre (centred, so the variance keeps its precision), and the cost."""
    acc = {}
    for pdf in batches:
        x = pdf[[LAT, LON]].to_numpy(dtype="float64")
        w = pdf[WEIGHT].to_numpy(dtype="float64")
        for k, c in fits.items():
            idx, d2 = _nearest_np(x, c)
            for j in np.unique(idx):
                sel = idx == j
                off = x[sel] - c[j]
                ws = w[sel]
                row = acc.setdefault((k, int(j) + 1), np.zeros(6))
                row += [ws.sum(), (ws * off[:, 0]).sum(), (ws * off[:, 1]).sum(), (ws * off[:, 0] ** 2).sum(),
                        (ws * off[:, 1] ** 2).sum(), (ws * d2[sel]).sum()]
    if acc:
        keys = list(acc)
        vals = np.array([acc[key] for key in keys])
        yield pd.DataFrame({"k": [key[0] for key in keys], "rank": [key[1] for key in keys],
                            "n": np.rint(vals[:, 0]).astype("int64"), "s_lat": vals[:, 1], "s_lon": vals[:, 2],
                            "q_lat": vals[:, 3], "q_lon": vals[:, 4], "cost": vals[:, 5]})


def _silhouette_partials(batches, fits: dict[int, np.ndarray], stats: dict[int, np.ndarray]):
    """Per (k, rank) partial sums of the point silhouettes over one partition.

    `stats[k]` rows are (n, mean_lat, mean_lon, var_lat + var_lon) per centre (n = 0 for empty ones).
    The mean squared distance from p to cluster C is |p - mean(C)|² + var(C); a uses the own cluster
    scaled by n/(n-1), b the nearest other non-empty cluster. Singletons score 0.
    """
    acc = {}
    for pdf in batches:
        x = pdf[[LAT, LON]].to_numpy(dtype="float64")
        w = pdf[WEIGHT].to_numpy(dtype="float64")
        rows = np.arange(len(x))
        for k, c in fits.items():
            st = stats[k]
            idx, _ = _nearest_np(x, c)
            spread = ((x[:, None, :] - st[None, :, 1:3]) ** 2).sum(axis=2) + st[None, :, 3]
            spread[:, st[:, 0] == 0] = np.inf
            n_own = st[idx, 0]
            a = np.where(n_own > 1, spread[rows, idx] * n_own / np.maximum(n_own - 1, 1), 0.0)
            others = spread.copy()
            others[rows, idx] = np.inf
            b = others.min(axis=1)
            with np.errstate(divide="ignore", invalid="ignore"):
                sv = np.where(a < b, 1 - a / b, np.where(a > b, b / a - 1, 0.0))
            sv = np.where((n_own <= 1) | ~np.isfinite(b), 0.0, sv)
            sums = np.bincount(idx, weights=sv * w, minlength=len(c))
            for j in np.unique(idx):
                acc[(k, int(j) + 1)] = acc.get((k, int(j) + 1), 0.0) + sums[j]
    if acc:
        keys = list(acc)
        yield pd.DataFrame({"k": [key[0] for key in keys], "rank": [key[1] for key in keys],
                            "s_sum": [acc[key] for key in keys]})


def score(points: DataFrame, fits: dict[int, Centres]) -> list[dict]:
    """Per (k, centre_rank): centre, points, cluster silhouette, plus each k's mean silhouette and
    cost (sum of squared distances to the nearest centre).

    Points may carry a weight `w` (reports at the position); without it each row weighs one.
    Two passes over the points for all fits together. In each, every partition reduces its points
    with numpy to at most sum(k) rows of partial sums, and Spark adds the partials per (k, rank):
    the first pass gives cluster sizes, means, variances and cost, the second the silhouette sums.
    """
    if not fits:
        return []
    ks = sorted(fits)
    arrays = {k: np.array(fits[k], dtype="float64") for k in ks}
    weight = F.col(WEIGHT) if WEIGHT in points.columns else F.lit(1)
    pts = points.select(LAT, LON, weight.cast("long").alias(WEIGHT))
    part = (pts.mapInPandas(lambda it: _cluster_partials(it, arrays), _PARTIAL_SCHEMA)
            .groupBy("k", "rank").agg(*[F.sum(c).alias(c) for c in ("n", "s_lat", "s_lon", "q_lat", "q_lon", "cost")])
            .collect())
    stats_rows: dict[int, dict[int, dict]] = {k: {} for k in ks}
    for r in part:
        k, rank, n = r["k"], r["rank"], r["n"]
        c_lat, c_lon = fits[k][rank - 1]
        m_lat, m_lon = r["s_lat"] / n, r["s_lon"] / n
        var = max(r["q_lat"] / n - m_lat ** 2, 0.0) + max(r["q_lon"] / n - m_lon ** 2, 0.0)
        stats_rows[k][rank] = {"n": n, "mlat": c_lat + m_lat, "mlon": c_lon + m_lon, "var": var, "cost": r["cost"]}
    stats = {k: np.array([[stats_rows[k][i]["n"], stats_rows[k][i]["mlat"], stats_rows[k][i]["mlon"],
                           stats_rows[k][i]["var"]] if i in stats_rows[k] else [0, 0.0, 0.0, 0.0]
                          for i in range(1, len(fits[k]) + 1)], dtype="float64") for k in ks}
    sil = (pts.mapInPandas(lambda it: _silhouette_partials(it, arrays, stats), _SIL_SCHEMA)
           .groupBy("k", "rank").agg(F.sum("s_sum").alias("s_sum"))
           .collect())
    s_sum = {(r["k"], r["rank"]): r["s_sum"] for r in sil}
    out = []
    for k in ks:
        clusters = stats_rows[k]
        total_n = sum(st["n"] for st in clusters.values())
        total_s = sum(s_sum.get((k, rank), 0.0) for rank in clusters)
        total_cost = sum(st["cost"] for st in clusters.values())
        for rank, (lat, lon) in enumerate(fits[k], start=1):
            n = clusters[rank]["n"] if rank in clusters else 0
            out.append({
                "k": k, "centre_rank": rank, "latitude": lat, "longitude": lon, "points": n,
                "cluster_silhouette": (s_sum.get((k, rank), 0.0) / n) if n else None,
                "silhouette": total_s / total_n, "cost": total_cost,
            })
    return out


def best_k(scored: list[dict]) -> int | None:
    """k with the highest silhouette, ties to the smaller k."""
    best = None
    for row in sorted(scored, key=lambda r: r["k"]):
        if best is None or row["silhouette"] > best[1]:
            best = (row["k"], row["silhouette"])
    return None if best is None else best[0]


SCORED_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()), T.StructField("centre_rank", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("points", T.LongType()), T.StructField("cluster_silhouette", T.DoubleType()),
    T.StructField("silhouette", T.DoubleType()), T.StructField("cost", T.DoubleType()),
])


def scored_frame(spark: SparkSession, scored: list[dict]) -> DataFrame:
    """The per-centre model summary (at most sum(k) rows) as a DataFrame."""
    return spark.createDataFrame([tuple(r[f.name] for f in SCORED_SCHEMA.fields) for r in scored],
                                 SCORED_SCHEMA)


def centres_with_sizes(points: DataFrame, k: int = 4) -> DataFrame:
    """Fit k-means with `k` (capped at the distinct points) and return ranked centres with sizes,
    cluster silhouettes and the overall silhouette."""
    prepared, _ = prepare(points)
    try:
        distinct = distinct_points_at_least(prepared, k)
        fits = sweep_prepared(prepared, [min(k, distinct)]) if distinct >= 2 else {}
        scored = score(prepared, fits)
    finally:
        prepared.unpersist()
    return scored_frame(points.sparkSession, scored)


def k_sweep(points: DataFrame, ks: Sequence[int] = K_RANGE, parallelism: int | None = None) -> DataFrame:
    """Every fit of the sweep: (k, centre_rank, latitude, longitude, points, silhouette, cost, ...)."""
    return scored_frame(points.sparkSession, sweep_and_score(points, ks, parallelism))


def best_fit(points: DataFrame, ks: Sequence[int] = K_RANGE, parallelism: int | None = None) -> DataFrame:
    """Centres of the fit with the best silhouette over `ks` (ties to the smaller k)."""
    scored = sweep_and_score(points, ks, parallelism)
    k = best_k(scored)
    return scored_frame(points.sparkSession, [r for r in scored if r["k"] == k])


def centres_of(summary: DataFrame) -> Centres:
    """Ranked centres from a model summary DataFrame (small by construction: at most 10 rows)."""
    rows = summary.select("centre_rank", LAT, LON).orderBy("centre_rank").collect()
    return [(r[LAT], r[LON]) for r in rows]
