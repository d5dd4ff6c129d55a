import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from fleetlens.operators import hotspots
from fleetlens.operators import hotspot_groups
from fleetlens.plans import jobs

# Small made-up point sets with known clustering outcomes.
CASES = [
    ([(0, 0), (0, 1), (10, 0), (10, 1)], 2, [(0.0, 0.5), (10.0, 0.5)], 0.990050),
    ([(0, 0), (0, 1), (10, 0)], 2, [(0.0, 0.5), (10.0, 0.0)], 0.660033),
    ([(0, 0), (5, 5)], 2, [(0.0, 0.0), (5.0, 5.0)], 0.0),
    ([(0, 0), (0, 0), (5, 5), (5, 5)], 5, [(0.0, 0.0), (5.0, 5.0)], 1.0),
]


def _points(spark, pts):
    return spark.createDataFrame([(float(a), float(b)) for a, b in pts], "latitude double, longitude double")


@pytest.mark.parametrize("pts,k,centres,sil", CASES)
def test_small_cases(spark, pts, k, centres, sil):
    rows = hotspots.centres_with_sizes(_points(spark, pts), k).collect()
    assert [(round(r["latitude"], 6), round(r["longitude"], 6)) for r in rows] == centres
    assert abs(rows[0]["silhouette"] - sil) < 1e-6
    assert sum(r["points"] for r in rows) == len(pts)


def test_degenerate_inputs_give_no_rows(spark):
    assert hotspots.centres_with_sizes(_points(spark, [(1, 1)] * 4), 2).count() == 0
    assert hotspots.best_fit(_points(spark, [(1, 1)])).count() == 0


def test_silhouette_matches_mllib(spark, data_root):
    pts = jobs.valid_positions(spark, f"{data_root}/sf0.001").select("latitude", "longitude")
    feats = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(pts)
    model = KMeans(k=3, seed=42, maxIter=20, tol=1e-4).fit(feats)
    mllib = ClusteringEvaluator().evaluate(model.transform(feats))
    ours = hotspots.score(pts, {3: hotspots.ranked(model.clusterCenters())})
    assert abs(ours[0]["silhouette"] - mllib) < 1e-6


def test_sweep_laws(spark, data_root):
    pts = jobs.valid_positions(spark, f"{data_root}/sf0.001")
    n = pts.count()
    sweep = jobs.hotspot_k_sweep(spark, f"{data_root}/sf0.001").collect()
    by_k = {}
    for r in sweep:
        by_k.setdefault(r["k"], []).append(r)
    assert set(by_k) == set(range(2, 11))
    for k, rows in by_k.items():
        assert sum(r["points"] for r in rows) == n
        centres = [(r["latitude"], r["longitude"]) for r in sorted(rows, key=lambda r: r["centre_rank"])]
        assert centres == sorted(centres)
        assigned = hotspots.assign(pts, centres)
        worst = assigned.select(F.max("distance_deg")).first()[0]
        assert worst is not None
        cost = assigned.select(F.sum(F.col("distance_deg") ** 2)).first()[0]
        assert abs(cost - rows[0]["cost"]) < 1e-6 * max(1.0, cost)
    best = jobs.hotspots_best(spark, f"{data_root}/sf0.001").collect()
    top = max(by_k, key=lambda k: (by_k[k][0]["silhouette"], -k))
    assert best[0]["k"] == top


def test_fits_keep_their_points_as_vectors(spark, monkeypatch):
    fit, persisted = KMeans.fit, []
    monkeypatch.setattr(KMeans, "fit", lambda self, df: persisted.append(df.storageLevel.useMemory) or fit(self, df))
    assert hotspots.k_sweep(_points(spark, [(0, 0), (0, 1), (10, 0), (10, 1)]), (2, 3)).count() == 5
    assert persisted == [False, False]  # MLlib turns the rows of a persisted frame into vectors in every iteration


def test_groups_find_their_clusters_whatever_their_blocks_and_samples(spark, monkeypatch):
    rng = np.random.RandomState(0)
    x = np.vstack([rng.normal(c, 0.01, size=(50, 2)) for c in [(52.5, 13.4), (52.4, 13.3), (52.6, 13.5)]])
    rows = [("three", *map(float, p)) for p in x] + [(None, 0.0, 0.0), (None, 0.0, 1.0), (None, 9.0, 9.0), ("one", 1.0, 1.0)]
    points = spark.createDataFrame(rows, "g string, latitude double, longitude double")
    for block, sample in ((20_000, 1000), (7, 60)):
        monkeypatch.setattr(hotspot_groups, "BLOCK_POSITIONS", block)
        monkeypatch.setattr(hotspot_groups, "START_SAMPLE", sample)
        got = {}
        for r in hotspot_groups.best_hotspots_per_group(points, "g").orderBy("centre_rank").collect():
            got.setdefault(r["g"], []).append(r)
        assert set(got) == {"three", None}
        assert [r["points"] for r in got["three"]] == [50, 50, 50]
        centres = [(r["latitude"], r["longitude"]) for r in got["three"]]
        assert np.allclose(centres, [x[50:100].mean(axis=0), x[:50].mean(axis=0), x[100:].mean(axis=0)])
        ours = hotspots.score(_points(spark, x), {3: centres})
        assert abs(ours[0]["silhouette"] - got["three"][0]["silhouette"]) < 1e-6
        assert [(r["k"], r["points"]) for r in got[None]] == [(2, 2), (2, 1)]
