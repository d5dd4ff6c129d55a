"""Hotspots from summaries against k-means on all positions."""

import datetime as dt

import numpy as np
import pytest
from fleetlens.functions.timecols import floor_to
from fleetlens.operators import hotspot_summaries
from fleetlens.operators.hotspot_groups import fit_group
from fleetlens.plans import jobs
from hypothesis import given
from hypothesis import strategies as st


def exact(x, centres):
    """Sum of squared distances to the nearest centre, and silhouette of that assignment."""
    d = ((x[:, None] - centres[None]) ** 2).sum(2)
    label, scores = d.argmin(1), np.zeros(len(x))
    parts = {c: x[label == c] for c in np.unique(label)}
    away = {c: ((x - p.mean(0)) ** 2).sum(1) + p.var(0).sum() for c, p in parts.items()}
    for c, p in parts.items():
        mine = label == c
        if len(p) > 1 and len(parts) > 1:
            a, b = away[c][mine] * len(p) / (len(p) - 1), np.min([away[o][mine] for o in parts if o != c], axis=0)
            scores[mine] = (b - a) / np.maximum(np.maximum(a, b), 1e-300)
    return d.min(1).sum(), scores.mean()


@pytest.mark.parametrize("folder, most", [("odd", 1000), ("sf0.001", 40), ("sf0.01", 1000)])
def test_rollup_is_close_to_fits_of_all_positions(spark, data_root, monkeypatch, folder, most):
    d = f"{data_root}/{folder}"
    points = jobs.valid_positions(spark, d).withColumn("i", floor_to("ingest_ts", 20)).persist()
    summaries = hotspot_summaries.summarize_intervals(points, "i", most).persist()
    assert summaries.groupBy("i").count().agg({"count": "max"}).first()[0] <= most
    found = {}
    for r in hotspot_summaries.hotspots_of_periods(summaries, "i", 10 * most).collect():
        found.setdefault((r.period, r.period_start), []).append(r)
    wanted = {}
    for p in points.collect():
        hour = p.ingest_ts.replace(minute=0, second=0, microsecond=0)
        for key in (("hour", hour), ("day", hour.replace(hour=0))):
            wanted.setdefault(key, []).append((p.latitude, p.longitude))
    assert set(found) == {k for k, p in wanted.items() if len(set(p)) > 1}
    for key, rows in found.items():
        x, rows = np.array(wanted[key]), sorted(rows, key=lambda r: r.centre_rank)
        cost, score = exact(x, np.array([(r.latitude, r.longitude) for r in rows]))
        assert sum(r.points for r in rows) == len(x) and len(rows) == rows[0].k
        same_k = fit_group(x, np.ones(len(x)), [rows[0].k])
        best = fit_group(x, np.ones(len(x)))
        assert cost <= 1.1 * exact(x, np.array([r[3:5] for r in same_k]))[0] + 1e-9
        assert abs(score - rows[0].silhouette) <= 0.02 and score >= best[0][1] - 0.05


@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180), st.integers(1, 9)), min_size=1, max_size=60), st.integers(4, 20))
def test_merged_cells_keep_counts_means_and_spread(rows, most):
    x, n = np.array([r[:2] for r in rows]), np.array([r[2] for r in rows], float)
    means, total, spread = hotspot_summaries.merge_cells(x, n, np.zeros(len(x)), most)
    assert len(means) <= most and total.sum() == n.sum()
    centre = np.average(x, axis=0, weights=n)
    assert np.allclose(np.average(means, axis=0, weights=total), centre)
    around = lambda p, w: (w * ((p - centre) ** 2).sum(1)).sum()
    assert np.isclose(around(means, total) + spread.sum(), around(x, n))


def test_rerun_replaces_summaries(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    rows = [sorted(map(tuple, jobs.hotspot_rollup(spark, d, f"{scratch}/summaries").collect())) for _ in range(2)]
    assert rows[0] == rows[1] and {type(r[1]) for r in rows[0]} == {dt.datetime}
