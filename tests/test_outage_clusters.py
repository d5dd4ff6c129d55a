"""Shared outages at places where a flat map would part or miss them."""

import datetime as dt

import numpy as np

from fleetlens.operators import outage_clusters
from fleetlens.operators.outage_clusters import shared_outages

START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _archive(spark, reports):
    """Made-up reports (vin, seconds after START, latitude, longitude)."""
    rows = [(seq, vin, START + dt.timedelta(seconds=s), lat, lon) for seq, (vin, s, lat, lon) in enumerate(reports)]
    return spark.createDataFrame(rows, "seq long, vin string, device_ts timestamp, latitude double, longitude double")


def test_outages_are_shared_across_the_date_line_and_in_chains(spark):
    lost = [(f"east{i}", i, 10.0, 179.999) for i in range(2)] + [(f"west{i}", i, 10.0, -179.999) for i in range(2)]
    # Each car is 400 m and 50 s from the next, so only the chain joins the first with the last.
    lost += [(f"chain{i}", 50 * i, 20.0 + 0.0036 * i, 5.0) for i in range(12)]
    lost += [("pair0", 0, 30.0, 5.0), ("pair1", 0, 30.0, 5.0), ("nowhere", 0, float("nan"), 5.0)]
    # Three lose their connection here while four others go on reporting, which points to the three units.
    lost += [(f"unit{i}", 0, 40.0, 5.0) for i in range(3)]
    online = [(f"fine{i}", s, 40.0, 5.0) for i in range(4) for s in range(0, 2000, 40)]
    got = {r.first_vin: r for r in shared_outages(_archive(spark, lost + online)).collect()}
    assert {k: (r.outages, r.vehicles) for k, r in got.items()} == {"east0": (4, 4), "chain1": (12, 12)}
    assert abs(got["chain1"].latitude - (20 + 0.0036 * 5.5)) < 1e-9


def test_one_failure_of_many_cars_is_one_row(spark):
    lost = [(f"car{i:04}", i % 60, 50.0 + i % 37 * 1e-4, 8.0 + i % 41 * 1e-4) for i in range(1500)]
    got = shared_outages(_archive(spark, lost + [("late", 5000, 0.0, 0.0)])).collect()
    assert [(r.first_vin, r.outages, r.vehicles) for r in got] == [("car0000", 1500, 1500)]


def test_no_reports_no_outages(spark):
    assert shared_outages(_archive(spark, [])).collect() == []


def test_vehicles_near_a_point_are_counted_as_by_comparing_all_pairs():
    rng = np.random.default_rng(5)
    rows = np.column_stack([rng.integers(0, 600, 4000) * 1e6, *rng.uniform(0, 2000, (3, 4000))])
    vehicle, points = np.sort(rng.integers(0, 700, 4000)), rows[::8]
    apart = np.abs(points[:, None, :] - rows[None, :, :])
    near = (apart[..., 0] <= 60e6) & ((apart[..., 1:] ** 2).sum(axis=2) <= 500 ** 2)
    expected = [len(set(vehicle[row])) for row in near]
    assert outage_clusters._vehicles_near(points, rows, vehicle, 500.0, 60.0).tolist() == expected


def test_pairs_of_outages_and_reports_are_not_moved(spark):
    """Rows are dealt to their cubes once; what is found there are counts."""
    reports = _archive(spark, [(f"car{i}", i, 10.0, 5.0) for i in range(5)]).selectExpr("vin", "device_ts AS at", "latitude", "longitude")
    outages = reports.where("vin < 'car4'").selectExpr("CAST(substring(vin, 4) AS long) AS id", "*")
    crowds = outage_clusters._crowds(outages, reports, 500.0, 60.0, 3)
    assert sorted(map(tuple, crowds.collect())) == [(i, 4, 5) for i in range(4)]
    plan = crowds._jdf.queryExecution().sparkPlan().toString() + crowds._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
