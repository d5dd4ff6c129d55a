import math

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import jobs


def _nearest(lat, lon, centres):
    best = None
    for rank, (clat, clon) in enumerate(centres, start=1):
        d = (lat - clat) ** 2 + (lon - clon) ** 2
        if best is None or d < best[0]:
            best = (d, rank)
    return best


def test_assignments_and_centres_agree(spark, data_root):
    d = f"{data_root}/sf0.001"
    centres_rows = jobs.hotspot_centers(spark, d).orderBy("centre_rank").collect()
    centres = [(r["latitude"], r["longitude"]) for r in centres_rows]
    assigned = jobs.hotspot_assignments(spark, d).collect()
    positions = {(r["topic"], r["partition"], r["seq"]): (r["latitude"], r["longitude"])
                 for r in jobs.valid_positions(spark, d).collect()}
    assert len(assigned) == len(positions)
    sizes = {}
    for r in assigned:
        lat, lon = positions[(r["topic"], r["partition"], r["seq"])]
        assert _nearest(lat, lon, centres)[1] == r["centre_rank"]
        assert (r["centre_latitude"], r["centre_longitude"]) == centres[r["centre_rank"] - 1]
        sizes[r["centre_rank"]] = sizes.get(r["centre_rank"], 0) + 1
    assert {r["centre_rank"]: r["points"] for r in centres_rows if r["points"]} == sizes


def test_vehicles_per_hotspot(spark, data_root):
    d = f"{data_root}/sf0.001"
    found = jobs.vehicles_per_hotspot(spark, d)
    # Counting reads the positions that the fits read, and does not decode the messages again.
    assert found.inputFiles() and not any("vehicle_envelopes" in f for f in found.inputFiles())
    rows = found.orderBy("centre_rank").collect()
    centres = [(r["latitude"], r["longitude"]) for r in rows]
    per = {}
    for p in jobs.valid_positions(spark, d).collect():
        rank = _nearest(p["latitude"], p["longitude"], centres)[1]
        e = per.setdefault(rank, [0, set()])
        e[0] += 1
        if p["key_vin"] is not None:
            e[1].add(p["key_vin"])
    for r in rows:
        n, vins = per.get(r["centre_rank"], [0, set()])
        assert r["reports"] == n and r["vehicles"] == len(vins)


def test_interval_report_laws(spark, data_root):
    d = f"{data_root}/sf0.001"
    report = jobs.hotspots_per_interval(spark, d).collect()
    points = jobs.valid_positions(spark, d).withColumn(
        "i", F.timestamp_seconds(F.floor(F.unix_seconds("ingest_ts") / 20) * 20)).collect()
    by_interval = {}
    for p in points:
        by_interval.setdefault(p["i"], []).append((p["latitude"], p["longitude"]))
    got = {}
    for r in report:
        got.setdefault(r["interval_start"], []).append(r)
    for start, pts in by_interval.items():
        if len(set(pts)) < 2:
            assert start not in got
            continue
        rows = sorted(got[start], key=lambda r: r["centre_rank"])
        assert 2 <= rows[0]["k"] <= 10
        centres = [(r["latitude"], r["longitude"]) for r in rows]
        assert centres == sorted(centres)
        sizes = {}
        for lat, lon in pts:
            rank = _nearest(lat, lon, centres)[1]
            sizes[rank] = sizes.get(rank, 0) + 1
        assert {r["centre_rank"]: r["points"] for r in rows if r["points"]} == sizes
        assert abs(_brute_silhouette(pts, centres) - rows[0]["silhouette"]) < 1e-6


def _brute_silhouette(pts, centres):
    """Mean silhouette with squared Euclidean distance, straight from its definition."""
    labels = [_nearest(lat, lon, centres)[1] for lat, lon in pts]
    total = 0.0
    for i, (p, li) in enumerate(zip(pts, labels)):
        by = {}
        for j, (q, lj) in enumerate(zip(pts, labels)):
            if i != j:
                by.setdefault(lj, []).append((p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2)
        own = by.get(li)
        if not own:
            continue
        a = sum(own) / len(own)
        others = [sum(v) / len(v) for lab, v in by.items() if lab != li]
        if not others:
            continue
        b = min(others)
        total += (1 - a / b) if a < b else ((b / a - 1) if a > b else 0.0)
    return total / len(pts)


def test_hourly_drift_matches_previous_hour(spark, data_root):
    rows = jobs.hotspot_drift(spark, f"{data_root}/sf0.001").collect()
    by_hour = {}
    for r in rows:
        by_hour.setdefault(r["hour"], []).append(r)
    import datetime as dt
    for hour, centres in by_hour.items():
        prev = by_hour.get(hour - dt.timedelta(hours=1))
        for r in centres:
            if prev is None:
                assert r["prev_centre_rank"] is None
                continue
            d2, rank = _nearest(r["latitude"], r["longitude"], [(p["latitude"], p["longitude"])
                                                                 for p in sorted(prev, key=lambda p: p["centre_rank"])])
            assert rank == r["prev_centre_rank"]
            assert math.isclose(r["moved_deg"], math.sqrt(d2), rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("block", [20_000, 40])
def test_per_fleet_laws_with_whole_and_split_fleets(spark, data_root, monkeypatch, block):
    from fleetlens.operators import hotspot_groups, hotspots

    monkeypatch.setattr(hotspot_groups, "BLOCK_POSITIONS", block)
    d = f"{data_root}/sf0.001"
    rows = jobs.hotspots_per_fleet(spark, d).collect()
    landed = jobs.landed_telemetry(spark, d).select("fleet", "latitude", "longitude").collect()
    by_fleet = {}
    for r in landed:
        by_fleet.setdefault(r["fleet"], []).append((r["latitude"], r["longitude"]))
    got = {}
    for r in rows:
        got.setdefault(r["fleet"], []).append(r)
    for fleet, pts in by_fleet.items():
        if len(set(pts)) < 2:
            assert fleet not in got
            continue
        mine = sorted(got[fleet], key=lambda r: r["centre_rank"])
        centres = [(r["latitude"], r["longitude"]) for r in mine]
        assert 2 <= mine[0]["k"] <= 10 and centres == sorted(centres)
        assert sum(r["points"] for r in mine) == len(pts)
        frame = spark.createDataFrame(pts, "latitude double, longitude double")
        check = hotspots.score(frame, {0: centres})
        assert abs(check[0]["silhouette"] - mine[0]["silhouette"]) < 1e-6
