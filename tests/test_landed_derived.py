"""Jobs over landed telemetry, checked by SQL over the landed rows (themselves checked against the
brute-force decoder) and over the archive."""

import json
import math

import pytest

from compare import diff, duck
from fleetlens.plans import jobs
from python_decoder import decode


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def con(spark, folder):
    c = duck(folder)
    landed = jobs.landed_telemetry(spark, folder).toPandas()
    c.register("landed_df", landed)
    c.execute("CREATE VIEW landed AS SELECT * FROM landed_df")
    return c


def check(got, con, sql, digits=6):
    extra, missing = diff(got, con.execute(sql).fetchall(), digits)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])


def test_grid_cells(spark, folder, con):
    sql = """SELECT CAST(floor(latitude * 100) AS BIGINT), CAST(floor(longitude * 100) AS BIGINT), count(*),
                    count(DISTINCT vin) FROM landed GROUP BY ALL"""
    check(jobs.grid_cell_density(spark, folder).collect(), con, sql)
    top = f"""SELECT CAST(row_number() OVER (ORDER BY v DESC, r DESC, a, b) AS INTEGER), a, b, r, v FROM
              (SELECT CAST(floor(latitude * 100) AS BIGINT) a, CAST(floor(longitude * 100) AS BIGINT) b,
                      count(*) r, count(DISTINCT vin) v FROM landed GROUP BY ALL) ORDER BY v DESC, r DESC, a, b LIMIT 10"""
    check(jobs.top_cells_by_vehicles(spark, folder).collect(), con, top)


def test_per_fleet_windows(spark, folder, con):
    # Every decoded message with a key counts, valid or not; the landed view holds only valid ones,
    # so the decoded rows are rebuilt here from the brute-force decoder.
    env = spark.read.parquet(f"{folder}/vehicle_envelopes.parquet").distinct().collect()
    rows = []
    for r in env:
        if r["key"] is None:
            continue
        fleet = decode(r["value"])[2]
        rows.append((r["timestamp"], fleet, bytes(r["key"]).decode()))
    got = {(w["window_start"], w["fleet"]): w["alive_vehicles"] for w in jobs.alive_vehicles_per_fleet(spark, folder).collect()}
    want = {}
    for ts, fleet, vin in rows:
        start = ts.replace(second=0, microsecond=0)
        want.setdefault((start, fleet), set()).add(vin)
    assert got == {k: len(v) for k, v in want.items()}


def test_last_position_before_loss(spark, folder, con):
    lost = jobs.lost_vehicles(spark, folder).toPandas()
    con.register("lost_df", lost)
    sql = """SELECT l.window_start, l.vin, p.device_ts, p.state, p.latitude, p.longitude FROM lost_df l
             LEFT JOIN LATERAL (SELECT * FROM landed d WHERE d.vin = l.vin AND d.ingest_ts < l.window_start
                                ORDER BY ingest_ts DESC, seq DESC, partition DESC LIMIT 1) p ON true"""
    check(jobs.lost_vehicle_last_position(spark, folder).collect(), con, sql)


def test_live_trips(spark, folder, con):
    sql = """
    WITH l AS (SELECT *, lag(state) OVER (PARTITION BY vin ORDER BY device_ts, partition, seq) AS prev FROM landed),
    g AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> state THEN 1 ELSE 0 END)
                     OVER (PARTITION BY vin ORDER BY device_ts, partition, seq ROWS UNBOUNDED PRECEDING) AS run FROM l),
    f AS (SELECT vin, run, latitude, longitude,
                 lag(latitude) OVER (PARTITION BY vin, run ORDER BY device_ts, partition, seq) plat,
                 lag(longitude) OVER (PARTITION BY vin, run ORDER BY device_ts, partition, seq) plon FROM g),
    s AS (SELECT vin, run, CAST(sum(floor(2 * 6371008.8 * asin(sqrt(pow(sin((radians(latitude) - radians(plat)) / 2), 2)
             + cos(radians(plat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plon)) / 2), 2))) + 0.5)) AS BIGINT) d
          FROM f WHERE plat IS NOT NULL GROUP BY ALL),
    r AS (SELECT vin, run, min(state) state, first(partition ORDER BY device_ts, partition, seq) sp,
                 first(seq ORDER BY device_ts, partition, seq) ss, min(device_ts) st, count(*) n FROM g GROUP BY ALL),
    e AS (SELECT r.*, lead(st) OVER (PARTITION BY vin ORDER BY run) et, coalesce(s.d, 0) d FROM r LEFT JOIN s USING (vin, run))
    SELECT vin, sp, ss, st, et, n, d FROM e WHERE state = 'booked'"""
    trips = jobs.live_trips(spark, folder)
    check(trips.collect(), con, sql)
    # Messages were decoded once, for the pieces of trips; joining those up does not decode them again.
    assert trips.inputFiles() and not any("vehicle_envelopes" in f for f in trips.inputFiles())


def test_backfill_merge(spark, folder, con):
    sql = """
    WITH c AS (
      SELECT vin, device_ts, 'stream' AS source, seq, ingest_ts, fleet, latitude, longitude, state, 1 AS src FROM landed
      UNION ALL
      SELECT vin, device_ts AT TIME ZONE 'UTC', 'archive', seq, ingest_ts AT TIME ZONE 'UTC', fleet, latitude, longitude,
             state, 0 FROM (SELECT DISTINCT * FROM telemetry_archive WHERE vin IS NOT NULL AND device_ts IS NOT NULL))
    SELECT vin, device_ts, source, seq, ingest_ts, fleet, latitude, longitude, state FROM c
    QUALIFY row_number() OVER (PARTITION BY vin, device_ts
                               ORDER BY ingest_ts IS NOT NULL DESC, ingest_ts DESC, src DESC, seq DESC) = 1"""
    check(jobs.telemetry_backfill_merge(spark, folder).collect(), con, sql)


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_quantiles(spark, folder, con):
    lags = {}
    for fleet, ms in con.execute("SELECT fleet, epoch_ms(ingest_ts) - epoch_ms(device_ts) FROM landed").fetchall():
        lags.setdefault(fleet, []).append(ms)
    for r in jobs.ingest_lag_quantiles(spark, folder).collect():
        vals = lags[r["fleet"]]
        assert r["rows"] == len(vals)
        for col, q in (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)):
            assert _rank_ok(vals, r[col], q), (r["fleet"], col)
    pos = {}
    for fleet, lat, lon in con.execute("SELECT fleet, latitude, longitude FROM landed").fetchall():
        pos.setdefault(fleet, ([], []))
        pos[fleet][0].append(lat)
        pos[fleet][1].append(lon)
    for r in jobs.position_quantiles_per_fleet(spark, folder).collect():
        lat, lon = pos[r["fleet"]]
        for col, vals, q in (("lat_p05", lat, 0.05), ("lat_p50", lat, 0.5), ("lat_p95", lat, 0.95),
                             ("lon_p05", lon, 0.05), ("lon_p50", lon, 0.5), ("lon_p95", lon, 0.95)):
            assert _rank_ok(vals, r[col], q), (r["fleet"], col)


def test_fleet_counts_approx(spark, folder, con):
    exact = {(f, h): n for f, h, n in con.execute(
        "SELECT fleet, date_trunc('hour', ingest_ts), count(DISTINCT vin) FROM landed GROUP BY ALL").fetchall()}
    got = {(r["fleet"], r["hour"]): r["vehicles"] for r in jobs.fleet_vehicle_counts_approx(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(1, 0.15 * n)


def test_payload_profile_and_mismatch(spark, folder):
    env = spark.read.parquet(f"{folder}/vehicle_envelopes.parquet").distinct().collect()
    counts, objects, mismatch = {}, 0, set()
    for r in env:
        dec = decode(r["value"])
        key = None if r["key"] is None else bytes(r["key"]).decode()
        if not (key is not None and dec[1] is not None and key == dec[1]):
            mismatch.add((r["topic"], r["partition"], r["offset"]))
        if dec[6]:
            objects += 1
            for name in set(json.loads(bytes(r["value"]).decode())):
                counts[name] = counts.get(name, 0) + 1
    got = {r["field"]: (r["messages"], r["share"]) for r in jobs.payload_field_profile(spark, folder).collect()}
    assert {k: v[0] for k, v in got.items()} == counts
    assert all(abs(v[1] - counts[k] / objects) < 1e-12 for k, v in got.items())
    got_mis = {(r["topic"], r["partition"], r["seq"]) for r in jobs.key_payload_mismatch(spark, folder).collect()}
    assert got_mis == mismatch


def test_backfill_rerun_changes_nothing(spark, folder, scratch):
    import os

    path = os.path.join(scratch, "telemetry")
    first = jobs.telemetry_backfill_merge(spark, folder, table_path=path).collect()
    second = jobs.telemetry_backfill_merge(spark, folder, table_path=path).collect()
    extra, missing = diff(first, second)
    assert not extra and not missing and len(first) == len(second)


def test_valid_positions_brute_force(spark, folder):
    env = spark.read.parquet(f"{folder}/vehicle_envelopes.parquet").distinct().collect()
    want = set()
    for r in env:
        lat, lon = decode(r["value"])[3:5]
        if lat is not None and lon is not None and math.isfinite(lat) and math.isfinite(lon):
            want.add((r["topic"], r["partition"], r["offset"], lat, lon))
    got = {(r["topic"], r["partition"], r["seq"], r["latitude"], r["longitude"])
           for r in jobs.valid_positions(spark, folder).collect()}
    assert got == want


def test_trip_duration_quantiles(spark, folder, con):
    from fleetlens.plans.expected_sql import TRIPS

    rows = con.execute(f"""
        WITH t AS ({TRIPS}), a AS (SELECT DISTINCT seq, fleet FROM telemetry_archive)
        SELECT a.fleet, (epoch_us(t.end_ts) - epoch_us(t.start_ts)) / 1e6
        FROM t LEFT JOIN a ON a.seq = t.start_seq WHERE t.end_ts IS NOT NULL""").fetchall()
    durations = {}
    for fleet, secs in rows:
        durations.setdefault(fleet, []).append(secs)
    got = jobs.trip_duration_quantiles(spark, folder).collect()
    assert {r["fleet"] for r in got} == set(durations)
    for r in got:
        vals = durations[r["fleet"]]
        assert r["closed_trips"] == len(vals)
        assert _rank_ok(vals, r["p50_s"], 0.5) and _rank_ok(vals, r["p90_s"], 0.9)


def test_pickup_hotspots_laws(spark, folder, con):
    from fleetlens.operators import hotspots
    from fleetlens.plans.expected_sql import TRIPS

    starts = con.execute(f"""
        WITH t AS ({TRIPS}), p AS (SELECT DISTINCT seq, latitude, longitude FROM telemetry_archive)
        SELECT p.latitude, p.longitude FROM t JOIN p ON p.seq = t.start_seq
        WHERE isfinite(p.latitude) AND isfinite(p.longitude)""").fetchall()
    rows = sorted(jobs.pickup_hotspots(spark, folder).collect(), key=lambda r: r["centre_rank"])
    assert 2 <= rows[0]["k"] <= 10
    assert sum(r["points"] for r in rows) == len(starts)
    centres = [(r["latitude"], r["longitude"]) for r in rows]
    check = hotspots.score(spark.createDataFrame(starts, "latitude double, longitude double"), {0: centres})
    assert abs(check[0]["silhouette"] - rows[0]["silhouette"]) < 1e-6
    assert [c["points"] for c in check] == [r["points"] for r in rows]
