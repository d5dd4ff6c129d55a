import datetime as dt

import pytest

from fleetlens.operators import activity

T0 = dt.datetime(2024, 1, 1)

# A made-up timeline of three cars: minute, state and position per report.
TIMELINE = """A,1,available,48.10,11.50
A,2,available,48.10,11.50
A,3,booked,48.10,11.50
A,4,booked,48.11,11.50
A,7,booked,48.13,11.50
A,8,available,48.13,11.50
B,1,available,48.20,11.60
B,2,booked,48.20,11.60
B,3,booked,48.21,11.60
C,1,booked,48.15,11.55
C,2,available,48.15,11.55
C,8,available,48.15,11.55"""


def m(minute):
    return T0 + dt.timedelta(minutes=minute)


@pytest.fixture(scope="module")
def archive(spark):
    rows = []
    for line in TIMELINE.splitlines():
        vin, minute, state, lat, lon = line.split(",")
        seq = "ABC".index(vin) * 100 + int(minute)
        rows.append((seq, m(int(minute)), m(int(minute)), vin, "TEST", float(lat), float(lon), state))
    # A full copy of one row: copies must change nothing.
    rows.append(rows[3])
    return spark.createDataFrame(rows, "seq bigint, ingest_ts timestamp, device_ts timestamp, vin string, "
                                       "fleet string, latitude double, longitude double, state string")


def minute_of(ts):
    return None if ts is None else int((ts - T0).total_seconds() // 60)


def test_latest_state(archive):
    got = {(r["vin"], minute_of(r["device_ts"]), r["state"]) for r in activity.vehicle_latest_state(archive).collect()}
    assert got == {("A", 8, "available"), ("B", 3, "booked"), ("C", 8, "available")}
    counts = {(r["state"], r["vehicles"]) for r in
              activity.fleet_state_counts(activity.vehicle_latest_state(archive)).collect()}
    assert counts == {("available", 2), ("booked", 1)}


def test_transitions(archive):
    got = {(r["vin"], minute_of(r["device_ts"]), r["to_state"])
           for r in activity.state_transitions(activity.reports(archive)).collect()}
    assert got == {("A", 3, "booked"), ("A", 8, "available"), ("B", 2, "booked"), ("C", 2, "available")}


@pytest.mark.parametrize("block", [60, 120, 3600])
def test_trips_and_idle_any_block_size(archive, block):
    trips = {(r["vin"], minute_of(r["start_ts"]), minute_of(r["end_ts"]), r["records"], r["distance_m"])
             for r in activity.trips(activity.reports(archive), block_seconds=block).collect()}
    assert trips == {("A", 3, 8, 3, 3336), ("B", 2, None, 2, 1112), ("C", 1, 2, 1, 0)}
    idle = {(r["vin"], minute_of(r["start_ts"]), minute_of(r["end_ts"]), r["records"])
            for r in activity.idle_periods(activity.reports(archive), block_seconds=block).collect()}
    assert idle == {("A", 1, 3, 2), ("A", 8, None, 1), ("B", 1, 2, 1), ("C", 2, None, 2)}


def test_moves(archive):
    got = {(r["vin"], minute_of(r["device_ts"]), r["distance_m"]) for r in activity.vehicle_moves(archive, 60).collect()}
    assert got == {("A", 4, 1112), ("A", 7, 2224), ("B", 3, 1112)}


def test_outages_and_sessions(archive):
    got = {(r["vin"], minute_of(r["last_seen"]), minute_of(r["resumed_at"]))
           for r in activity.connection_outages(archive, 60.0, block_seconds=120).collect()}
    assert got == {("A", 4, 7), ("B", 3, None), ("C", 2, 8)}
    sessions = {(r["vin"], minute_of(r["session_start"]), minute_of(r["session_end"]), r["records"])
                for r in activity.vehicle_sessions(archive, 60.0, block_seconds=120).collect()}
    assert sessions == {("A", 1, 4, 4), ("A", 7, 8, 2), ("B", 1, 3, 3), ("C", 1, 2, 2), ("C", 8, 8, 1)}


def test_timeline_carries_state(archive):
    rows = activity.vehicle_timeline_minutely(activity.reports(archive), block_seconds=120).collect()
    c = sorted((minute_of(r["minute"]), r["state"], r["records"]) for r in rows if r["vin"] == "C")
    assert c == [(1, "booked", 1), (2, "available", 1)] + [(i, "available", 0) for i in range(3, 8)] + [(8, "available", 1)]


def test_order_and_partitioning_do_not_matter(spark, data_root):
    from pyspark.sql import functions as F

    from compare import diff

    archive = spark.read.parquet(f"{data_root}/odd/telemetry_archive.parquet")
    shuffled = archive.repartition(7, F.rand(3)).orderBy(F.rand(5))
    for fn in (lambda a: activity.trips(activity.reports(a)).drop("origin", "destination"), lambda a: activity.connection_outages(a),
               lambda a: activity.vehicle_moves(a), lambda a: activity.vehicle_latest_state(a)):
        extra, missing = diff(fn(archive).collect(), fn(shuffled).collect())
        assert not extra and not missing


def test_runs_cover_every_report_once(spark, data_root):
    from pyspark.sql import functions as F

    archive = spark.read.parquet(f"{data_root}/odd/telemetry_archive.parquet")
    reports = activity.reports(archive)
    runs = activity.runs(reports)
    assert runs.agg(F.sum("records")).first()[0] == reports.count()
    per_vin = {r["vin"]: r["n"] for r in reports.groupBy("vin").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["vin"]: r["n"] for r in runs.groupBy("vin").agg(F.sum("records").alias("n")).collect()}
    assert got == per_vin
