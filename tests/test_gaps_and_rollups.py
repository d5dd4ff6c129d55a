"""Outages within trips and stored vehicle summaries against plain versions."""

import datetime as dt

import pytest
from fleetlens.plans import jobs


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_trip_connection_gaps_match_plain_overlaps(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = [r for r in spark.read.parquet(f"{d}/telemetry_archive.parquet").distinct().collect() if r.vin is not None and r.device_ts]
    as_of, by_vin = max(r.device_ts for r in rows), {}
    for r in jobs.connection_outages(spark, d).collect():
        by_vin.setdefault(r.vin, []).append((r.last_seen, r.resumed_at or as_of))
    reports = {}
    for r in sorted(rows, key=lambda r: (r.device_ts, r.seq)):
        if r.state is not None:
            reports.setdefault(r.vin, []).append(r.device_ts)
    want = {}
    for t in jobs.trips(spark, d).collect():
        end = t.end_ts or as_of
        shared = [min(b, end) - max(a, t.start_ts) for a, b in by_vin.get(t.vin, [])]
        shared = [s for s in shared if s > dt.timedelta(0)]
        last = None
        if t.end_ts:
            times = reports[t.vin]
            last = times[times.index(t.start_ts):][t.records - 1]
        want[t.start_seq] = (t.vin, t.start_ts, len(shared), sum(shared, dt.timedelta(0)).total_seconds(), last and (t.end_ts - last).total_seconds())
    got = {r.start_seq: (r.vin, r.start_ts, r.outages, r.silent_s, r.end_margin_s) for r in jobs.trip_connection_gaps(spark, d).collect()}
    assert set(got) == set(want) and any(w[2] for w in want.values())
    wrong = [(k, got[k], want[k]) for k in want if got[k][:3] != want[k][:3] or abs(got[k][3] - want[k][3]) > 1e-6]
    assert not wrong, wrong[:3]
    # Reports at the same moment make the plain version's last report ambiguous, so only the bulk has to agree.
    assert sum(got[k][4] == want[k][4] for k in want) > 0.99 * len(want)


def test_vehicle_rollup_within_its_error(spark, data_root, scratch):
    d, exact = f"{data_root}/odd", {}
    for r in jobs.telemetry_backfill_merge(spark, d).collect():
        hour = r.device_ts.replace(minute=0, second=0, microsecond=0)
        for period, start in (("hour", hour), ("day", hour.replace(hour=0)), ("month", hour.replace(hour=0, day=1))):
            exact.setdefault((period, start, False, r.fleet), set()).add(r.vin)
            exact.setdefault((period, start, True, None), set()).add(r.vin)
    first = jobs.active_vehicles_rollup(spark, d, f"{scratch}/summaries").collect()
    assert {tuple(r[:4]) for r in first} == set(exact) and len(first) == len(exact)
    assert all(abs(r.vehicles - len(exact[tuple(r[:4])])) <= max(1, 0.15 * len(exact[tuple(r[:4])])) for r in first)
    again = jobs.active_vehicles_rollup(spark, d, f"{scratch}/summaries").collect()  # the same telemetry once more
    assert set(map(tuple, again)) == set(map(tuple, first))
