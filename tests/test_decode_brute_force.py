import math

import pytest

from fleetlens.plans import jobs
from python_decoder import decode, reason


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_decoder_matches_python_json(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    env = spark.read.parquet(f"{d}/vehicle_envelopes.parquet").collect()
    expected = {}
    for r in env:
        expected[(r["topic"], r["partition"], r["offset"])] = (r, decode(r["value"]))
    got = jobs.telemetry_decode(spark, d).collect()
    assert len(got) == len(expected)
    fields = ["device_ts", "vin", "fleet", "latitude", "longitude", "state"]
    mismatches = []
    for row in got:
        env_row, dec = expected[(row["topic"], row["partition"], row["seq"])]
        for i, f in enumerate(fields):
            if not _same(row[f], dec[i]):
                mismatches.append((f, row[f], dec[i], bytes(env_row["value"] or b"")[:120]))
        assert row["key_vin"] == (None if env_row["key"] is None else bytes(env_row["key"]).decode())
    assert mismatches == []


@pytest.mark.parametrize("folder", ["odd"])
def test_quarantine_and_landing_match(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    env = spark.read.parquet(f"{d}/vehicle_envelopes.parquet").collect()
    expected = {}
    for r in env:
        expected[(r["topic"], r["partition"], r["offset"])] = reason(r["value"], r["key"], decode(r["value"]))
    quarantined = {(r["topic"], r["partition"], r["seq"]): r["reason"]
                   for r in jobs.telemetry_quarantine(spark, d).collect()}
    landed = {(r["topic"], r["partition"], r["seq"]) for r in jobs.landed_telemetry(spark, d).collect()}
    assert quarantined == {k: v for k, v in expected.items() if v is not None}
    assert landed == {k for k, v in expected.items() if v is None}


def test_clock_skew_against_python(spark, data_root):
    import json

    d = f"{data_root}/odd"
    env = spark.read.parquet(f"{d}/vehicle_envelopes.parquet").where("key is not null").distinct().collect()
    per = {}
    for r in env:
        vin = bytes(r["key"]).decode()
        dec = decode(r["value"])
        raw = None
        try:
            obj = json.loads(bytes(r["value"]).decode()) if r["value"] is not None else None
            raw = obj.get("timeStamp") if isinstance(obj, dict) else None
        except ValueError:
            pass
        secs = isinstance(raw, (int, float)) and not isinstance(raw, bool) and 946_684_800 <= raw <= 4_102_444_800
        offs = None if dec[0] is None else (r["timestamp"] - dec[0]).total_seconds() * 1000
        e = per.setdefault(vin, [0, 0, []])
        e[0] += 1
        e[1] += int(secs)
        if offs is not None:
            e[2].append(round(offs))
    got = {r["vin"]: r for r in jobs.vehicle_clock_skew(spark, d).collect()}
    assert set(got) == set(per)
    for vin, (n, secs, offs) in per.items():
        row = got[vin]
        assert row["messages"] == n and row["seconds_clock"] == secs and row["timed"] == len(offs)
        if offs:
            offs.sort()
            rank = offs.index(row["median_offset_ms"]) if row["median_offset_ms"] in offs else -1
            target = max(0, math.ceil(0.5 * len(offs)) - 1)
            assert rank >= 0 and abs(rank - target) <= max(1, 0.01 * len(offs)) or offs[target] == row["median_offset_ms"]
