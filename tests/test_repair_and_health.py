import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.repair import mend_messages
from fleetlens.plans import jobs

T = dt.datetime(2024, 3, 4, 6, 0)


def payload(time="1.7095320E12", vin='"a1"', geo='"geoData":{"latitude":52.5,"longitude":13.4}', state="booked"):
    return f'{{"timeStamp":{time},"vin":{vin},"fleet":"F",{geo},"carStateData":{{"state":"{state}"}}}}'


# Made-up faulty messages: key, payload, quarantine reason, check that still fails after mending.
CASES = [
    ("a1", payload(geo='"geodata":{"latitude":52.5,"longitude":13.4}'), "bad_position", None),
    ("a1", payload(geo='"geoData":null,"geodata":{"latitude":52.5,"longitude":13.4}'), "bad_position", "bad_position"),
    ("a1", payload(geo='"geoData":{"latitude":" 52.5 ","longitude":"13.4"}'), "bad_position", None),
    ("a1", payload(geo='"geoData":{"latitude":"NaN","longitude":13.4}'), "bad_position", "bad_position"),
    ("a1", payload(time="1709532000"), "bad_time", None),
    ("a1", payload(time='"1709532000"'), "bad_time", None),
    ("a1", payload(time="0.0"), "bad_time", "bad_time"),
    ("A1\n", payload(state=" Booked"), "bad_state", None),
    (None, payload(), "key_mismatch", None),
    ("a1", payload(vin='""'), "no_vin", None),
    (None, payload(vin="null"), "no_vin", "no_vin"),
    ("b2", payload(), "key_mismatch", "key_mismatch"),
    ("a1", '{"vin":"a1"', "bad_json", "bad_json"),
    ("a1", None, "no_payload", "no_payload"),
]


def test_known_faults_are_mended_and_nothing_else(spark):
    rows = [("t", 0, i, T, key, raw, reason) for i, (key, raw, reason, _) in enumerate(CASES)]
    quarantine = spark.createDataFrame(rows, "topic string, partition int, seq long, ingest_ts timestamp, key_vin string, "
                                             "raw_value string, reason string")
    got = {r["seq"]: r for r in mend_messages(quarantine).collect()}
    for i, (_, _, reason, remaining) in enumerate(CASES):
        assert (got[i]["reason"], got[i]["remaining"]) == (reason, remaining), CASES[i]
        if remaining is None:
            assert (got[i]["vin"], got[i]["state"], got[i]["latitude"], got[i]["longitude"]) == ("a1", "booked", 52.5, 13.4)
            assert got[i]["device_ts"] == dt.datetime(2024, 3, 4, 6, 0)


def test_rerun_lands_no_message_twice(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    paths = {"table_path": f"{scratch}/telemetry", "quarantine_path": f"{scratch}/quarantine"}
    first = jobs.telemetry_repair(spark, folder, **paths).count()
    assert first > 0 and jobs.telemetry_repair(spark, folder, **paths).count() == first
    left = spark.read.parquet(paths["quarantine_path"]).count()
    assert first + left == jobs.telemetry_quarantine(spark, folder).count()
    message = ["topic", "partition", "seq"]
    assert jobs.telemetry_repair(spark, folder, **paths).join(jobs.landed_telemetry(spark, folder), message).count() == 0
