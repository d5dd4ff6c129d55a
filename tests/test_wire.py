import datetime as dt
import json
import math

from pyspark.sql import functions as F

from fleetlens.functions.wire import encode_record, is_json_object, parse_record, record_fields

# Payloads are made up for the test: one good report and the usual kinds of damage.
GOOD = ('{"timeStamp":1.7040672E12,"vin":"A","fleet":"TEST","geoData":{"latitude":48.1,"longitude":11.5},'
        '"carStateData":{"state":"booked"}}')
CASES = [
    (GOOD, (48.1, 11.5), "A"),
    ('{"vin":"B"}', (None, None), "B"),
    ('{"vin":"C","geoData":{"latitude":48.1}}', (48.1, None), "C"),
    ('{"vin":"D","geoData":{"latitude":"48.1","longitude":11.5}}', (None, 11.5), "D"),
    ('{"vin":"E","geoData":{"latitude":"NaN","longitude":11.5}}', (math.nan, 11.5), "E"),
    ('{"vin":"F","geoData":{"latitude":"Infinity","longitude":11.5}}', (math.inf, 11.5), "F"),
    ('{"vin":"G","geodata":{"latitude":48.1,"longitude":11.5}}', (None, None), "G"),
    ('{"vin":"H","x":1,"geoData":{"latitude":148,"longitude":11}}', (148.0, 11.0), "H"),
    ('not json', (None, None), None),
    ('{"timeStamp":1.7E12,"vin":"T","fle', (None, None), None),
    ('{"vin":"U"} trailing', (None, None), None),
    ('', (None, None), None),
    (None, (None, None), None),
]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(b):
        return math.isnan(a)
    return a == b


def test_decode_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "v string")
    rows = df.select(*record_fields(parse_record("v"))).collect()
    for (payload, (lat, lon), vin), row in zip(CASES, rows):
        assert _same(row["latitude"], lat), payload
        assert _same(row["longitude"], lon), payload
        assert row["vin"] == vin, payload


def test_device_time_range_and_precision(spark):
    payloads = ['{"timeStamp":1709528453680.9}', '{"timeStamp":1709528453}', '{"timeStamp":0.0}',
                '{"timeStamp":"NaN"}', '{"timeStamp":1709528453680}']
    df = spark.createDataFrame([(p,) for p in payloads], "v string")
    got = [r["device_ts"] for r in df.select(record_fields(parse_record("v"))[0]).collect()]
    expected = dt.datetime(2024, 3, 4, 5, 0, 53, 680000)
    assert got == [expected, None, None, None, expected]


def test_non_string_values_kept_as_json_text(spark):
    df = spark.createDataFrame([('{"vin":12,"fleet":{"a":1}}',)], "v string")
    row = df.select(*record_fields(parse_record("v"))).first()
    assert row["vin"] == "12" and row["fleet"] == '{"a":1}'


def test_is_json_object(spark):
    texts = [' {"a" : 1}\n', '[1,2]', '"x"', '{"a":1} x', '{}', None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(is_json_object("v")).collect()]
    assert got == [True, False, False, False, True, False]


def test_encode_round_trip(spark):
    rows = [(dt.datetime(2024, 3, 3, 1, 2, 3, 456789), " v1 ", "CITY", 52.5, 13.4, "booked"),
            (dt.datetime(2024, 3, 3, 1, 2, 3), "v2", None, float("nan"), None, None)]
    df = spark.createDataFrame(rows, "device_ts timestamp, vin string, fleet string, latitude double, "
                                     "longitude double, state string")
    enc = df.select(encode_record().alias("v"))
    texts = [r["v"] for r in enc.collect()]
    first = json.loads(texts[0])
    assert set(first) == {"timeStamp", "vin", "fleet", "geoData", "carStateData"}
    assert json.loads(texts[1])["fleet"] is None
    assert json.loads(texts[1])["geoData"]["latitude"] == "NaN"
    back = enc.select(*record_fields(parse_record("v"))).collect()
    assert back[0]["device_ts"] == dt.datetime(2024, 3, 3, 1, 2, 3, 456000)
    assert back[0]["vin"] == " v1 " and back[0]["latitude"] == 52.5 and back[0]["state"] == "booked"
    assert math.isnan(back[1]["latitude"]) and back[1]["longitude"] is None and back[1]["fleet"] is None


def test_encode_job_round_trips_archive(spark, data_root):
    from fleetlens.plans import jobs

    d = f"{data_root}/sf0.001"
    enc = jobs.telemetry_encode(spark, d)
    back = enc.select("seq", F.col("key").cast("string").alias("key"),
                      *record_fields(parse_record(F.col("value").cast("string"))))
    archive = spark.read.parquet(f"{d}/telemetry_archive.parquet").dropDuplicates(["seq"]).where("vin is not null")
    joined = archive.alias("a").join(back.alias("b"), "seq")
    bad = joined.where(
        ~F.col("a.vin").eqNullSafe(F.col("b.vin")) | ~F.col("a.vin").eqNullSafe(F.col("key"))
        | ~F.col("a.fleet").eqNullSafe(F.col("b.fleet")) | ~F.col("a.state").eqNullSafe(F.col("b.state"))
        | ~(F.col("a.latitude").eqNullSafe(F.col("b.latitude")) | (F.isnan("a.latitude") & F.isnan("b.latitude")))
        | ~F.timestamp_millis(F.unix_millis("a.device_ts")).eqNullSafe(F.col("b.device_ts")))
    assert joined.count() == archive.count()
    assert bad.count() == 0


def test_only_one_complete_object_is_decoded(spark):
    # Deliberately broken payloads, made up for the test.
    cases = {'{"vin":"A"}': True, ' {"vin":"A"}\n': True, '{}': True, '{"vin":"A"} }': False, '{"vin":"A"}{"vin":"B"}': False,
             '{"vin":"A"},"c":{"d":1}': False, '{"vin":"A"': False, '[1]': False, '1': False, '': False, '{"vin":"A"} x': False}
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert {r[0]: r[1] for r in df.select("text", is_json_object("text")).collect()} == cases


def test_only_strict_json_is_an_object(spark):
    from fleetlens.functions.wire import is_json_object

    # Made-up payloads: the first five are JSON objects.
    texts = ['{"vin":"x"}', '{"vin":"it\'s"}', '{\n\t"a": {"b": [1, "c"]}\r\n}\n', "{}", '{"a":"\\t"}',
             "{'vin':'x'}", '{"vin":\'x\'}', '{"a":"b\tc"}', '{"a":"b\nc"}', '{"a":{"b":"\x01"}}', '{"a":1}{"b":2}', '{"a":1},"c":{"d":2}', "[1]", "{", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    assert [r.ok for r in df.select("i", is_json_object("text").alias("ok")).orderBy("i").collect()] == [True] * 5 + [False] * 10
