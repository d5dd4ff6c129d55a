"""Second chance for quarantined messages: mend what known sender faults broke, and check again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import MAX_DEVICE_MILLIS, MIN_DEVICE_MILLIS, millis_to_timestamp
from ..functions.wire import plain_decimal
from .validation import envelope_reason

#: The report with its numbers as text, so that quoted numbers survive; `geodata` is a known misspelling.
_POSITION = "struct<latitude: string, longitude: string>"
_LENIENT = f"timeStamp string, vin string, fleet string, geoData {_POSITION}, carStateData struct<state: string>"
_MISSPELT = f"geodata {_POSITION}"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _tidy(text: Column) -> Column:
    """Without outer white space, A-Z in lower case."""
    return F.translate(F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+$", ""), _UPPER, _LOWER)


def _device_millis(text: Column) -> Column:
    """Epoch milliseconds; a value that is a plausible time in seconds is taken as seconds."""
    value = plain_decimal(text)
    return F.when(value.between(MIN_DEVICE_MILLIS / 1000, MAX_DEVICE_MILLIS / 1000), value * 1000).otherwise(value)


def mend_messages(quarantine: DataFrame) -> DataFrame:
    """Quarantined messages as flat telemetry after mending, with `reason`, why they were quarantined, and
    `remaining`, the first check that still fails (null for a mended message).

    Mended are: the field `geodata` where `geoData` is missing, numbers written as text, device times in
    seconds, white space and upper case in key, vin and state, and a missing key or vin that the other one
    names. Nothing else is guessed.
    """
    raw = F.col("raw_value")
    known = F.array_contains(F.json_object_keys(raw), "geoData")
    # The one-element explode keeps later filters from repeating the parse.
    parsed = quarantine.withColumn("_r", F.explode(F.array(F.struct(
        F.from_json(raw, _LENIENT).alias("report"), F.from_json(raw, _MISSPELT)["geodata"].alias("misspelt")))))
    position = F.when(known, F.col("_r.report.geoData")).otherwise(F.col("_r.misspelt"))
    key, vin = F.nullif(_tidy(F.col("key_vin")), F.lit("")), F.nullif(_tidy(F.col("_r.report.vin")), F.lit(""))
    mended = parsed.select(
        "topic", "partition", "seq", "ingest_ts", millis_to_timestamp(_device_millis(F.col("_r.report.timeStamp"))).alias("device_ts"),
        F.coalesce(key, vin).alias("key_vin"), F.coalesce(vin, key).alias("vin"), F.col("_r.report.fleet").alias("fleet"),
        plain_decimal(position["latitude"]).alias("latitude"), plain_decimal(position["longitude"]).alias("longitude"),
        _tidy(F.col("_r.report.carStateData.state")).alias("state"), "reason", "raw_value",
        (F.col("reason") != "bad_json").alias("is_object"))
    return mended.withColumn("remaining", envelope_reason(mended)).drop("is_object")
