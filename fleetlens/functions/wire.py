"""The wire format: keyed JSON position reports inside broker envelopes.

Decoding is permissive: a payload that is not one complete JSON object yields nulls, a field of the
wrong JSON type yields null for that field only, and nothing ever fails the job. Encoding writes
every field, nulls included, so decoding an encoded row gives the row back (device time to the
millisecond).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import RECORD_SCHEMA
from .timecols import col_, millis_to_timestamp, timestamp_to_millis


#: A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def plain_decimal(text: str | Column) -> Column:
    """The number that a text holds, outer white space aside; null when it is no plain decimal number."""
    text = F.regexp_replace(col_(text), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def utf8_text(c: str | Column) -> Column:
    """Binary column decoded as UTF-8 text (null stays null)."""
    return col_(c).cast("string")


#: A JSON string: in double quotes, control characters only as escapes.
PROPER_STRING = r'''"[^"\\\x00-\x1F]*+(?:\\.[^"\\\x00-\x1F]*+)*+"'''


def is_json_object(text: str | Column) -> Column:
    """True when the text is exactly one JSON object (surrounding white space allowed).

    The JSON reader stops after the first complete value. Put between two fields of a larger object, the
    text must therefore leave exactly those fields, whatever follows its first value. The reader also takes
    names and strings in single quotes and control characters inside strings, which JSON does not have. Texts
    with such characters must have no quotes left once their proper strings are taken out.
    """
    text = col_(text)
    keys = F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit(',"b":0}')))
    one = (keys == F.array(F.lit("a"), F.lit("b"))) & text.rlike(r"^\s*\{")
    strict = ~F.regexp_replace(text, PROPER_STRING, "").rlike("""['"]""")
    return F.coalesce(one & F.when(text.rlike(r"['\x00-\x1F]"), strict).otherwise(F.lit(True)), F.lit(False))


def parse_record(text: str | Column) -> Column:
    """The report struct of `RECORD_SCHEMA`, or null when the text is not one JSON object."""
    text = col_(text)
    return F.when(is_json_object(text), F.from_json(text, RECORD_SCHEMA))


def record_fields(record: str | Column) -> list[Column]:
    """Flat columns of a parsed report: device_ts, vin, fleet, latitude, longitude, state."""
    r = col_(record)
    return [
        millis_to_timestamp(r["timeStamp"]).alias("device_ts"),
        r["vin"].alias("vin"),
        r["fleet"].alias("fleet"),
        r["geoData"]["latitude"].alias("latitude"),
        r["geoData"]["longitude"].alias("longitude"),
        r["carStateData"]["state"].alias("state"),
    ]


def encode_record(device_ts="device_ts", vin="vin", fleet="fleet", latitude="latitude",
                  longitude="longitude", state="state") -> Column:
    """JSON text of the nested report; null fields are written as JSON null, NaN as "NaN"."""
    record = F.struct(
        timestamp_to_millis(device_ts).alias("timeStamp"),
        col_(vin).alias("vin"),
        col_(fleet).alias("fleet"),
        F.struct(col_(latitude).alias("latitude"), col_(longitude).alias("longitude")).alias("geoData"),
        F.struct(col_(state).alias("state")).alias("carStateData"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})
