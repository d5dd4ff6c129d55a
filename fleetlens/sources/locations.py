"""The location file: known places, one comma-separated line each.

Field 1 (counting from 0) is the latitude and field 3 the longitude. A field that is missing or not a
plain decimal number gives null instead of failing the job; extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.wire import plain_decimal

#: Latitude, zone label and longitude positions among the comma-separated fields.
LATITUDE_FIELD = 1
ZONE_FIELD = 2
LONGITUDE_FIELD = 3


def _field_as_double(line: Column, index: int) -> Column:
    return plain_decimal(F.get(F.split(line, ",", -1), index))


def scan_locations(lines: DataFrame) -> DataFrame:
    """(line_no, latitude, longitude) for every line, bad lines included (with nulls)."""
    line = F.col("line")
    return lines.select(
        "line_no",
        _field_as_double(line, LATITUDE_FIELD).alias("latitude"),
        _field_as_double(line, LONGITUDE_FIELD).alias("longitude"),
    )


def usable_locations(scanned: DataFrame) -> DataFrame:
    """Locations with both coordinates present and within |lat| <= 90, |lon| <= 180."""
    return scanned.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180))


def location_zones(lines: DataFrame) -> DataFrame:
    """(line_no, zone): the zone label of each line (field 2, white space trimmed; null when missing
    or empty)."""
    raw = F.get(F.split(F.col("line"), ",", -1), ZONE_FIELD)
    zone = F.regexp_replace(raw, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return lines.select("line_no", F.when(zone != "", zone).alias("zone"))
