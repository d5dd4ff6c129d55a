"""A row-at-a-time decoder written with Python's json module, used only as a brute-force check of
the Spark decoder and validator."""

from __future__ import annotations

import datetime as dt
import json
import math

SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf, "-Infinity": -math.inf}


def _double(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        return SPECIAL.get(v)
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def decode(value: bytes | None):
    """(device_ts, vin, fleet, latitude, longitude, state, is_object) of one payload."""
    if value is None:
        return (None,) * 6 + (False,)
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return (None,) * 6 + (False,)
    if not isinstance(obj, dict):
        return (None,) * 6 + (False,)
    ts = _double(obj.get("timeStamp"))
    device_ts = None
    if ts is not None and not math.isnan(ts) and 946_684_800_000 <= ts <= 4_102_444_800_000:
        device_ts = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=math.floor(ts))
    geo = obj.get("geoData")
    geo = geo if isinstance(geo, dict) else {}
    car = obj.get("carStateData")
    car = car if isinstance(car, dict) else {}
    return (device_ts, _text(obj.get("vin")), _text(obj.get("fleet")), _double(geo.get("latitude")),
            _double(geo.get("longitude")), _text(car.get("state")), True)


def reason(value, key, decoded):
    device_ts, vin, fleet, lat, lon, state, is_object = decoded
    text = None if value is None else bytes(value).decode("utf-8", errors="replace")
    if text is None or text.strip() == "":
        return "no_payload"
    if not is_object:
        return "bad_json"
    if vin is None or vin == "":
        return "no_vin"
    if device_ts is None:
        return "bad_time"
    if (lat is None or lon is None or not math.isfinite(lat) or not math.isfinite(lon)
            or abs(lat) > 90 or abs(lon) > 180):
        return "bad_position"
    if state not in ("available", "booked"):
        return "bad_state"
    key_text = None if key is None else bytes(key).decode("utf-8", errors="replace")
    if key_text is None or key_text != vin:
        return "key_mismatch"
    return None
