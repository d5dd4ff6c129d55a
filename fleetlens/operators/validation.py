"""Validation of decoded envelopes and archived rows: the first failing reason of each row.

Valid envelope telemetry is what the ingest job lands; everything else goes to a quarantine table
with its reason, so nothing is silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import in_range_position
from ..schema import DECODED_COLUMNS, VALID_STATES
from .activity import once_per_seq

#: Envelope checks in the order they run; a message's reason is the first that fails.
ENVELOPE_REASONS = ["no_payload", "bad_json", "no_vin", "bad_time", "bad_position", "bad_state",
                    "key_mismatch"]

#: Archive checks in the order they run.
ARCHIVE_REASONS = ["no_vin", "no_time", "bad_position", "bad_state", "conflict"]


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check whose failure condition holds, else null."""
    expr = None
    for name, failed in reversed(checks):
        expr = F.when(failed, F.lit(name)) if expr is None else F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def _no_vin(vin: Column) -> Column:
    return vin.isNull() | (vin == F.lit(""))


def _bad_state(state: Column) -> Column:
    return ~F.coalesce(state.isin(*VALID_STATES), F.lit(False))


def envelope_reason(decoded_raw: DataFrame) -> Column:
    """Reason column over `decode_envelopes(..., keep_raw=True)` output; null when the message is valid."""
    raw = F.col("raw_value")
    return _first_failure([
        ("no_payload", raw.isNull() | raw.rlike(r"^\s*$")),
        ("bad_json", ~F.col("is_object")),
        ("no_vin", _no_vin(F.col("vin"))),
        ("bad_time", F.col("device_ts").isNull()),
        ("bad_position", ~in_range_position()),
        ("bad_state", _bad_state(F.col("state"))),
        ("key_mismatch", F.col("key_vin").isNull() | (F.col("key_vin") != F.col("vin"))),
    ])


def classify_envelopes(decoded_raw: DataFrame) -> DataFrame:
    """Decoded messages with a `reason` column (null for valid ones)."""
    return decoded_raw.withColumn("reason", envelope_reason(decoded_raw))


def landed_telemetry(classified: DataFrame) -> DataFrame:
    """Valid messages as flat telemetry rows: what the ingest job appends to the telemetry table."""
    return classified.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def envelope_quarantine(classified: DataFrame) -> DataFrame:
    """Failing messages with their first failing reason and raw payload text."""
    return (classified.where(F.col("reason").isNotNull())
            .select("topic", "partition", "seq", "ingest_ts", "key_vin", "raw_value", "reason"))


def archive_quarantine(archive: DataFrame) -> DataFrame:
    """Archived rows failing validation, once per seq, with the first failing reason.

    `conflict` marks a row when another row with a lower seq reports the same vehicle and device
    time (a second, contradicting report).
    """
    rows = once_per_seq(archive)
    # Only rows with both keys can conflict; keeping the rest out of the window stops rows with a null
    # key from gathering in one window partition.
    keyed = F.col("vin").isNotNull() & F.col("device_ts").isNotNull()
    with_keys = rows.where(keyed).withColumn(
        "_first_seq", F.min("seq").over(Window.partitionBy("vin", "device_ts")))
    rows = with_keys.unionByName(rows.where(~keyed).withColumn("_first_seq", F.lit(None).cast("long")))
    reason = _first_failure([
        ("no_vin", _no_vin(F.col("vin"))),
        ("no_time", F.col("device_ts").isNull() | F.col("ingest_ts").isNull()),
        ("bad_position", ~in_range_position()),
        ("bad_state", _bad_state(F.col("state"))),
        ("conflict", F.coalesce(F.col("_first_seq") < F.col("seq"), F.lit(False))),
    ])
    return rows.select("seq", "vin", "device_ts", reason.alias("reason")).where(F.col("reason").isNotNull())
