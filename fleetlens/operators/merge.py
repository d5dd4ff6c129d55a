"""Backfill merge: archived flat telemetry into the landed stream telemetry, one row per
(vin, device_ts).

When both sources report a vehicle at the same device time, the candidate with the latest
ingest_ts wins (a null ingest time ranks lowest), then the stream over the archive, then the
higher seq. The merge is a single keyed aggregate, so it is deterministic and idempotent: merging
the result with the same inputs again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .activity import once_per_seq

MERGED_COLUMNS = ["vin", "device_ts", "source", "seq", "ingest_ts", "fleet", "latitude", "longitude", "state"]

#: Source labels and their precedence when ingest times tie.
SOURCE_RANK = {"archive": 0, "stream": 1}


def _candidates(landed: DataFrame, archive: DataFrame) -> DataFrame:
    stream = landed.select("vin", "device_ts", F.lit("stream").alias("source"), "seq", "ingest_ts", "fleet",
                           "latitude", "longitude", "state")
    archived = (once_per_seq(archive.where(F.col("vin").isNotNull() & F.col("device_ts").isNotNull()))
                .select("vin", "device_ts", F.lit("archive").alias("source"), "seq", "ingest_ts", "fleet",
                        "latitude", "longitude", "state"))
    return stream.unionByName(archived)


def merge_rows(candidates: DataFrame) -> DataFrame:
    """Reduce candidate rows (MERGED_COLUMNS) to the winner per (vin, device_ts)."""
    rank = F.when(F.col("source") == "stream", F.lit(SOURCE_RANK["stream"])).otherwise(F.lit(SOURCE_RANK["archive"]))
    priority = F.struct(F.col("ingest_ts").isNotNull().alias("has_ingest"), F.col("ingest_ts"), rank.alias("src"),
                        F.col("seq"))
    values = [c for c in MERGED_COLUMNS if c not in ("vin", "device_ts")]
    won = candidates.groupBy("vin", "device_ts").agg(F.max_by(F.struct(*values), priority).alias("w"))
    return won.select("vin", "device_ts", *[F.col(f"w.{c}").alias(c) for c in values])


def backfill_merge(landed: DataFrame, archive: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The merged telemetry table; with `existing` (a previous merge result) its rows take part as
    candidates too, which makes a rerun over the same inputs a no-op."""
    cands = _candidates(landed, archive)
    if existing is not None:
        cands = existing.select(*MERGED_COLUMNS).unionByName(cands)
    return merge_rows(cands)
