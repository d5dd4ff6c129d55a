"""How long cars were out of contact during their trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import MICROS_PER_SECOND, seconds_between

#: Trips and outages meet in blocks of this length, so that no task holds all of a vehicle's.
BLOCK_SECONDS = 21_600


def _in_blocks(rows: DataFrame, start: Column, end: Column, name: str) -> DataFrame:
    """One row per block that a time range touches, with the part of the range inside as `<name>_from` and
    `<name>_to`, in microseconds."""
    width = BLOCK_SECONDS * MICROS_PER_SECOND
    start, end = F.unix_micros(start), F.unix_micros(end)
    spread = rows.withColumn("block", F.explode(F.sequence(F.floor(start / width), F.floor(end / width))))
    return spread.withColumns({f"{name}_from": F.greatest(start, F.col("block") * width),
                               f"{name}_to": F.least(end, (F.col("block") + 1) * width)})


def trip_connection_gaps(run_rows: DataFrame, outages: DataFrame, as_of: Column) -> DataFrame:
    """Per trip: the outages that overlap it, their seconds within it, and how uncertain its end is.

    `run_rows` are runs of equal state, of which the booked ones are trips; `outages` hold vin, last_seen and
    resumed_at. What is still open lasts until `as_of`. end_margin_s is the time between the trip's last report
    and the one that ended it, null for an open trip: the car was returned at some moment in between.
    """
    trips = run_rows.where(F.col("state") == "booked").select(
        "vin", F.col("run.seq").alias("start_seq"), "start_ts", "end_ts", seconds_between("end_ts", "last_ts").alias("end_margin_s"))
    driven = _in_blocks(trips.select("vin", "start_seq", "start_ts", "end_ts"), F.col("start_ts"), F.coalesce("end_ts", as_of), "trip")
    silent = _in_blocks(outages.select("vin", "last_seen", "resumed_at"), F.col("last_seen"), F.coalesce("resumed_at", as_of), "gap")
    shared = F.least("trip_to", "gap_to") - F.greatest("trip_from", "gap_from")
    found = (driven.join(silent, ["vin", "block"]).withColumn("shared", shared).where("shared > 0")
             .groupBy("start_seq", "last_seen").agg(F.sum("shared").alias("shared"))
             .groupBy("start_seq").agg(F.count("*").alias("outages"), F.sum("shared").alias("shared")))
    return trips.join(found, "start_seq", "left").select(
        "vin", "start_seq", "start_ts", F.coalesce("outages", F.lit(0).cast("long")).alias("outages"),
        (F.coalesce("shared", F.lit(0)) / MICROS_PER_SECOND).alias("silent_s"), "end_margin_s")
