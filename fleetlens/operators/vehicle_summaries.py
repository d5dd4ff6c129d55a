"""Distinct vehicles of any period from stored summaries.

A summary is a HyperLogLog sketch of the vehicles of one fleet and hour. Sketches merge without counting a
vehicle twice, so days, months and totals over all fleets come from them and not from the telemetry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import MICROS_PER_DAY, floor_to, utc_date

#: Sketches have 2 ** 12 registers: an error of about 1.6 %; small numbers are exact.
REGISTERS_LOG2 = 12


def summarize_vehicles(telemetry: DataFrame) -> DataFrame:
    """(hour, fleet, vehicles): the sketch of each fleet and UTC hour of `telemetry` (device_ts, fleet, vin)."""
    return telemetry.where(F.col("device_ts").isNotNull()).groupBy(floor_to("device_ts", 3600).alias("hour"), "fleet").agg(
        F.hll_sketch_agg("vin", REGISTERS_LOG2).alias("vehicles"))


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per fleet and hour; vehicles that several of them hold count once."""
    return summaries.groupBy("hour", "fleet").agg(F.hll_union_agg("vehicles").alias("vehicles"))


def vehicles_per_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct vehicles per UTC hour, day and month, for each fleet and for all fleets together.

    Returns period, period_start, all_fleets, fleet (null for all fleets) and vehicles.
    """
    midnight = lambda day: F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY)
    day = utc_date("hour")
    starts = {"hour": F.col("hour"), "day": midnight(day), "month": midnight(F.trunc(day, "month"))}
    period = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()]))
    per_fleet = (summaries.select(period.alias("p"), "fleet", "vehicles").select("p.*", "fleet", "vehicles")
                 .groupBy("period", "period_start", "fleet").agg(F.hll_union_agg("vehicles").alias("vehicles")))
    total = per_fleet.groupBy("period", "period_start").agg(F.hll_union_agg("vehicles").alias("vehicles"))
    columns = lambda rows, all_fleets, fleet: rows.select(
        "period", "period_start", F.lit(all_fleets).alias("all_fleets"), fleet.alias("fleet"),
        F.hll_sketch_estimate("vehicles").alias("vehicles"))
    return columns(per_fleet, False, F.col("fleet")).unionByName(columns(total, True, F.lit(None).cast("string")))
