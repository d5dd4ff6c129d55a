"""Approximate quantiles per fleet from mergeable sketches (`percentile_approx`).

With accuracy 10,000 the rank error is at most n / 10,000, well inside one percent of the rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import millis_between, seconds_between

ACCURACY = 10_000


def ingest_lag_quantiles(landed: DataFrame) -> DataFrame:
    """Per fleet: rows and approximate p50/p90/p99 of (ingest_ts - device_ts) in milliseconds."""
    lag = millis_between("ingest_ts", "device_ts")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], ACCURACY)
    agg = landed.groupBy("fleet").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("fleet", "rows", F.col("q")[0].cast("long").alias("p50_ms"),
                      F.col("q")[1].cast("long").alias("p90_ms"), F.col("q")[2].cast("long").alias("p99_ms"))


def position_quantiles_per_fleet(landed: DataFrame) -> DataFrame:
    """Per fleet: rows and approximate 5th/50th/95th percentiles of latitude and longitude."""
    probs = [0.05, 0.5, 0.95]
    agg = landed.groupBy("fleet").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("latitude", probs, ACCURACY).alias("lat"),
        F.percentile_approx("longitude", probs, ACCURACY).alias("lon"))
    return agg.select("fleet", "rows",
                      F.col("lat")[0].alias("lat_p05"), F.col("lat")[1].alias("lat_p50"), F.col("lat")[2].alias("lat_p95"),
                      F.col("lon")[0].alias("lon_p05"), F.col("lon")[1].alias("lon_p50"), F.col("lon")[2].alias("lon_p95"))


def trip_duration_quantiles(trip_rows: DataFrame) -> DataFrame:
    """Per fleet of the trip's first report: closed trips and approximate p50/p90 duration (s)."""
    closed = trip_rows.where(F.col("end_ts").isNotNull())
    dur = seconds_between("end_ts", "start_ts")
    agg = closed.groupBy(F.col("origin.fleet").alias("fleet")).agg(
        F.count(F.lit(1)).alias("closed_trips"), F.percentile_approx(dur, [0.5, 0.9], ACCURACY).alias("q"))
    return agg.select("fleet", "closed_trips", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"))
