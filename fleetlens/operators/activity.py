"""Vehicle activity recovered from telemetry: latest state, state changes, trips, idle periods,
moves, sessions, outages and daily figures.

A simulated or real car *causes* bookings, moves and outages; these operators *recover* them from
the reports. Per-vehicle order is (device_ts, seq). Every ordered step goes through the block-split
helpers of `sequence`, blocked by device-time bucket, so a vehicle that floods the feed is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import finite_position, haversine_m, rounded_metres
from ..functions.timecols import MICROS_PER_DAY, MICROS_PER_SECOND, bucket, millis_between, seconds_between, utc_date
from ..session import materialize
from .runs import BLOCK_SECONDS, runs
from .sequence import with_carried, with_neighbour, with_running_sum

ORDER = ["device_ts", "seq"]


def once_per_seq(archive: DataFrame) -> DataFrame:
    """Archive rows with exact copies removed (rows equal in seq are copies).

    Copies agree in every column, so a distinct over the selected columns keeps one row per seq; it
    runs as a hash aggregate with map-side reduction (keeping the first value per seq would need a
    sort). Callers filter and project before calling this, so the filter reaches the parquet scan and
    fewer bytes are shuffled.
    """
    if archive.isStreaming:
        return archive.dropDuplicates(["seq"])
    return archive.distinct()


def reports(archive: DataFrame, columns: Sequence[str] = ("fleet", "latitude", "longitude")) -> DataFrame:
    """Rows fit for state logic: once per seq, with vin, device_ts and state present.

    `columns` names what is needed besides vin, seq, device_ts and state.
    """
    usable = F.col("vin").isNotNull() & F.col("device_ts").isNotNull() & F.col("state").isNotNull()
    return once_per_seq(archive.where(usable).select("vin", "seq", "device_ts", "state", *columns))


def _blocked(df: DataFrame, ts: str = "device_ts", block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    return df.withColumn("_blk", bucket(ts, block_seconds))


def latest_state(rows: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Each vehicle's last report by `order` (default device_ts, then seq), values as stored.

    A plain aggregate with partial aggregation: a vehicle with many reports is reduced map-side.
    """
    order = order or ORDER
    cols = [c for c in rows.columns if c != "vin"]
    last = rows.groupBy("vin").agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("r"))
    return last.select("vin", *[F.col(f"r.{c}").alias(c) for c in cols])


def vehicle_latest_state(archive: DataFrame) -> DataFrame:
    """Latest (vin, fleet, device_ts, seq, state, latitude, longitude) per vehicle."""
    rows = reports(archive).select("vin", "fleet", "device_ts", "seq", "state", "latitude", "longitude")
    return latest_state(rows).select("vin", "fleet", "device_ts", "seq", "state", "latitude", "longitude")


def fleet_state_counts(latest: DataFrame) -> DataFrame:
    """Vehicles per (fleet, state) from their latest state; spellings are kept apart."""
    return latest.groupBy("fleet", "state").agg(F.count(F.lit(1)).alias("vehicles"))


def positions_as_of(archive: DataFrame, as_of) -> DataFrame:
    """Every vehicle's last known finite position and state at device time `as_of`."""
    rows = (once_per_seq(archive.where(
                F.col("vin").isNotNull() & F.col("device_ts").isNotNull() & finite_position()
                & (F.col("device_ts") <= F.lit(as_of).cast("timestamp"))))
            .select("vin", "device_ts", "seq", "state", "latitude", "longitude"))
    return latest_state(rows).select("vin", "device_ts", "seq", "state", "latitude", "longitude")


def _with_previous_state(rows: DataFrame, order: list[str], block_seconds: int) -> DataFrame:
    return with_neighbour(_blocked(rows, block_seconds=block_seconds), "vin", order, ["state"], "_blk",
                          "prev", "prev")


def state_transitions(rows: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Every report whose state differs from the vehicle's previous report (exact text)."""
    prev = _with_previous_state(rows.select("vin", "seq", "device_ts", "state"), ORDER, block_seconds)
    return (prev.where(F.col("prev").isNotNull() & (F.col("prev.state") != F.col("state")))
            .select("vin", "seq", "device_ts", F.col("prev.state").alias("from_state"),
                    F.col("state").alias("to_state")))


def trips(rows: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Runs of `booked` reports: vin, start_seq, start_ts, end_ts, records, distance_m, origin (the
    first report) and destination (the report that ends the trip, null while it is open)."""
    return (runs(rows, ORDER, block_seconds).where(F.col("state") == "booked")
            .select("vin", F.col("run.seq").alias("start_seq"), "start_ts", "end_ts", "records", "distance_m",
                    F.col("run").alias("origin"), F.col("end_run").alias("destination")))


def idle_periods(rows: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Runs of `available` reports: vin, start_seq, start_ts, end_ts, records, origin (the first report)."""
    return (runs(rows, ORDER, block_seconds).where(F.col("state") == "available")
            .select("vin", F.col("run.seq").alias("start_seq"), "start_ts", "end_ts", "records",
                    F.col("run").alias("origin")))


def positioned(archive: DataFrame) -> DataFrame:
    """Once per seq, with vin, device_ts and a finite position."""
    return once_per_seq(archive.where(
        F.col("vin").isNotNull() & F.col("device_ts").isNotNull() & finite_position()))


def _steps(located: DataFrame, block_seconds: int) -> DataFrame:
    rows = _blocked(located.select("vin", "seq", "device_ts", "latitude", "longitude"), block_seconds=block_seconds)
    return with_neighbour(rows, "vin", ORDER, ["device_ts", "latitude", "longitude"], "_blk", "prev", "prev")


def vehicle_moves(archive: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Reports whose position differs from the vehicle's previous positioned report, with the step's
    distance in whole metres and the elapsed device time in milliseconds."""
    s = _steps(positioned(archive.select("vin", "seq", "device_ts", "latitude", "longitude")), block_seconds)
    moved = F.col("prev").isNotNull() & ((F.col("prev.latitude") != F.col("latitude"))
                                         | (F.col("prev.longitude") != F.col("longitude")))
    return s.where(moved).select(
        "vin", "seq", "device_ts",
        rounded_metres(haversine_m("prev.latitude", "prev.longitude", "latitude", "longitude")).alias("distance_m"),
        millis_between("device_ts", "prev.device_ts").alias("elapsed_ms"))


def vehicle_daily_distance(archive: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Per (vin, UTC day): positioned reports and the sum of rounded steps ending that day."""
    s = _steps(positioned(archive.select("vin", "seq", "device_ts", "latitude", "longitude")), block_seconds)
    step = F.when(F.col("prev").isNotNull(),
                  rounded_metres(haversine_m("prev.latitude", "prev.longitude", "latitude", "longitude")))
    return (s.groupBy("vin", utc_date("device_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum(step), F.lit(0).cast("long")).alias("distance_m")))


def _timed(archive: DataFrame) -> DataFrame:
    return once_per_seq(archive.where(F.col("vin").isNotNull() & F.col("device_ts").isNotNull()))


def connection_outages(archive: DataFrame, max_gap_seconds: float = 90.0, as_of=None,
                       block_seconds: int = BLOCK_SECONDS, *, carry: tuple[str, ...] = ()) -> DataFrame:
    """Silences longer than `max_gap_seconds` between consecutive reports of a vehicle (vin,
    last_seen, resumed_at), plus a trailing silence with null resumed_at when the vehicle's last
    report is more than the gap before `as_of` (default: the latest device time). `carry` names columns
    of the last report before the silence to return as well."""
    rows = _blocked(_timed(archive.select("vin", "seq", "device_ts", *carry)), block_seconds=block_seconds)
    nxt = with_neighbour(rows, "vin", ORDER, ["device_ts"], "_blk", "next", "next")
    gap_us = int(round(max_gap_seconds * MICROS_PER_SECOND))
    closed = (nxt.where(F.col("next").isNotNull()
                        & (F.unix_micros("next.device_ts") - F.unix_micros("device_ts") > F.lit(gap_us)))
              .select("vin", F.col("device_ts").alias("last_seen"), F.col("next.device_ts").alias("resumed_at"), *carry))
    if as_of is None:
        as_of_us = rows.agg(F.max(F.unix_micros("device_ts"))).scalar()
    else:
        as_of_us = F.unix_micros(F.lit(as_of).cast("timestamp"))
    last = rows.groupBy("vin").agg(F.max(F.struct(*ORDER, *carry)).alias("r"))
    trailing = (last.where(as_of_us - F.unix_micros("r.device_ts") > F.lit(gap_us))
                .select("vin", F.col("r.device_ts").alias("last_seen"), F.lit(None).cast("timestamp").alias("resumed_at"),
                        *[f"r.{c}" for c in carry]))
    return closed.unionByName(trailing)


def vehicle_sessions(archive: DataFrame, max_gap_seconds: float = 90.0,
                     block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Connected sessions per vehicle: a new session starts at the first report and after every gap
    longer than `max_gap_seconds`. (vin, session_start, session_end, records)."""
    rows = _blocked(_timed(archive.select("vin", "seq", "device_ts")), block_seconds=block_seconds)
    prev = materialize(with_neighbour(materialize(rows), "vin", ORDER, ["device_ts"], "_blk", "prev", "prev"))
    gap_us = int(round(max_gap_seconds * MICROS_PER_SECOND))
    starts = F.when(F.col("prev").isNull()
                    | (F.unix_micros("device_ts") - F.unix_micros("prev.device_ts") > F.lit(gap_us)),
                    F.col("device_ts"))
    labelled = with_carried(prev.withColumn("_start", starts).drop("prev"), "vin", ORDER, "_start", "_blk",
                            "session_start")
    return labelled.groupBy("vin", "session_start").agg(
        F.max("device_ts").alias("session_end"), F.count(F.lit(1)).alias("records"))


def vehicle_timeline_minutely(rows: DataFrame, block_seconds: int = 86_400) -> DataFrame:
    """A gap-free per-minute timeline per vehicle from its first to its last report minute: the state
    of its last report before the minute ends, carried through silent minutes, and the number of
    reports in the minute."""
    minute_us = 60 * MICROS_PER_SECOND
    per_minute = (rows.select("vin", bucket("device_ts", 60).alias("_m"), "device_ts", "seq", "state")
                  .groupBy("vin", "_m")
                  .agg(F.max_by("state", F.struct("device_ts", "seq")).alias("state"),
                       F.count(F.lit(1)).alias("records")))
    per_minute = materialize(per_minute.withColumn(
        "_blk", F.floor(F.col("_m") * F.lit(60) / F.lit(block_seconds)).cast("long")))
    # Each minute with reports holds until the vehicle's next one. Silent minutes are filled in last: no join
    # or shuffle ever holds them.
    held = with_neighbour(per_minute, "vin", ["_m"], ["_m"], "_blk", "next", "_next").withColumn(
        "_last", F.coalesce(F.col("_next._m") - 1, F.col("_m")))
    # Two-level fan-out (days, then minutes) keeps every generated array small for long silences.
    days = held.withColumn("_d", F.explode(F.sequence(F.floor(F.col("_m") / 1440), F.floor(F.col("_last") / 1440))))
    filled = days.withColumn("_t", F.explode(F.sequence(F.greatest(F.col("_d") * 1440, F.col("_m")),
                                                        F.least(F.col("_d") * 1440 + 1439, F.col("_last")))))
    return filled.select("vin", F.timestamp_micros(F.col("_t") * F.lit(minute_us)).alias("minute"), "state",
                         F.when(F.col("_t") == F.col("_m"), F.col("records")).otherwise(F.lit(0).cast("long")).alias("records"))


def fleet_utilization_hourly(rows: DataFrame) -> DataFrame:
    """Per (fleet, device-time hour): distinct vehicles and those booked at least once."""
    hour_us = 3600 * MICROS_PER_SECOND
    per_vehicle = (rows.select("fleet", (bucket("device_ts", 3600) * F.lit(hour_us)).alias("_h"), "vin",
                               (F.col("state") == "booked").cast("int").alias("_b"))
                   .groupBy("fleet", "_h", "vin").agg(F.max("_b").alias("_b")))
    agg = per_vehicle.groupBy("fleet", "_h").agg(F.count(F.lit(1)).alias("vehicles"),
                                                  F.sum("_b").cast("long").alias("booked_vehicles"))
    return agg.select("fleet", F.timestamp_micros("_h").alias("hour"), "vehicles", "booked_vehicles",
                      (F.col("booked_vehicles") / F.col("vehicles")).alias("booked_share"))


def vehicle_utilization_daily(rows: DataFrame) -> DataFrame:
    """Per (vin, UTC day): reports, reports exactly `booked`, and their share."""
    agg = rows.groupBy("vin", utc_date("device_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("state") == "booked").cast("long")).alias("booked_records"))
    return agg.withColumn("booked_share", F.col("booked_records") / F.col("records"))


def trip_stats_per_fleet_day(trip_rows: DataFrame) -> DataFrame:
    """Per (fleet of the trip's first report, UTC day of start): trips, open trips, distance and the
    mean duration of closed trips in minutes."""
    minutes = F.when(F.col("end_ts").isNotNull(), seconds_between("end_ts", "start_ts") / 60.0)
    return trip_rows.groupBy(F.col("origin.fleet").alias("fleet"), utc_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("end_ts").isNull().cast("long")).alias("open_trips"),
        F.sum("distance_m").cast("long").alias("distance_m"),
        F.avg(minutes).alias("mean_closed_minutes"))


def outage_summary_daily(outages: DataFrame) -> DataFrame:
    """Per UTC day of last_seen: outages, open outages, vehicles affected, mean closed silence (s)."""
    silence = F.when(F.col("resumed_at").isNotNull(), seconds_between("resumed_at", "last_seen"))
    return outages.groupBy(utc_date("last_seen").alias("day")).agg(
        F.count(F.lit(1)).alias("outages"),
        F.sum(F.col("resumed_at").isNull().cast("long")).alias("open_outages"),
        F.countDistinct("vin").alias("vehicles"),
        F.avg(silence).alias("mean_silence_s"))



def peak_cars_in_use(trip_rows: DataFrame, latest: Column, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Per (fleet, UTC day): the most trips under way at one moment and the earliest such moment.

    A trip is under way from its start until just before its end; an open one up to and including
    `latest`. Every trip adds one at its start (or at midnight, on later days) and takes one away at its
    end; the running sum of these changes, per fleet, day and block of time, is the number under way.
    """
    start = F.unix_micros("start_ts")
    end = F.coalesce(F.unix_micros("end_ts"), F.unix_micros(latest) + 1)
    day = F.lit(MICROS_PER_DAY)
    # A null fleet is a group of its own, so the key marks names and leaves null empty.
    per_day = (trip_rows.select(F.coalesce(F.concat(F.lit("="), "origin.fleet"), F.lit("")).alias("_f"),
                                start.alias("_s"), end.alias("_e")).where(F.col("_s") < F.col("_e"))
               .withColumn("_d", F.explode(F.sequence(F.floor(F.col("_s") / day), F.floor((F.col("_e") - 1) / day)))))
    changes = per_day.select("_f", "_d", F.explode(F.array(
        F.struct(F.greatest(F.col("_s"), F.col("_d") * day).alias("t"), F.lit(1).alias("n")),
        F.struct(F.col("_e").alias("t"), F.lit(-1).alias("n")))).alias("c"))
    per_moment = (changes.where(F.col("c.t") < (F.col("_d") + 1) * day)
                  .groupBy("_f", "_d", F.col("c.t").alias("_t")).agg(F.sum("c.n").alias("_n"))
                  .withColumn("_blk", F.floor(F.col("_t") / F.lit(block_seconds * MICROS_PER_SECOND))))
    under_way = with_running_sum(per_moment, ["_f", "_d"], ["_t"], "_n", "_blk", "cars")
    peak = under_way.groupBy("_f", "_d").agg(F.max(F.struct("cars", (-F.col("_t")).alias("t"))).alias("p"))
    return peak.select(F.when(F.col("_f") != "", F.substring("_f", 2, 2**31 - 1)).alias("fleet"),
                       F.date_from_unix_date(F.col("_d").cast("int")).alias("day"), F.col("p.cars").alias("peak_cars"),
                       F.timestamp_micros(-F.col("p.t")).alias("peak_ts"))
