"""Named batch jobs over a data folder holding `vehicle_envelopes`, `telemetry_archive` and
`location_lines` as parquet.

Every job is `job(spark, data_dir) -> DataFrame` over the whole tables. Most return their plan
unexecuted, so callers decide whether to collect, write or explain it; jobs that fit models, write
their own tables or checkpoint intermediate results run those steps when called and return the
written or fitted result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import finite_position
from ..functions.timecols import utc_date
from ..functions.wire import encode_record
from ..operators import (activity, connection_gaps, envelopes, hotspots, liveness, outage_clusters, repair, spatial, stats,
                         unit_health, validation, vehicle_summaries)
from ..operators.runs import speed_outliers
from ..session import Scratch, materialize, new_workspace
from ..sources.locations import scan_locations
from ..sources.sinks import append_new, write_table
from ..sources.tables import (ARCHIVE, ENVELOPES, LOCATION_LINES, read_archive, read_envelopes,
                              read_location_lines, read_or_empty, table_path)


def _env(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_envelopes(spark, table_path(data_dir, ENVELOPES))


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, table_path(data_dir, ARCHIVE))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_location_lines(spark, table_path(data_dir, LOCATION_LINES))


def _decoded(spark, data_dir, keep_raw=False):
    return envelopes.decode_envelopes(_env(spark, data_dir), keep_raw=keep_raw)


def _landed(spark, data_dir):
    return validation.landed_telemetry(validation.classify_envelopes(_decoded(spark, data_dir, keep_raw=True)))


def _heartbeats(spark, data_dir):
    return envelopes.heartbeats(_env(spark, data_dir))


# --- liveness -------------------------------------------------------------------------------------

def heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vin, ingest_ts) of every envelope row: key text and broker time."""
    return _heartbeats(spark, data_dir)


def alive_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct vehicles per 10-second broker-time window."""
    return liveness.alive_vehicles(_heartbeats(spark, data_dir), 10)


def alive_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per 10-second window (rsd 0.05)."""
    return liveness.alive_vehicles_approx(_heartbeats(spark, data_dir), 10)


def alive_vehicles_first_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest 1,000 windows with exact counts, in window order (the console report)."""
    return liveness.first_windows(alive_vehicles(spark, data_dir), 1000)


def alive_vehicles_finalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact counts of the windows closed by a 2-second watermark at the end of the input."""
    hb = _heartbeats(spark, data_dir)
    return liveness.finalized_windows(liveness.alive_vehicles(hb, 10), hb, 2.0)


def alive_vehicles_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct vehicles in one-minute windows sliding every 10 seconds."""
    return liveness.alive_vehicles_sliding(_heartbeats(spark, data_dir), 60, 10)


def alive_vehicles_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct keyed vehicles per fleet and one-minute window."""
    return liveness.alive_vehicles_per_fleet(_decoded(spark, data_dir), 60)


def lost_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles heard in one 2-minute window and silent in the next, as of the end of the input."""
    return liveness.lost_vehicles(_heartbeats(spark, data_dir), 120)


def lost_vehicle_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last valid position and state of each lost vehicle before the window it went silent in."""
    lost = liveness.lost_vehicles(_heartbeats(spark, data_dir), 120)
    return liveness.last_position_before(lost, _landed(spark, data_dir))


def fleet_vehicle_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicles per fleet and broker-time hour."""
    return liveness.fleet_vehicle_counts_approx(_landed(spark, data_dir))


# --- envelopes and payloads -------------------------------------------------------------------------

def telemetry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat telemetry row per distinct message."""
    return _decoded(spark, data_dir)


def valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded positions with finite coordinates, one per message."""
    return envelopes.valid_positions(_decoded(spark, data_dir))


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose key does not name the payload's vehicle."""
    return envelopes.key_payload_mismatch(_decoded(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON field names and how many messages carry each."""
    return envelopes.payload_field_profile(_env(spark, data_dir))


def envelope_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic after key compaction: latest message per key, tombstoned keys removed."""
    return envelopes.envelope_compaction(_env(spark, data_dir))


def late_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages behind a 2-second watermark of their partition."""
    return envelopes.late_envelopes(_env(spark, data_dir), 2.0)


def records_per_window_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, messages, repeats and offset range per topic partition and 10-second window."""
    return envelopes.records_per_window_partition(_env(spark, data_dir), 10)


def most_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten keys that sent the most messages."""
    return envelopes.most_active_vehicles(_env(spark, data_dir), 10)


def vehicle_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle key: broker-minus-device clock offset and seconds-based clocks, to flag bad units."""
    return envelopes.vehicle_clock_skew(_env(spark, data_dir))


def telemetry_quarantine(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Messages failing validation with their first failing reason and raw payload, written to a
    quarantine table and read back."""
    failing = validation.envelope_quarantine(validation.classify_envelopes(_decoded(spark, data_dir, keep_raw=True)))
    path = output_path or new_workspace(spark, "telemetry_quarantine") + "/quarantine"
    write_table(failing, path)
    return spark.read.parquet(path)


def telemetry_repair(spark: SparkSession, data_dir: str, table_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Quarantined messages that pass every check once known sender faults are mended.

    They are appended to the table at `table_path`, which is returned, and the others with their reason to
    the one at `quarantine_path`. A rerun adds no message twice.
    """
    folder = new_workspace(spark, "telemetry_repair")
    failing = validation.envelope_quarantine(validation.classify_envelopes(_decoded(spark, data_dir, keep_raw=True)))
    tried = materialize(repair.mend_messages(failing))
    message = ["topic", "partition", "seq"]
    append_new(tried.where(F.col("remaining").isNotNull()).select(*message, "ingest_ts", "raw_value", "reason"),
               quarantine_path or f"{folder}/quarantine", message)
    mended = tried.where(F.col("remaining").isNull()).select(
        *message, "ingest_ts", "device_ts", "vin", "fleet", "latitude", "longitude", "state", "reason")
    return append_new(mended, table_path or f"{folder}/telemetry", message)


def unit_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: messages sent, rejected, late and re-sent, lost connections and the longest silence."""
    return unit_health.unit_health_report(validation.classify_envelopes(_decoded(spark, data_dir, keep_raw=True)))


def landed_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages as flat telemetry (what the ingest stream lands), computed as one batch."""
    return _landed(spark, data_dir)


def encode_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived rows encoded as keyed JSON messages: (seq, key, value), once per seq with a vin."""
    rows = activity.once_per_seq(_archive(spark, data_dir).where(F.col("vin").isNotNull()))
    return rows.select("seq", F.col("vin").cast("binary").alias("key"),
                       encode_record().cast("binary").alias("value"))


def telemetry_encode(spark: SparkSession, data_dir: str, target: str | None = None, fmt: str = "parquet",
                     options: dict[str, str] | None = None) -> DataFrame:
    """Encode the archive as keyed JSON messages and write them, keyed by vin, to a folder (or a
    topic with `fmt="kafka"`); returns the encoded (seq, key, value) rows."""
    from ..sources.sinks import write_keyed_messages

    encoded = encode_archive(spark, data_dir)
    if fmt == "kafka":
        write_keyed_messages(encoded, target, "kafka", options)
        return encoded
    path = target or new_workspace(spark, "telemetry_encode") + "/messages"
    write_keyed_messages(encoded.select("key", "value", "seq"), path)
    return spark.read.parquet(path).select("seq", "key", "value")


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of broker minus device time (ms) per fleet."""
    return stats.ingest_lag_quantiles(_landed(spark, data_dir))


def position_quantiles_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th/50th/95th percentiles of latitude and longitude per fleet."""
    return stats.position_quantiles_per_fleet(_landed(spark, data_dir))


def grid_cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and distinct vehicles per 0.01-degree cell of valid live telemetry."""
    return spatial.grid_cell_density(_landed(spark, data_dir))


def top_cells_by_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cells visited by the most distinct vehicles."""
    return spatial.top_cells(spatial.grid_cell_density(_landed(spark, data_dir)), 10)


def live_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips recovered from landed live telemetry, ordered by (device_ts, partition, seq)."""
    rows = _landed(spark, data_dir).select("vin", "device_ts", "partition", "seq", "state", "latitude", "longitude")
    # Short blocks: one faulty unit may send a tenth of all messages.
    t = activity.runs(rows, ["device_ts", "partition", "seq"], block_seconds=300, scratch=Scratch(spark, "live_trips"))
    return (t.where(F.col("state") == "booked")
            .select("vin", F.col("run.partition").alias("start_partition"), F.col("run.seq").alias("start_seq"),
                    "start_ts", "end_ts", "records", "distance_m"))


# --- archive: state and activity --------------------------------------------------------------------

def _reports(spark, data_dir, columns=("fleet", "latitude", "longitude")):
    return activity.reports(_archive(spark, data_dir), columns)


def _trips(spark, data_dir):
    return activity.trips(_reports(spark, data_dir))


def _latest_report(spark, data_dir):
    """The latest device time of any report with a vehicle and a state."""
    rows = _archive(spark, data_dir).where(F.col("vin").isNotNull() & F.col("state").isNotNull())
    return rows.agg(F.max("device_ts")).scalar()


def vehicle_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's latest report by device time."""
    return activity.vehicle_latest_state(_archive(spark, data_dir))


def fleet_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per fleet and current state."""
    return activity.fleet_state_counts(activity.vehicle_latest_state(_archive(spark, data_dir)))


def fleet_positions_as_of(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = dt.datetime(2024, 3, 3, 12, 0, 0, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Every vehicle's last known position and state at `as_of` (device time)."""
    return activity.positions_as_of(_archive(spark, data_dir), as_of)


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a vehicle's reported state."""
    return activity.state_transitions(_reports(spark, data_dir, ()))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of booked reports with start, end, records and distance driven."""
    return _trips(spark, data_dir).drop("origin", "destination")


def idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of available reports with start, end and records."""
    return activity.idle_periods(_reports(spark, data_dir)).drop("origin")


def vehicle_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive positioned reports whose position differs."""
    return activity.vehicle_moves(_archive(spark, data_dir))


def vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected sessions separated by silences longer than 90 seconds."""
    return activity.vehicle_sessions(_archive(spark, data_dir), 90.0)


def connection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences longer than 90 seconds, with the reports around them."""
    return activity.connection_outages(_archive(spark, data_dir), 90.0)


def outage_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages, open outages, vehicles and mean silence per day."""
    return activity.outage_summary_daily(activity.connection_outages(_archive(spark, data_dir), 90.0))


def vehicle_timeline_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute state timeline per vehicle, carried through silences."""
    return activity.vehicle_timeline_minutely(_reports(spark, data_dir, ()))


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance covered per vehicle and day."""
    return activity.vehicle_daily_distance(_archive(spark, data_dir))


def vehicle_utilization_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of booked reports per vehicle and day."""
    return activity.vehicle_utilization_daily(_reports(spark, data_dir, ()))


def fleet_utilization_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles reporting and vehicles booked per fleet and hour."""
    return activity.fleet_utilization_hourly(_reports(spark, data_dir, ("fleet",)))


def trip_stats_per_fleet_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, open trips, distance and mean closed duration per fleet and day."""
    return activity.trip_stats_per_fleet_day(_trips(spark, data_dir))


def trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of closed trip duration per fleet."""
    return stats.trip_duration_quantiles(_trips(spark, data_dir))


def peak_cars_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most cars of each fleet on trips at one moment of each day, and when that was."""
    return activity.peak_cars_in_use(_trips(spark, data_dir), _latest_report(spark, data_dir))


def trip_speed_outliers(spark: SparkSession, data_dir: str, max_kmh: float = 200.0) -> DataFrame:
    """Steps of trips faster than `max_kmh`: GPS noise rather than driving."""
    return speed_outliers(_reports(spark, data_dir, ("latitude", "longitude")), max_kmh)


def trip_connection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip: connection outages within it, their seconds, and the uncertainty of its end."""
    archive = _archive(spark, data_dir)
    latest = archive.where(F.col("vin").isNotNull()).agg(F.max("device_ts")).scalar()
    return connection_gaps.trip_connection_gaps(activity.runs(_reports(spark, data_dir)), activity.connection_outages(archive), latest)


def archive_quarantine(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Archived rows failing validation with their first failing reason, written to a quarantine
    table and read back."""
    failing = validation.archive_quarantine(_archive(spark, data_dir))
    path = output_path or new_workspace(spark, "archive_quarantine") + "/quarantine"
    write_table(failing, path)
    return spark.read.parquet(path)


# --- spatial ----------------------------------------------------------------------------------------

def location_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude parsed from each line of the location file."""
    return scan_locations(_lines(spark, data_dir))


def nearest_location_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived report snapped to its nearest known location."""
    return spatial.nearest_location(_archive(spark, data_dir), scan_locations(_lines(spark, data_dir)))


def location_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and vehicles snapped within 25 metres of each known location."""
    locations = scan_locations(_lines(spark, data_dir))
    archive = _archive(spark, data_dir)
    return spatial.location_visits(spatial.nearest_location(archive, locations), archive, locations, 25.0)


def zone_occupancy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and distinct vehicles within 25 metres of each zone's known locations, per hour."""
    from ..sources.locations import location_zones

    lines = _lines(spark, data_dir)
    archive = _archive(spark, data_dir)
    snaps = spatial.nearest_location(archive, scan_locations(lines))
    return spatial.zone_occupancy_hourly(snaps, archive, location_zones(lines), 25.0)


def trip_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed trips counted between origin and destination 0.01-degree cells."""
    return spatial.trip_od_matrix(_trips(spark, data_dir))


def idle_time_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed idle periods and their total seconds per 0.01-degree cell."""
    return spatial.idle_time_per_cell(activity.idle_periods(_reports(spark, data_dir)))


def supply_demand_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars standing free, trips started and trips ended per 0.01-degree cell and hour."""
    return spatial.supply_demand_hourly(activity.runs(_reports(spark, data_dir)), _latest_report(spark, data_dir))


def connection_dead_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reports followed by a connection outage per 0.01-degree cell."""
    return spatial.connection_dead_zones(_archive(spark, data_dir))


def shared_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages that at least three nearby vehicles had within a minute, with place, time and vehicles."""
    return outage_clusters.shared_outages(_archive(spark, data_dir))


def trips_anonymous_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour, origin and destination, on grids so coarse that every row covers five vehicles."""
    return spatial.trips_anonymous_export(_trips(spark, data_dir))


# --- hotspots ---------------------------------------------------------------------------------------

def _positions(spark, data_dir):
    return envelopes.valid_positions(_decoded(spark, data_dir))


def hotspot_centers(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """k-means centres (k = 4) of all valid positions with their sizes."""
    return hotspots.centres_with_sizes(_positions(spark, data_dir), k).select(
        "centre_rank", "latitude", "longitude", "points")


def hotspot_assignments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Every valid position with its nearest k-means centre (k = 4)."""
    points = _positions(spark, data_dir)
    centres = hotspots.centres_of(hotspots.centres_with_sizes(points, k))
    if not centres:
        return points.limit(0).select("topic", "partition", "seq", F.lit(None).cast("int").alias("centre_rank"),
                                      F.lit(None).cast("double").alias("centre_latitude"),
                                      F.lit(None).cast("double").alias("centre_longitude"))
    return hotspots.assign(points, centres).select("topic", "partition", "seq", "centre_rank",
                                                    "centre_latitude", "centre_longitude")


def hotspot_silhouette(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Mean squared-distance silhouette of the k = 4 fit, overall and per cluster."""
    return hotspots.centres_with_sizes(_positions(spark, data_dir), k).select(
        "centre_rank", "latitude", "longitude", "points", "cluster_silhouette", "silhouette")


def hotspot_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres, silhouette and cost of every fit for k = 2..10."""
    return hotspots.k_sweep(_positions(spark, data_dir)).select(
        "k", "centre_rank", "latitude", "longitude", "points", "silhouette", "cost")


def hotspots_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-silhouette fit over k = 2..10 with its centres, also reported to the log."""
    from ..sources.sinks import log_hotspots

    best = hotspots.best_fit(_positions(spark, data_dir)).select(
        "k", "silhouette", "centre_rank", "latitude", "longitude", "points")
    log_hotspots(best.collect())
    return best


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-silhouette hotspots of trip start positions."""
    starts = spatial.trip_start_positions(_trips(spark, data_dir))
    return hotspots.best_fit(starts).select("k", "silhouette", "centre_rank", "latitude", "longitude", "points")


def vehicles_per_hotspot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and distinct vehicles nearest to each best hotspot centre."""
    # Read for the fits and again for the counts, so messages are decoded once.
    points = Scratch(spark, "vehicles_per_hotspot").table(
        _positions(spark, data_dir).select("key_vin", "latitude", "longitude"), "positions")
    best = hotspots.best_fit(points)
    return spatial.vehicles_per_centre(points, best)


# --- grouped hotspots, models and merges -------------------------------------------------------------

def hotspots_per_interval(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Best-silhouette hotspots of every 20-second broker-time interval, written to a report table and
    read back.

    The table is partitioned by hour (`interval_hour`) and, below it, by interval. A rerun replaces the
    intervals it covers and no others; intervals without two distinct points have no rows.
    """
    from ..functions.timecols import floor_to
    from ..operators.hotspot_groups import best_hotspots_per_group
    points = _positions(spark, data_dir).withColumn("interval_start", floor_to("ingest_ts", 20))
    report = best_hotspots_per_group(points, "interval_start").withColumn(
        "interval_hour", floor_to("interval_start", 3600))
    path = output_path or new_workspace(spark, "hotspots_per_interval") + "/report"
    # One file per interval, and enough tasks to write them side by side.
    tasks = spark.sparkContext.defaultParallelism
    write_table(report.repartition(tasks, "interval_start"), path, partition_by=["interval_hour", "interval_start"])
    return spark.read.schema(report.schema).parquet(path).select(
        "interval_start", "k", "silhouette", "centre_rank", "latitude", "longitude", "points")


def hotspot_rollup(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Best-silhouette hotspots of every hour and day, from stored summaries of 20-second intervals.

    The summaries at `summary_path` are kept by hour. A rerun replaces the hours it covers; all stored hours
    take part in the result.
    """
    from ..functions.timecols import floor_to
    from ..operators.hotspot_summaries import hotspots_of_periods, summarize_intervals

    points = _positions(spark, data_dir).withColumn("interval_start", floor_to("ingest_ts", 20))
    summaries = summarize_intervals(points, "interval_start").withColumn("interval_hour", floor_to("interval_start", 3600))
    path = summary_path or new_workspace(spark, "hotspot_rollup") + "/summaries"
    write_table(summaries.repartition("interval_hour"), path, partition_by=["interval_hour"])
    return hotspots_of_periods(read_or_empty(spark, path, summaries.schema), "interval_start")


def hotspot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly best hotspots and, for each centre, the nearest centre of the hour before."""
    from ..functions.timecols import floor_to
    from ..operators.hotspot_groups import best_hotspots_per_group
    from ..operators.hotspot_groups import hotspot_drift as drift

    points = _positions(spark, data_dir).withColumn("hour", floor_to("ingest_ts", 3600))
    return drift(best_hotspots_per_group(points, "hour"), "hour")


def hotspots_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-silhouette hotspots of each fleet's landed positions (null fleet is its own group)."""
    from ..operators.hotspot_groups import best_hotspots_per_group

    return best_hotspots_per_group(_landed(spark, data_dir).select("fleet", "latitude", "longitude"), "fleet")


def archive_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived positions once per seq with finite coordinates (no range check)."""
    return activity.once_per_seq(_archive(spark, data_dir).where(finite_position())).select("latitude", "longitude")


def hotspot_model_train(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the best-silhouette hotspot model on the archived day and save it; returns the saved model."""
    from ..streaming.hotspots import save_model, save_pipeline

    path = model_path or new_workspace(spark, "hotspot_model") + "/model"
    points = archive_positions(spark, data_dir)
    best = hotspots.best_fit(points).select("k", "silhouette", "centre_rank", "latitude", "longitude", "points")
    save_model(best, path)
    summary = spark.read.parquet(path)
    rows = summary.select("k").limit(1).collect()
    if rows:
        save_pipeline(points, rows[0]["k"], path + "_pipeline")
    return summary


def active_vehicles_rollup(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Estimated distinct vehicles per hour, day and month, per fleet and in all, from stored summaries.

    The summaries at `summary_path` are kept by day. New telemetry is merged into them, and telemetry that is
    read again changes nothing.
    """
    path = summary_path or new_workspace(spark, "active_vehicles_rollup") + "/summaries"
    merged = telemetry_backfill_merge(spark, data_dir)
    new = vehicle_summaries.summarize_vehicles(merged).withColumn("day", utc_date("hour"))
    stored = read_or_empty(spark, path, new.schema)
    days = materialize(new)
    known = stored.join(days.select("day").distinct(), "day", "left_semi")
    both = vehicle_summaries.merge_summaries(days.unionByName(known)).withColumn("day", utc_date("hour"))
    write_table(materialize(both), path, partition_by=["day"])
    return vehicle_summaries.vehicles_per_period(read_or_empty(spark, path, new.schema))


def telemetry_backfill_merge(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the archive and landed stream telemetry into the telemetry table at `table_path`, one
    row per (vin, device_ts), and return the table's new version.

    The table keeps versions under `version=<n>`; each run merges the newest version with the inputs
    and writes the next one, so readers never see a half-written table, and merging the same inputs
    again reproduces the same rows.
    """
    from ..operators.merge import backfill_merge
    from ..sources.tables import latest_version

    path = table_path or new_workspace(spark, "telemetry_merge") + "/telemetry"
    existing, version = latest_version(spark, path)
    merged = backfill_merge(_landed(spark, data_dir), _archive(spark, data_dir), existing)
    merged = merged.withColumn("version", F.lit(version + 1))
    write_table(merged, path, ["version"])
    return read_or_empty(spark, path, merged.schema).where(F.col("version") == version + 1).drop("version")
