"""Alerts on cars that change place although nobody booked them: towing, theft or a trip nobody saw.

Only booked cars may move. An alert is a report of an available car whose previous report shows the car
available too, but elsewhere. Reports may come late and in any order, so an alert can be added, changed or
withdrawn long after its reports arrived.

Reports are kept in blocks of device time. Each micro-batch adds its reports and works out anew only the
blocks it touched. A block holds one row per vehicle: its first and last report there and the moves between
them. Moves from one block to the next follow from these first and last reports when the alerts are read, so
a late report never changes other blocks. Both tables are written by block and batch, and a batch that is
replayed after a restart writes the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import haversine_m, rounded_metres
from ..functions.timecols import bucket
from ..operators.envelopes import decode_envelopes
from ..operators.validation import classify_envelopes, landed_telemetry
from ..sources.sinks import write_table
from ..sources.tables import read_or_empty
from .runner import DEFAULT_TIMEOUT_SECONDS, batch_key, run

#: Device time that one block covers. A trigger reads the reports of this span again.
BLOCK_SECONDS = 600

#: A report, in the order in which a vehicle's reports are compared.
REPORT = ["device_ts", "topic", "partition", "seq", "state", "latitude", "longitude"]

_REPORT_SCHEMA = "device_ts timestamp, topic string, partition int, seq long, state string, latitude double, longitude double"
_STRUCT = f"struct<{_REPORT_SCHEMA.replace(' ', ':').replace(',:', ', ')}>"
_MOVE = "struct<previous:{0}, report:{0}>".format(_STRUCT)
_REPORTS = f"vin string, {_REPORT_SCHEMA}, block long, batch_id string"
_TIMELINES = f"vin string, first {_STRUCT}, last {_STRUCT}, moves array<{_MOVE}>, block long"


def unbooked_move(previous: Column, report: Column) -> Column:
    """Whether a car moved between two reports that both show it available; false without a previous one."""
    moved = (previous["latitude"] != report["latitude"]) | (previous["longitude"] != report["longitude"])
    return F.coalesce((previous["state"] == "available") & (report["state"] == "available") & moved, F.lit(False))


def _timelines(reports: DataFrame) -> DataFrame:
    """First report, last report and the unbooked moves between them per vehicle and block."""
    report, before = F.struct(*REPORT), Window.partitionBy("vin", "block").orderBy(*REPORT[:4])
    steps = reports.select("vin", "block", report.alias("report")).distinct()
    steps = steps.select("*", *[F.col(f"report.{c}").alias(c) for c in REPORT[:4]])
    steps = steps.withColumn("previous", F.lag("report").over(before))
    move = F.when(unbooked_move(F.col("previous"), F.col("report")), F.struct("previous", "report"))
    return steps.groupBy("vin", "block").agg(F.min("report").alias("first"), F.max("report").alias("last"),
                                             F.collect_list(move).alias("moves"))


def start_unbooked_moves(envelope_stream: DataFrame, table_path: str, checkpoint: str, trigger: str | None = "10 seconds",
                         timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS):
    """Run the stream that keeps the alert tables below `table_path` up to date."""
    landed = landed_telemetry(classify_envelopes(decode_envelopes(envelope_stream, keep_raw=True, dedupe=False)))
    rows = landed.select("vin", *REPORT, bucket("device_ts", BLOCK_SECONDS).alias("block"))

    def write(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch, batch_id)
        write_table(batch.withColumn("batch_id", F.lit(key)).repartition("block"), f"{table_path}/reports", ["block", "batch_id"])
        reports = read_or_empty(batch.sparkSession, f"{table_path}/reports", _REPORTS)
        touched = [r["block"] for r in reports.where(F.col("batch_id") == key).select("block").distinct().collect()]
        if touched:
            write_table(_timelines(reports.where(F.col("block").isin(touched))).repartition("block"),
                        f"{table_path}/timelines", ["block"])

    return run(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger, timeout_seconds)


def read_unbooked_moves(spark: SparkSession, table_path: str) -> DataFrame:
    """The alerts as of the last finished batch, one per report that shows a car elsewhere.

    Returns topic, partition, seq, vin, previous_ts, device_ts, latitude, longitude and distance_m, the distance
    from the previous position in whole metres.
    """
    timelines = read_or_empty(spark, f"{table_path}/timelines", _TIMELINES)
    inside = timelines.select("vin", F.explode("moves").alias("move")).select("vin", "move.*")
    between = timelines.select("vin", F.lag("last").over(Window.partitionBy("vin").orderBy("block")).alias("previous"),
                               F.col("first").alias("report")).where(unbooked_move(F.col("previous"), F.col("report")))
    distance = haversine_m("previous.latitude", "previous.longitude", "report.latitude", "report.longitude")
    return inside.unionByName(between).select(
        "report.topic", "report.partition", "report.seq", "vin", F.col("previous.device_ts").alias("previous_ts"),
        "report.device_ts", "report.latitude", "report.longitude", rounded_metres(distance).alias("distance_m"))
