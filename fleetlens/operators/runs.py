"""Runs of equal state per vehicle, found in one pass over blocks of device time.

A run is a maximal sequence of consecutive reports of one vehicle with the same state; a silence does
not split it. Each (vehicle, block) is ordered on its own, which completes every run that starts and
ends inside the block. Only the first and last piece of a block can belong to a longer run, so only
those are ordered per vehicle and joined up: a vehicle that floods the feed stays spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import finite_position, haversine_m, rounded_metres
from ..functions.timecols import bucket, millis_between
from ..session import Scratch

#: Default block width, in seconds of device time.
BLOCK_SECONDS = 3600

_PIECE = ["vin", "_blk", "_piece"]


def _metres(a: str, b: str) -> Column:
    return rounded_metres(haversine_m(f"{a}.latitude", f"{a}.longitude", f"{b}.latitude", f"{b}.longitude"))


def _reports_in_pieces(rows: DataFrame, order: list[str], block_seconds: int) -> DataFrame:
    """Each report with the number of its piece of a run within the block, `_here` (the report when its
    position is finite) and `_before` (the piece's located report before it)."""
    by_block = Window.partitionBy("vin", "_blk").orderBy(*order)
    before = F.lag("state").over(by_block)
    rows = (rows.withColumn("_blk", bucket("device_ts", block_seconds))
            .withColumn("_starts", (before.isNull() | (before != F.col("state"))).cast("long"))
            .withColumn("_piece", F.sum("_starts").over(by_block.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_here", F.when(finite_position(), F.struct(*order, "latitude", "longitude", "_piece"))))
    last = F.last("_here", ignorenulls=True).over(by_block.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_last", last)
            .withColumn("_before", F.when(F.col("_last._piece") == F.col("_piece"), F.col("_last")))
            .drop("_starts", "_last"))


def _pieces(reports: DataFrame, order: list[str]) -> DataFrame:
    """One row per piece: its first report, state, counts, outermost located reports and `_next`, the
    first report of the block's next piece (null for the last one)."""
    kept = [c for c in ("fleet", "latitude", "longitude") if c in reports.columns]
    pieces = reports.groupBy(*_PIECE).agg(
        F.min(F.struct(*order, *kept)).alias("run"), F.first("state").alias("state"),
        F.count(F.lit(1)).alias("records"), F.max("device_ts").alias("last_ts"),
        F.coalesce(F.sum(F.when(F.col("_here").isNotNull(), _metres("_before", "_here"))), F.lit(0)).alias("distance_m"),
        F.min("_here").alias("_first"), F.max("_here").alias("_end"))
    return pieces.withColumn("_next", F.lead("run").over(Window.partitionBy("vin", "_blk").orderBy("_piece")))


def _is_inner() -> Column:
    return (F.col("_piece") > 1) & F.col("_next").isNotNull()


def _joined_edges(pieces: DataFrame) -> DataFrame:
    """The first and last piece of every block with `_run`, the number of the run they belong to, `_before`,
    the run's located report before the piece, and `_next` across blocks."""
    by_vin = Window.partitionBy("vin").orderBy("_blk", "_piece")
    by_run = Window.partitionBy("vin", "_run").orderBy("_blk", "_piece")
    goes_on = (F.col("_piece") == 1) & (F.lag("state").over(by_vin) == F.col("state"))
    return (pieces.where(~_is_inner())
            .withColumn("_starts", (~F.coalesce(goes_on, F.lit(False))).cast("long"))
            .withColumn("_next", F.coalesce("_next", F.lead("run").over(by_vin)))
            .withColumn("_run", F.sum("_starts").over(by_vin.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_before", F.last("_end", ignorenulls=True).over(by_run.rowsBetween(Window.unboundedPreceding, -1))))


def runs(rows: DataFrame, order: list[str] | None = None, block_seconds: int = BLOCK_SECONDS,
         scratch: Scratch | None = None) -> DataFrame:
    """One row per run: vin, run (its first report), state, start_ts, last_ts (of its last report), end_ts,
    end_run (the report that ends it: the first of the next run; null while open), records, distance_m.

    `rows` hold vin, state, latitude, longitude and the `order` columns (default device_ts, seq), a total
    order within a vehicle that starts with device_ts; vin, state and device_ts are not null. The report
    structs hold the order columns, position and, where `rows` have it, the fleet. distance_m sums the
    rounded steps between the run's consecutive reports with a finite position.

    The pieces of runs are read twice. With `scratch` they are computed once and kept there, which pays where
    `rows` are costly, such as decoded messages.
    """
    order = order or ["device_ts", "seq"]
    pieces = _pieces(_reports_in_pieces(rows, order, block_seconds), order)
    if scratch:
        pieces = scratch.table(pieces, "pieces")
    columns = ["vin", "run", "state", "last_ts", F.col("_next").alias("end_run"), "records", "distance_m"]
    across = F.coalesce(_metres("_before", "_first"), F.lit(0))
    joined = _joined_edges(pieces).groupBy("vin", "_run").agg(
        F.min("run").alias("run"), F.first("state").alias("state"),
        F.max_by("_next", F.struct("_blk", "_piece")).alias("_next"), F.max("last_ts").alias("last_ts"),
        F.sum("records").alias("records"), F.sum(F.col("distance_m") + across).alias("distance_m"))
    found = pieces.where(_is_inner()).select(*columns).unionByName(joined.select(*columns))
    return found.select("vin", "run", "state", F.col("run.device_ts").alias("start_ts"), "last_ts",
                        F.col("end_run.device_ts").alias("end_ts"), "end_run", "records", "distance_m")


def speed_outliers(rows: DataFrame, max_kmh: float = 200.0, state: str = "booked",
                   block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Steps within runs of `state` that are faster than `max_kmh`.

    Returns vin, start_seq (the run's first report), from_seq and seq (the step's reports), device_ts,
    distance_m, elapsed_ms and speed_kmh (null when no time passed). A step exactly at the bound is none.
    """
    order = ["device_ts", "seq"]
    reports = _reports_in_pieces(rows, order, block_seconds)
    pieces = _pieces(reports, order)
    edges = _joined_edges(pieces).where(F.col("state") == state).withColumn(
        "start_seq", F.min("run").over(Window.partitionBy("vin", "_run"))["seq"])

    def too_fast(steps: DataFrame) -> DataFrame:
        return (steps.withColumn("distance_m", _metres("_before", "_here"))
                .withColumn("elapsed_ms", millis_between("_here.device_ts", "_before.device_ts"))
                .where(F.col("distance_m") * F.lit(3600) > F.lit(max_kmh) * F.col("elapsed_ms"))
                .select(*_PIECE, F.col("_before.seq").alias("from_seq"), F.col("_here.seq").alias("seq"),
                        F.col("_here.device_ts").alias("device_ts"), "distance_m", "elapsed_ms"))

    inside = too_fast(reports.where(F.col("state") == state))
    across = too_fast(edges.select(*_PIECE, "_before", F.col("_first").alias("_here")))
    starts = edges.select(*_PIECE, "start_seq").unionByName(
        pieces.where(_is_inner() & (F.col("state") == state)).select(*_PIECE, F.col("run.seq").alias("start_seq")))
    speed = F.when(F.col("elapsed_ms") != 0, F.col("distance_m") * F.lit(3600.0) / F.col("elapsed_ms"))
    return inside.unionByName(across).join(starts, _PIECE).select(
        "vin", "start_seq", "from_seq", "seq", "device_ts", "distance_m", "elapsed_ms", speed.alias("speed_kmh"))
