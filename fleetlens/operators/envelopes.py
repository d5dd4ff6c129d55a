"""Operators on broker envelopes: heartbeats, decoding, positions and topic monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import finite_position
from ..functions.wire import is_json_object, parse_record, record_fields, utf8_text
from ..schema import MESSAGE_ID
from .sequence import with_running_max_before


def heartbeats(envelopes: DataFrame) -> DataFrame:
    """(vin, ingest_ts): the key as UTF-8 text, unchanged, and the broker timestamp.

    The payload is never read, so a corrupt report still proves its sender alive.
    """
    return envelopes.select(utf8_text("key").alias("vin"), F.col("timestamp").alias("ingest_ts"))


def _by_message(envelopes: DataFrame) -> DataFrame:
    """Envelopes hash-partitioned by message id with an explicit partition count.

    Decoding after this shuffle costs CPU per byte rather than shuffle volume, so it keeps the full
    parallelism of the session instead of being coalesced into a few tasks, and a de-duplication on
    the message id reuses the partitioning.
    """
    slots = int(envelopes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return envelopes.repartition(slots, *MESSAGE_ID)


def _dedupe(df: DataFrame, ids: list[str]) -> DataFrame:
    """Drop copies of a message. Copies agree in every column, so a batch uses a distinct over all
    columns (a hash aggregate, reusing the partitioning by message id); a stream keys its state by the
    message id alone."""
    return df.dropDuplicates(ids) if df.isStreaming else df.distinct()


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per message: rows equal in (topic, partition, offset) are copies of each other."""
    return _dedupe(_by_message(envelopes), MESSAGE_ID)


def decode_envelopes(envelopes: DataFrame, keep_raw: bool = False, dedupe: bool = True) -> DataFrame:
    """One flat telemetry row per distinct message.

    Columns: topic, partition, seq (the offset), ingest_ts (broker time), device_ts, key_vin (the key
    text), vin, fleet, latitude, longitude, state; with `keep_raw`, also raw_value (payload text) and
    is_object (whether the payload is one JSON object). `dedupe=False` skips removing copies, for
    consumers that are indifferent to them (on a stream it also avoids keeping message ids in state).

    Payloads are parsed before copies are removed: the de-duplicating aggregate then stands between
    the parse and any later filter on decoded fields, so the optimizer cannot move such a filter
    under the parse and repeat the parse for every field the filter reads. The shuffle by message id
    comes first in both cases, so parsing runs with the full parallelism of the session rather than
    that of the source (a topic has only as many partitions as it was created with).
    """
    source = _by_message(envelopes)
    text = utf8_text("value")
    parsed = source.select(
        "topic", "partition", F.col("offset").alias("seq"), F.col("timestamp").alias("ingest_ts"),
        utf8_text("key").alias("key_vin"), text.alias("raw_value"),
        is_json_object(text).alias("is_object"), parse_record(text).alias("_r"))
    if not dedupe:
        # Without the de-duplicating aggregate, a one-element explode keeps later filters on decoded
        # fields above the parse: filters on a generator's output are not pushed below it.
        parsed = parsed.withColumn("_r", F.explode(F.array("_r")))
    fields = record_fields("_r")
    extra = ["raw_value", "is_object"] if keep_raw else []
    out = parsed.select("topic", "partition", "seq", "ingest_ts", fields[0], "key_vin", *fields[1:], *extra)
    # Keyed by the message id only: the decoded fields become aggregate results, which a later filter
    # cannot be pushed through (a distinct over all columns would let it through to the parse).
    return out.dropDuplicates(["topic", "partition", "seq"]) if dedupe else out


def valid_positions(decoded: DataFrame) -> DataFrame:
    """Messages whose latitude and longitude are both finite numbers; no range check, so swapped,
    out-of-range and (0, 0) positions stay, exactly as clustering receives them."""
    return (decoded.where(finite_position())
            .select("topic", "partition", "seq", "ingest_ts", "key_vin", "latitude", "longitude"))


def key_payload_mismatch(decoded: DataFrame) -> DataFrame:
    """Messages whose key does not name the vehicle in their payload (null keys, undecodable
    payloads and payloads without vin included)."""
    same = F.col("key_vin").isNotNull() & F.col("vin").isNotNull() & (F.col("key_vin") == F.col("vin"))
    return decoded.where(~same).select("topic", "partition", "seq", "key_vin", "vin")


def payload_field_profile(envelopes: DataFrame) -> DataFrame:
    """How many messages carry each top-level JSON field name, and their share of all objects."""
    text = utf8_text("value")
    objects = (distinct_messages(envelopes)
               .select(text.alias("v"))
               .where(is_json_object("v"))
               .select(F.array_distinct(F.json_object_keys("v")).alias("names")))
    total = objects.agg(F.count(F.lit(1))).scalar()
    counts = objects.select(F.explode("names").alias("field")).groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"))
    return counts.select("field", "messages", (F.col("messages") / total).alias("share"))


def envelope_compaction(envelopes: DataFrame) -> DataFrame:
    """The topic as log compaction leaves it: each (topic, partition, key)'s latest message by
    offset, and no row for keys whose latest message is a tombstone (null value).

    Only the latest offset of each key is aggregated. An aggregate over whole messages would sort all payloads
    in memory; here they only stream past the offsets.
    """
    keyed = envelopes.where(F.col("key").isNotNull())
    latest = keyed.groupBy("topic", "partition", "key").agg(F.max("offset").alias("offset"))
    return (keyed.where(F.col("value").isNotNull())
            .join(latest.hint("shuffle_hash"), ["topic", "partition", "key", "offset"], "left_semi")
            .select("topic", "partition", "key", "offset", "timestamp", "value").distinct())


def with_lateness(messages: DataFrame, offset: str = "offset", timestamp: str = "timestamp",
                  delay_seconds: float = 2.0, offsets_per_block: int = 100_000) -> DataFrame:
    """Add `prior_max`, the greatest timestamp the partition delivered at smaller offsets, and `late`,
    whether the message is more than the delay behind it.

    The running maximum is computed per (topic, partition, offset block), so one partition is spread
    over many tasks.
    """
    blocked = messages.withColumn("_blk", F.floor(F.col(offset) / F.lit(offsets_per_block)).cast("long"))
    ranked = with_running_max_before(blocked, ["topic", "partition"], [offset], timestamp, "_blk", "prior_max")
    behind = F.unix_micros("prior_max") - F.unix_micros(timestamp)
    return ranked.drop("_blk").withColumn("late", F.coalesce(behind > int(round(delay_seconds * 1_000_000)), F.lit(False)))


def late_envelopes(envelopes: DataFrame, delay_seconds: float = 2.0) -> DataFrame:
    """Messages that arrived behind a watermark of `delay_seconds`: their timestamp is older than the
    greatest timestamp their partition delivered at smaller offsets, minus the delay."""
    msgs = distinct_messages(envelopes.select("topic", "partition", "offset", "timestamp"))
    return with_lateness(msgs, delay_seconds=delay_seconds).where("late").select(
        "topic", "partition", "offset", "timestamp",
        (F.unix_millis("prior_max") - F.unix_millis("timestamp")).alias("behind_ms"))


def records_per_window_partition(envelopes: DataFrame, size_seconds: int = 10) -> DataFrame:
    """Per topic partition and broker-time window: envelope rows, distinct messages, repeats and the
    offset range, for monitoring ingest."""
    win = F.window("timestamp", f"{size_seconds} seconds")
    per_offset = (envelopes.select("topic", "partition", win.start.alias("window_start"), "offset")
                  .groupBy("topic", "partition", "window_start", "offset")
                  .agg(F.count(F.lit(1)).alias("_n")))
    agg = per_offset.groupBy("topic", "partition", "window_start").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    return agg.select("topic", "partition", "window_start", "rows", "messages",
                      (F.col("rows") - F.col("messages")).alias("repeats"), "min_offset", "max_offset")


def most_active_vehicles(envelopes: DataFrame, top: int = 10) -> DataFrame:
    """The `top` message keys that sent the most distinct messages, with their share of all keyed
    messages; spots faulty units flooding the topic."""
    counts = (distinct_messages(envelopes.where(F.col("key").isNotNull()).select(*MESSAGE_ID, "key"))
              .groupBy(utf8_text("key").alias("vin"))
              .agg(F.count(F.lit(1)).alias("messages")))
    total = counts.agg(F.sum("messages")).scalar()
    # Byte order of UTF-8 text is code-point order, so sort on the binary form for ties.
    ranked = counts.orderBy(F.desc("messages"), F.col("vin").cast("binary")).limit(top)
    # At most `top` rows reach this window, so ranking them in one partition is bounded.
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("messages"), F.col("vin").cast("binary"))).cast("int").alias("rank"),
        "vin", "messages", (F.col("messages") / total).alias("share"))



#: Epoch-seconds range matching the accepted device-time range (2000-01-01 to 2100-01-01).
SECONDS_CLOCK_RANGE = (946_684_800.0, 4_102_444_800.0)


def vehicle_clock_skew(envelopes: DataFrame, skew_ms: int = 60_000, accuracy: int = 10_000) -> DataFrame:
    """Per message key: how far the device clock runs from the broker clock, and whether it reports
    epoch seconds instead of milliseconds.

    Columns: vin (key text), messages, timed (messages with a usable device time), seconds_clock
    (messages whose timeStamp falls in the epoch-seconds range), median_offset_ms (approximate median
    of broker minus device time), suspect (median beyond `skew_ms` either way, or any seconds-clock
    report). Device-time jobs trust the device clock; this finds the units that make that unsafe.
    """
    text = utf8_text("value")
    msgs = (_by_message(envelopes.where(F.col("key").isNotNull()))
            .select("topic", "partition", "offset", "timestamp", utf8_text("key").alias("vin"),
                    parse_record(text)["timeStamp"].alias("ts_raw"))
            .dropDuplicates(MESSAGE_ID))
    device = F.when(F.col("ts_raw").between(946_684_800_000.0, 4_102_444_800_000.0),
                    F.timestamp_millis(F.floor("ts_raw").cast("long")))
    lo, hi = SECONDS_CLOCK_RANGE
    per_vin = msgs.select(
        "vin", (F.unix_millis("timestamp") - F.unix_millis(device)).alias("offset_ms"),
        F.col("ts_raw").between(lo, hi).cast("int").alias("secs"))
    agg = per_vin.groupBy("vin").agg(
        F.count(F.lit(1)).alias("messages"), F.count("offset_ms").alias("timed"),
        F.coalesce(F.sum("secs"), F.lit(0)).cast("long").alias("seconds_clock"),
        F.percentile_approx("offset_ms", 0.5, accuracy).alias("median_offset_ms"))
    return agg.withColumn("suspect", F.coalesce(F.abs("median_offset_ms") > skew_ms, F.lit(False)) | (F.col("seconds_clock") > 0))
