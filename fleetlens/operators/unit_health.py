"""How each vehicle's telemetry unit behaves, for the workshop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import MICROS_PER_SECOND, bucket
from ..session import materialize
from .envelopes import with_lateness
from .sequence import with_neighbour


def unit_health_report(classified: DataFrame, delay_seconds: float = 2.0, timeout_seconds: float = 90.0,
                       block_seconds: int = 300) -> DataFrame:
    """Per message key: messages, rejected, late, resent, lost, longest_silence_s and last_heard.

    `classified` holds each message once with its first failing check (`reason`). A message is late when
    it is more than `delay_seconds` behind its partition, resent when another valid one has the same device
    time, and followed by a lost connection when nothing more comes within `timeout_seconds` and the topic
    has moved on that far. The flat columns are written once, because two ordered passes read them.
    """
    messages = materialize(classified.select("topic", "partition", "seq", "ingest_ts", "key_vin", "device_ts",
                                             F.col("reason").isNull().alias("valid")))
    watermark = messages.agg(F.max(F.unix_micros("ingest_ts"))).scalar() - F.lit(int(delay_seconds * MICROS_PER_SECOND))
    keyed = (with_lateness(messages, "seq", "ingest_ts", delay_seconds).where(F.col("key_vin").isNotNull())
             .select("topic", "partition", "seq", "ingest_ts", "key_vin", "device_ts", "valid", "late",
                     bucket("ingest_ts", block_seconds).alias("_blk")))
    rows = with_neighbour(keyed, "key_vin", ["ingest_ts", "topic", "partition", "seq"], ["ingest_ts"], "_blk", "next", "next")
    timeout = F.lit(int(timeout_seconds * MICROS_PER_SECOND))
    heard = F.unix_micros("ingest_ts")
    silence = F.unix_micros("next.ingest_ts") - heard
    lost = F.coalesce(silence > timeout, F.lit(True)) & (heard + timeout <= F.col("_watermark"))
    return rows.withColumn("_watermark", watermark).groupBy(F.col("key_vin").alias("vin")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if("late").alias("late"),
        (F.count_if("valid") - F.countDistinct(F.when(F.col("valid"), F.col("device_ts")))).alias("resent"),
        F.count_if(lost).alias("lost"),
        (F.coalesce(F.max(silence), F.lit(0)) / F.lit(float(MICROS_PER_SECOND))).alias("longest_silence_s"),
        F.max("ingest_ts").alias("last_heard"))
