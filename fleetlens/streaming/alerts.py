"""Lost-connection alerts: one alert each time a vehicle stays silent longer than a timeout.

Heartbeats (key text, broker time) are grouped per vehicle into session windows with a gap of
`timeout`: consecutive heartbeats at most `timeout` apart share a session. A session closes when the
watermark passes its end (last heartbeat + timeout), and append mode emits it exactly then, once.
The file sink's commit log keeps alerts exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.envelopes import heartbeats
from .runner import DEFAULT_TIMEOUT_SECONDS, run


def lost_alerts(envelope_stream: DataFrame, timeout_seconds: int = 90, delay_seconds: int = 2) -> DataFrame:
    """Streaming (vin, last_seen, lost_at) of closed sessions.

    Messages without a key belong to no vehicle but still show how far the topic has come. The filter
    names the time as well, which keeps the optimizer from moving it below the watermark.
    """
    hb = (heartbeats(envelope_stream).withWatermark("ingest_ts", f"{delay_seconds} seconds")
          .where(F.col("vin").isNotNull() | F.col("ingest_ts").isNull()))
    sessions = hb.groupBy("vin", F.session_window("ingest_ts", f"{timeout_seconds} seconds")).agg(
        F.max("ingest_ts").alias("last_seen"))
    return sessions.select("vin", "last_seen", F.col("session_window.end").alias("lost_at"))


def start_alerts(envelope_stream: DataFrame, output_path: str, checkpoint: str, timeout_seconds: int = 90,
                 delay_seconds: int = 2, trigger: str | None = "10 seconds",
                 run_seconds: float = DEFAULT_TIMEOUT_SECONDS):
    """Append each alert once, when its session closes, to a parquet file sink."""
    writer = (lost_alerts(envelope_stream, timeout_seconds, delay_seconds).writeStream.format("parquet")
              .outputMode("append").option("path", output_path).option("checkpointLocation", checkpoint))
    return run(writer, trigger, run_seconds)
