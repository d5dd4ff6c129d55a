"""Each vehicle's latest reported state, kept up to date from the envelope stream.

Every micro-batch is reduced to one row per vehicle (the greatest by device_ts, seq, partition) and
merged into the latest-state table: the new version is the greater row per vehicle of the previous
version and the batch, so an older report arriving late never overwrites a newer one. Versions are
numbered on from the newest one and remember the micro-batch they were made for. A batch replayed after
a restart rebuilds its own version from the one before it, so replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.activity import latest_state
from ..operators.envelopes import decode_envelopes
from ..sources.sinks import write_table
from ..sources.tables import read_or_empty
from .runner import DEFAULT_TIMEOUT_SECONDS, batch_key, run

STATE_COLUMNS = ["vin", "fleet", "device_ts", "seq", "partition", "state", "latitude", "longitude"]
STATE_SCHEMA = ("vin string, fleet string, device_ts timestamp, seq long, partition int, state string, latitude double, "
                "longitude double")
ORDER = ["device_ts", "seq", "partition"]


def state_updates(envelope_stream: DataFrame) -> DataFrame:
    """Decoded reports usable for the latest state: non-empty vin, device time and state present.

    Copies of a message need no removal here: taking the greatest row per vehicle absorbs them.
    """
    decoded = decode_envelopes(envelope_stream, dedupe=False)
    return (decoded.where(F.col("vin").isNotNull() & (F.col("vin") != "") & F.col("device_ts").isNotNull()
                          & F.col("state").isNotNull())
            .select(*STATE_COLUMNS))


def merge_latest(previous: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per vin: the greater of its previous row and its updates by (device_ts, seq, partition)."""
    rows = previous.select(*STATE_COLUMNS).unionByName(updates)
    return latest_state(rows, ORDER).select(*STATE_COLUMNS)


def _versions(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, f"{STATE_SCHEMA}, batch string, version int")


def _remove_version(spark, table_path: str, version: int) -> None:
    """Delete the folder of one version through the table's file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}/version={version}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def start_latest_state(envelope_stream: DataFrame, table_path: str, checkpoint: str,
                       trigger: str | None = "10 seconds", timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS,
                       keep_versions: int = 2):
    """Run the stream that upserts each micro-batch into the latest-state table at `table_path`.

    After writing version n, versions older than the last `keep_versions` are removed when this run
    wrote them (a replay of batch n needs version n - 1, so at least two are kept); versions found
    from earlier runs are left alone.
    """
    updates = state_updates(envelope_stream)
    written: set[int] = set()
    keep = max(2, keep_versions)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, key = batch.sparkSession, batch_key(batch, batch_id)
        versions = _versions(spark, table_path)
        newest = versions.groupBy("version").agg(F.any_value("batch").alias("batch")).orderBy(F.desc("version")).first()
        last = -1 if newest is None else newest["version"] - (newest["batch"] == key)
        merged = merge_latest(versions.where(F.col("version") == last), batch)
        write_table(merged.withColumns({"batch": F.lit(key), "version": F.lit(last + 1)}), table_path, ["version"])
        written.add(last + 1)
        for old in sorted(v for v in written if v <= last + 1 - keep):
            _remove_version(spark, table_path, old)
            written.discard(old)

    writer = updates.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run(writer, trigger, timeout_seconds)


def read_latest_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The current version of the latest-state table; no rows if there is none yet."""
    versions = _versions(spark, table_path)
    newest = versions.agg(F.max("version")).scalar()
    return versions.where(F.col("version") == newest).select(*STATE_COLUMNS)
