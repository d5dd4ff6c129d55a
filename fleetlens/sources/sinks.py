"""Result sinks: idempotent table writes, keyed message output, the console report and the log."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

log = logging.getLogger("fleetlens")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write `df` as parquet. With `partition_by`, only the partitions present in `df` are replaced,
    so rerunning a batch or interval rewrites its own partitions and never duplicates them."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def append_new(df: DataFrame, path: str, ids: list[str]) -> DataFrame:
    """Append the rows whose `ids` the table at `path` does not hold yet, and return the table."""
    spark = df.sparkSession
    try:
        known = spark.read.schema(df.schema).parquet(path).select(*ids)
        df.join(known, ids, "left_anti").select(*df.columns).write.mode("append").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_keyed_messages(messages: DataFrame, target: str, fmt: str = "parquet",
                         options: dict[str, str] | None = None) -> None:
    """Write (key, value) message rows to a folder (`fmt="parquet"`, extra columns kept) or a Kafka
    topic (`fmt="kafka"`, `target` the topic; needs the Kafka connector and `kafka.bootstrap.servers`)."""
    if fmt == "kafka":
        # The topic's partitioner routes each key to one partition.
        writer = messages.select("key", "value").write.format("kafka").option("topic", target)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save()
    else:
        # The key stands in every row, so a key with very many messages may spread over files.
        messages.write.mode("overwrite").parquet(target)


def show_report(df: DataFrame, rows: int = 1000) -> None:
    """Print up to `rows` rows with untruncated cells, as the console sink does."""
    df.show(rows, truncate=False)


def log_hotspots(summary_rows: list) -> None:
    """Log a hotspot fit: its silhouette, k and centres (rows of a model summary)."""
    if not summary_rows:
        log.info("No hotspots: fewer than two distinct positions")
        return
    first = summary_rows[0]
    places = "; ".join(f"{r['latitude']}, {r['longitude']} ({r['points']} reports)" for r in summary_rows)
    log.info("%s hotspots, score %.4f: %s", first["k"], first["silhouette"], places)
