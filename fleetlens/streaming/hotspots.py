"""Hotspot streams: a k-means sweep per micro-batch, and live scoring against a saved model.

The sweep runs inside `foreachBatch` on each non-empty micro-batch of valid positions and writes
the best fit under its batch id (replacing that partition on replay). Scoring loads a saved model's
centres once -- at most ten pairs of numbers -- and tags every valid position with its nearest
centre as a plain expression, appending to a parquet file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import hotspots
from ..operators.envelopes import decode_envelopes, valid_positions
from ..operators.hotspot_groups import best_hotspots_per_group
from ..sources.sinks import log_hotspots, write_table
from ..sources.tables import read_or_empty
from .runner import DEFAULT_TIMEOUT_SECONDS, batch_key, run


def start_hotspots(envelope_stream: DataFrame, report_path: str, checkpoint: str,
                   trigger: str | None = "20 seconds", timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS):
    """For every non-empty micro-batch, sweep k = 2..10 and write the best silhouette, its k and centres."""
    positions = valid_positions(decode_envelopes(envelope_stream, dedupe=False))

    def write(batch: DataFrame, batch_id: int) -> None:
        best = best_hotspots_per_group(batch.withColumn("batch_id", F.lit(batch_key(batch, batch_id))), "batch_id")
        if best.isEmpty():
            return
        log_hotspots(best.collect())
        write_table(best, report_path, ["batch_id"])

    writer = positions.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run(writer, trigger, timeout_seconds)


def read_reports(spark, path: str) -> DataFrame:
    """The reports that `start_hotspots` wrote; no rows if no batch had two distinct positions."""
    schema = "k int, silhouette double, centre_rank int, latitude double, longitude double, points long, batch_id string"
    return read_or_empty(spark, path, schema).select("batch_id", *REPORT_COLUMNS)


REPORT_COLUMNS = ["k", "silhouette", "centre_rank", "latitude", "longitude", "points"]


def save_model(summary: DataFrame, model_path: str) -> None:
    """Save a fitted hotspot model (its ranked centres with k and silhouette) for later jobs."""
    summary.coalesce(1).write.mode("overwrite").parquet(model_path)


def save_pipeline(points: DataFrame, k: int, pipeline_path: str) -> None:
    """Fit and save an MLlib pipeline (feature assembly, then k-means with `k`) on weighted positions,
    for consumers that score raw (latitude, longitude) rows with `PipelineModel.load(...).transform`.
    Fitting is seeded, so its centres equal those of the sweep's fit for the same k."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    weighted = hotspots.weighted_positions(points)
    stages = [VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features"),
              KMeans(k=k, seed=hotspots.SEED, maxIter=hotspots.MAX_ITER, tol=hotspots.TOLERANCE,
                     featuresCol="features", weightCol=hotspots.WEIGHT)]
    Pipeline(stages=stages).fit(weighted).write().overwrite().save(pipeline_path)


def load_model(spark: SparkSession, model_path: str) -> list[tuple[float, float]]:
    """Ranked centres of a saved hotspot model."""
    return hotspots.centres_of(spark.read.parquet(model_path))


def scored_positions(envelope_stream: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """Valid positions, each message once, with the rank of and distance to the nearest centre."""
    positions = valid_positions(decode_envelopes(envelope_stream))
    return hotspots.assign(positions, centres).select(
        "topic", "partition", "seq", "ingest_ts", "centre_rank", "distance_deg")


def start_scoring(envelope_stream: DataFrame, model_path: str, output_path: str, checkpoint: str,
                  trigger: str | None = "10 seconds", timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS):
    """Tag each valid position with the nearest centre of the saved model, appending each message once."""
    centres = load_model(envelope_stream.sparkSession, model_path)
    writer = (scored_positions(envelope_stream, centres).writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint))
    return run(writer, trigger, timeout_seconds)
