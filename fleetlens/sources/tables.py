"""Batch readers for the telemetry tables.

Readers declare the schema instead of inferring it and select only what callers ask for, so the
parquet scan prunes columns and receives pushed-down filters.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..schema import ARCHIVE_SCHEMA, ENVELOPE_SCHEMA

ENVELOPES = "vehicle_envelopes"
ARCHIVE = "telemetry_archive"
LOCATION_LINES = "location_lines"


def table_path(data_dir: str, name: str) -> str:
    """Path of table `name` stored as `<name>.parquet` inside `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Archived broker envelopes (key, value, topic, partition, offset, timestamp, timestampType)."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Flat archived telemetry (seq, ingest_ts, device_ts, vin, fleet, latitude, longitude, state)."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def read_location_lines(spark: SparkSession, path: str) -> DataFrame:
    """The location file as (line_no, line) rows."""
    return spark.read.schema("line_no BIGINT, line STRING").parquet(path)


def read_location_file(spark: SparkSession, path: str) -> DataFrame:
    """A raw comma-separated location text file as (line_no, line) rows with 1-based line numbers.

    Line numbers need the file's order; `zipWithIndex` numbers lines in order across splits without
    moving them to one task.
    """
    lines = spark.read.text(path)
    numbered = lines.rdd.zipWithIndex().map(lambda pair: (pair[1] + 1, pair[0][0]))
    return spark.createDataFrame(numbered, "line_no BIGINT, line STRING")


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The parquet table at `path`, or no rows of that schema while nothing has been written there."""
    nothing = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*nothing.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing


def latest_version(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The newest version of a table kept as `version=<n>` partitions, and its number (-1, None when
    the table does not exist yet)."""
    from pyspark.sql import functions as F

    try:
        versions = spark.read.parquet(path)
    except AnalysisException:
        return None, -1
    newest = versions.agg(F.max("version")).first()[0]
    if newest is None:
        return None, -1
    return versions.where(F.col("version") == newest).drop("version"), int(newest)
