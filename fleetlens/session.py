"""Session construction and the shared working folder for checkpoints and job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Where streams keep their state, and the store that holds it on disk and allows timers.
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Settings every fleetlens job relies on: UTC for calendar functions, adaptive execution for
#: partition coalescing and skew splitting, Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    STATE_PROVIDER: ROCKSDB,
    # Checkpoints go as soon as no plan refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(app_name: str = "fleetlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with fleetlens' defaults; `conf` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Where the session names none, a folder under `spark.sql.warehouse.dir` is registered: like the
    warehouse's tables, it lies where every executor can reach it.
    """
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
            or sc.getCheckpointDir())
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_fleetlens_work"
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of `job` (checkpoints, outputs)."""
    return f"{checkpoint_root(spark)}/fleetlens/{job}/{uuid.uuid4().hex}"


class Scratch:
    """Intermediate tables of one run, written as Parquet below the shared checkpoint folder.

    A written table cuts the lineage, survives lost executors, keeps its columns prunable and has a
    known size, so Spark broadcasts it only when it is small enough. Tables that the returned plan
    still reads stay until the application ends; `drop` removes one earlier.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_workspace(spark, job)
        self._written: set[str] = set()

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` under `name` and read it back."""
        df.write.parquet(f"{self.root}/{name}")
        fs, root = self._path(self.root)
        fs.deleteOnExit(root)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table this object wrote; nothing may read it any more."""
        if name in self._written:
            fs, path = self._path(f"{self.root}/{name}")
            fs.delete(path, True)
            self._written.discard(name)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the checkpoint folder and continue from the written copy.

    Used where a plan would otherwise read the same intermediate result several times (nested
    ordered steps): the copy is computed once, the lineage is cut, and a lost executor costs a re-read
    of the copy rather than a recomputation from the source tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
