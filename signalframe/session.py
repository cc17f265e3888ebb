"""Session helpers: a tuned SparkSession and the shared working folder.

Jobs that write (stores, quarantines, streaming checkpoints) put their files
under the folder named by ``spark.checkpoint.dir``. On a cluster that must be a
shared file system; the library never falls back to a machine-local folder
there. Only a local-mode session without the setting gets a fresh temporary
folder, which is what tests and single-machine runs want.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state on local disk with changelog checkpoints, not in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "signalframe",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the defaults this library is tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). A local-mode session without one gets a new temporary
    folder; any other session without one is an error.
    """
    try:
        sc = spark.sparkContext
    except (PySparkNotImplementedError, AttributeError):  # a remote (Connect) session exposes only its configuration
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found:
            raise ValueError("set spark.checkpoint.dir to a folder all executors share") from None
        return found.rstrip("/")
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="signalframe-"))
    return sc.getCheckpointDir().rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared folder and read from there.

    For rows that several steps need: their source is then read once, and a lost
    executor costs no more than the tasks it was running.
    """
    path = new_job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
