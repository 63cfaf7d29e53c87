"""Session construction and the shared working folder.

Jobs that cut lineage or write intermediate tables use the folder that the
cluster names in ``spark.checkpoint.dir``. It must be shared storage that every
executor can reach. Only a local-mode session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "featurefold", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a new temporary folder; any other
    session must have the setting, because a machine-local folder is not
    visible to executors on other hosts.
    """
    sc = spark.sparkContext
    configured = (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
                  or spark.conf.get("spark.checkpoint.dir", None))
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors")
    folder = tempfile.mkdtemp(prefix="featurefold-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded frame.

    A reliable checkpoint survives the loss of executors, unlike a cache.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
