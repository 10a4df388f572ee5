"""Session construction and the shared scratch folder.

Jobs that must write (result logs, staged partitions, streaming state) take an
explicit output path. When none is given they use a fresh sub-folder of the
cluster's checkpoint directory, which on a real cluster is a shared, durable
folder. Only a local-mode session without one gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution with skew-join splitting,
# UTC session time, ANSI semantics, no UI server.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "verity",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the engine's defaults.

    ``shuffle_partitions`` should be sized so one shuffle partition holds
    roughly 128-256 MB at the target scale; AQE coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "so that written tables survive lost executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="verity-ckpt-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str = "work") -> str:
    """A new, unique folder path under the checkpoint root (not yet created)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str = "work") -> DataFrame:
    """Write ``df`` to a new folder shared by all executors and read it back.

    The result no longer depends on how ``df`` was computed, so a lost executor costs a reread only.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
