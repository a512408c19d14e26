"""Session settings and shared-storage helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time (timestamps are zone-less),
# adaptive execution for runtime join selection, partition coalescing and
# skew splitting, and Arrow for the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "stockcast", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Without ``shuffle_partitions`` the deployment's own number stays.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a folder every executor
    can reach). When it is unset, as in local tests, the caller must set it
    first; we refuse to guess a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``spark.checkpoint.dir`` when set, else set it to ``fallback``.

    Only for local runs and tests, where ``fallback`` is a fresh scratch folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        path = fallback
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_root(spark: SparkSession) -> str:
    """The folder jobs write their tables and checkpoints under.

    This is ``spark.checkpoint.dir``. In local mode, where every task runs on
    one machine, an unset value is replaced by a fresh temporary folder; on a
    cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return path
    if spark.sparkContext.master.startswith("local"):
        import tempfile
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="stockcast-"))
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared work folder."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably to the shared checkpoint folder.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
