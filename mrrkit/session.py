"""Session settings and storage locations.

Jobs that store tables or checkpoints take their locations from the session:
stored tables go under the warehouse directory (``spark.sql.warehouse.dir``),
stream checkpoints under ``spark.checkpoint.dir``. On a cluster both name
shared storage; :func:`local_session` fills them with fresh folders only when
they are unset, as in tests.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

#: Settings every mrrkit job assumes: UTC dates, adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "mrrkit") -> SparkSession:
    """A local session for tests and single-machine runs (the web UI stays off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.log.level", "ERROR")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A local session without one gets a fresh local folder. On a cluster that
    would leave each executor's files on its own disk, so there an unset
    ``spark.checkpoint.dir`` is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="mrrkit-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def store_root(spark: SparkSession) -> str:
    """Where mrrkit jobs store their tables: a folder under the warehouse directory."""
    base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/mrrkit"


def checkpoint_root(spark: SparkSession) -> str:
    """Where streaming jobs keep their checkpoints: under the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/mrrkit-streams"
