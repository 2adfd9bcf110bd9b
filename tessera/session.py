"""Session settings and shared storage locations.

Iterative and streaming jobs need a folder that every executor can reach: rank
rounds are written there so that a stopped run resumes, and streaming queries keep
their offsets and state there.  The folder is the one the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session, where one machine runs every
task, gets a fresh temporary folder when none is named.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tessera.output.dir"

# Settings the jobs are written for: adaptive execution re-plans joins from runtime
# sizes (broadcast only when the materialised side is small, split skewed
# partitions), and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "tessera", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a fresh local folder is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tessera-{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, name: str) -> str:
    """Where a job writes its result when the caller names no folder.

    ``spark.tessera.output.dir`` wins when set; otherwise a fresh folder below the
    shared checkpoint folder is used.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if base:
        return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    return scratch_path(spark, name)
