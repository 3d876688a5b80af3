"""Session helpers: shared scratch locations and the session used by the command line."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor can read and write it, so lineage cuts, staging folders and
    streaming checkpoints go there.  The setting belongs to whoever launched the
    session (or whoever called ``SparkContext.setCheckpointDir``); only a local
    session without either gets a fresh folder of its own.  The key is a core
    setting, fixed once the context runs, so it is read here and never set.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; a shared folder is required on a cluster"
            )
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="georange-"))
        root = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/georange/{label}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "georange", master: str | None = None) -> SparkSession:
    """Session for command-line jobs: AQE on, UTC, no web UI."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
