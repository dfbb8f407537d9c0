"""Session settings and shared working folders.

The library never invents storage locations on a cluster: job outputs that the
caller does not place explicitly go under the session's checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage.  Only a
local-mode session without that setting gets a folder of its own under the
system temporary directory; it is the same folder for every local session of
the same user, so a separate job (say, scoring with a saved model) finds what
an earlier job stored.
"""

from __future__ import annotations

import getpass
import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution re-plans joins at run
# time (broadcasting a side only once its measured size is small, splitting
# skewed partitions otherwise), and times are plain integers, so UTC is only a
# safe default for the few date helpers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # checkpointed tables go once nothing refers to them any more
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "txnrisk", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.  A
    local-mode session without one gets a stable per-user folder under the
    system temporary directory, which is then registered so later calls agree;
    any other session must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            ctx_dir = sc.getCheckpointDir()
        except Exception:
            ctx_dir = None
        # the context appends a random sub-folder per application; its parent is the stable location
        root = ctx_dir.rstrip("/").rsplit("/", 1)[0] if ctx_dir else None
    if root:
        root = root.rstrip("/")
        try:
            has_dir = sc.getCheckpointDir() is not None
        except Exception:
            has_dir = False
        if not has_dir:
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    try:
        user = getpass.getuser()
    except Exception:
        user = "user"
    root = os.path.join(tempfile.gettempdir(), f"txnrisk-{user}")
    os.makedirs(root, exist_ok=True)
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one set of inputs, under the checkpoint root.

    The same job over the same inputs maps to the same folder, so a rerun
    replaces its own output and a restarted stream resumes its own checkpoint.
    """
    digest = hashlib.sha1("\x00".join(str(p).rstrip("/") for p in inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{job}/{digest}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a small derived table once (to the checkpoint folder) so several consumers share it
    instead of each recomputing it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
