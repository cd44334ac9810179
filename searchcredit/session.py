"""Spark session settings and the shared scratch folder.

Jobs cut lineage and stage intermediate tables under the folder the cluster
names in ``spark.checkpoint.dir``. Where that is unset, :func:`scratch_root` makes a
private folder for a local run and fails on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (partition coalescing,
# skew-join splitting, runtime broadcast of small sides) and UTC wall clock.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "searchcredit",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Builds (or returns) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, a private folder for local runs without one."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="searchcredit-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the scratch root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def run_together(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Runs small Spark jobs at the same time; their results in order, and the first failure is raised.

    The jobs keep the caller's job group, so they are cancelled with it.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [job.result() for job in running]


def frozen(df):
    """``df`` written once as a reliable checkpoint under the shared scratch root.

    Used where several branches of one plan read the same derived table: each
    branch then reads the checkpoint instead of re-running its lineage (scan,
    de-duplication, shuffles), and nondeterministic columns such as row ids
    keep their values. A lost executor cannot lose it, unlike a local one.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
