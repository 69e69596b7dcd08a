"""Session construction and the shared working folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from ledgerlens import __version__

# Settings every job relies on: UTC days and hours, AQE with skew-join
# splitting, and ANSI arithmetic (bad casts go through try_cast explicitly).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below this folder. It is read
    from the session and never invented here: a cluster must name a shared
    location, and tests set one explicitly.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder that every executor "
        "can reach (for example on HDFS or object storage)")


def work_dir(spark: SparkSession, job: str, input_dir: str) -> str:
    """A stable per-job, per-input folder below the shared folder.

    The input folder is part of the name so that runs over different inputs
    never share state or output, and the library version is, so that a new
    release never resumes state written in an older layout.
    """
    tag = os.path.basename(input_dir.rstrip("/")) or "input"
    digest = hashlib.sha1(input_dir.encode("utf-8")).hexdigest()[:10]
    return f"{shared_dir(spark)}/ledgerlens-{__version__}/{tag}-{digest}/{job}"
