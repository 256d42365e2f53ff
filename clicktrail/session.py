"""Where jobs keep the files they write between steps.

Jobs that must write intermediate or published files use the shared folder
the cluster names in `spark.checkpoint.dir`. Only a local session without
that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up only for unconfigured local sessions."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicktrail-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared folder, for one job's files."""
    return f"{shared_dir(spark)}/clicktrail/{purpose}/{uuid.uuid4().hex}"
