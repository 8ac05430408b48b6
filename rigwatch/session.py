"""Session helpers: the shared work folder for outputs and checkpoints.

Jobs that write layers or keep streaming state need a folder every executor can
reach.  It comes from the session's ``spark.checkpoint.dir`` (the shared folder a
cluster names).  Only a local-mode session with no such setting gets one made for
it, in the machine's temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for a local-mode session that has none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a SparkContext handle (Spark Connect) must name the folder.
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="rigwatch-")
    if sc is None:
        return local
    sc.setCheckpointDir(local)
    # setCheckpointDir adds a random subfolder; use what Spark reports.
    return (sc.getCheckpointDir() or local).rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/rigwatch/{name}-{uuid.uuid4().hex[:12]}"
