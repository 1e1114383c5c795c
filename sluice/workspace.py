"""Where jobs put the folders they write.

Outputs of a job (Parquet folders, JSON folders, quarantine tables, stream checkpoints) must
live on storage that every executor and the driver share.  The cluster names that storage in
``spark.checkpoint.dir``; sluice reads the setting from the session.  Only a local-mode
session (one machine, where a local folder is shared by definition) without the setting
gets a fresh folder of its own; on a cluster the setting is required.  Each call of
:func:`run_folder` returns a new folder, so a lazily evaluated result never reads a folder
that a later run overwrites.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    """Raised when a cluster session names no shared folder for job output."""


def _checkpoint_dir(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory."""
    root = _checkpoint_dir(spark)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise WorkspaceError(
                "spark.checkpoint.dir is not set; sluice writes job output under that shared folder"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder path for one run of ``job`` under the shared root (not yet created)."""
    return f"{shared_root(spark)}/sluice/{job}/{uuid.uuid4().hex}"
