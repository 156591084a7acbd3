"""Where jobs keep what they write when the caller names no folder.

A cluster names a shared folder for checkpoints in ``spark.checkpoint.dir``;
jobs put their stored tables and lineage cuts below it.  Without one they use
the session's warehouse folder, the home of managed tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder for stored tables and checkpoints."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """``output_dir`` if given, else ``<shared folder>/ledgerflow/<job>``."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{shared_folder(spark)}/ledgerflow/{job}"


def run_id() -> str:
    """A new, sortable name for one run's output folder."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's reliable checkpoints at the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_folder(spark)}/ledgerflow/checkpoints")
