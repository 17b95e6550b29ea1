"""Session-level helpers: where jobs may keep intermediate and output data.

Jobs never invent a machine-local scratch folder.  Anything that has to be
materialised (lineage cuts, streaming checkpoints, staged tables) goes under the
shared folder the cluster names as its checkpoint directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate data: the session's checkpoint directory.

    ``spark.checkpoint.dir`` is used when the session names one.  Otherwise a local session uses a
    folder under its SQL warehouse directory, and a cluster must name one.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_revlens_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work dir for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from there.

    Used where a result is read several times or must stay fixed between reads;
    a lost executor then costs a re-read of the checkpoint, not a recomputation.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
