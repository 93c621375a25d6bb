"""Shared storage for results, staged inputs and lineage cuts.

Jobs that write (exports, partitioned loads, running tables, stream checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``: it is
shared by all executors and survives the loss of any one machine. The library never
picks a machine-local folder itself; a session without that setting is an error.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """Root of shared storage, read from the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: the cluster must name a shared folder "
            "for checkpoints and job output"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder for one job over given inputs.

    The same job over the same inputs always gets the same folder, so a rerun after a
    stop resumes (streams, running tables) or replaces (exports) instead of starting a
    second copy somewhere else.
    """
    tag = hashlib.sha1("\x00".join(os.path.abspath(p) if "://" not in p else p for p in inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/cadence/{job}/{tag}"


def cut_lineage(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    The plan is computed once, the result survives the loss of any executor, and the
    returned frame's lineage starts at the written files, so later steps neither
    recompute nor grow the plan. Each call writes a new folder of its own.
    """
    path = f"{shared_dir(spark)}/cadence/_lineage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such folder.

    Any other failure to read it is raised: taking it for a missing table would start a
    maintained table anew.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def checkpoint_partitioned(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Reliable checkpoint into the shared folder that keeps ``df``'s partitioning.

    For a table joined many times on the key it is partitioned by: later joins on
    that key need no shuffle of it. The frame is persisted while it is written, so
    its plan runs once.
    """
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/cadence/_checkpoints")
    kept = df.persist()
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
