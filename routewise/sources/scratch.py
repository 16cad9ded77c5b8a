"""Where jobs put the files they write: below the cluster's shared checkpoint folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    Where it is unset, a fresh local folder serves a session on one machine. On a cluster
    each executor would write to its own disk, so there it is an error.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="routewise-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def lasting_output_path(spark: SparkSession, name: str, *inputs: str) -> str:
    """The same folder path for every run of a job over the same inputs, under the shared folder."""
    digest = hashlib.sha256("\0".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/routewise/{name}-{digest}"


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/routewise/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the shared checkpoint folder and read it back.

    Cuts the lineage and computes ``df`` once; the files outlive a lost executor.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
