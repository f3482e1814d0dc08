"""Session settings the jobs rely on, and the shared folder for job state.

Stream checkpoints, staged files and model copies must live in storage every
executor can reach. The cluster names that folder in ``spark.checkpoint.dir``;
the jobs read it from the session and never fall back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for job state.

    ``spark.checkpoint.dir`` when set, else the context's checkpoint folder,
    else a folder inside the warehouse (``spark.sql.warehouse.dir``), which
    holds the managed tables and so is shared storage as well.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_affinity_state"
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run."""
    return f"{shared_folder(spark)}/affinity-{label}-{uuid.uuid4().hex[:12]}"


def tune_for_jobs(spark: SparkSession) -> None:
    """Runtime settings that the jobs assume: adaptive execution with skew handling.

    Adaptive query execution re-plans joins from real sizes, coalesces small
    shuffle partitions and splits skewed join partitions. Timestamps without
    a zone need no session zone, but logs and files are easier to read in UTC.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once and read it back from Parquet in the shared folder.

    Several later reads (model fitting passes, scoring, publishing) then start
    from the written files instead of recomputing the plan, the lineage is
    cut, and a lost executor costs a re-read rather than a recomputation from
    the raw tables. The files stay in a fresh folder of their own.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, label)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
