"""Lineage cuts and shared working folders for iterative and multi-stage jobs.

Iterative and multi-stage jobs cut lineage by writing intermediate tables
(Parquet, or a reliable checkpoint) to the folder the cluster configures as
``spark.checkpoint.dir``, so a lost executor never forces recomputation from
the first stage and downstream plans stay small.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir`` when not yet set.

    A cluster must configure it to shared storage; only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        # In local mode the driver's disk is the only disk, so a fresh folder of our own serves.
        configured = tempfile.mkdtemp(prefix="alertwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and continue from the written table.

    One job computes and writes the rows (an eager ``checkpoint()`` computes
    them twice unless cached); readers then scan the files, so a lost executor
    never recomputes the lineage.  Parquet cannot store null-typed columns, so
    such frames take a reliable checkpoint instead.
    """
    spark = df.sparkSession
    if '"type":"void"' in df.schema.json():
        checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    path = work_path(spark, "stages")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared checkpoint folder for this run's own files."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "alertwise", *parts, uuid.uuid4().hex)
