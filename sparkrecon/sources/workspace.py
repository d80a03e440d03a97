"""Where jobs write their tables when the caller gives no location.

On a cluster the shared folder is the one the cluster names in ``spark.checkpoint.dir``
(every executor can reach it). Each run takes a fresh sub-folder, so a job never
touches files it did not make itself.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Where the session names none, checkpoints go below the warehouse, which a cluster's
    executors share as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir") or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/sparkrecon/{job}-{uuid.uuid4().hex[:12]}"


def dataset_key(data_dir: str) -> str:
    """A short name for a dataset folder, the same in every run."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]


def lasting_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where ``job`` keeps what later runs over the same dataset folder go on from.

    Each session has a checkpoint folder of its own; this one lies beside them.
    """
    return f"{shared_dir(spark).rsplit('/', 1)[0]}/sparkrecon/{job}-{dataset_key(data_dir)}"


def replace_table(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Write ``df`` below the new ``folder`` and let the view ``table`` show it from now on.

    The view changes in one step once all is written: a rerun replaces what the table held,
    a failed run leaves it as it was, and ``df`` may itself read the table. The former files
    stay, as earlier DataFrames may still read them. Later sessions find the table if the
    cluster's catalog outlives a session.
    """
    path = f"{folder}/{table}"
    df.write.parquet(path)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{path}`")
    return df.sparkSession.read.parquet(path)
