"""Session-level helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the running context or the ``spark.checkpoint.dir`` setting;
    the library never invents one, since a node-local folder would not survive
    the loss of that node.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder (for example on the cluster's "
            "distributed file system) before running jobs that cut lineage"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint (the copy survives executor
    loss, unlike cached or local copies), but computes the plan in a single job
    and gives later readers columnar scans with pruning and statistics.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/churnkit-layers/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
