"""Where jobs put the tables and files they write.

Jobs that need room of their own (a fresh crimes table, report folders, stream
checkpoints) take it below the session's checkpoint folder,
``spark.checkpoint.dir``, which a cluster points at shared storage. Only a
local-mode session without one gets a fresh temporary folder, since there the
driver's disk is the cluster's disk.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a temporary one in local mode if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crimescope-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write"
    )


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A path that no earlier run used, below the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the checkpoint folder and read back.

    Spark then knows its size in bytes, so a join broadcasts it if, and only
    if, it is below the session's threshold, and nothing computes it twice."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
