"""Session settings and the shared work folder.

Jobs that write intermediate or output data do so under the folder the cluster
names in ``spark.checkpoint.dir``; it must be storage every executor sees. Spark
reads that setting when the session starts, so pass it to :func:`build_session`
or to ``spark-submit``.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "coldline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI, AQE and skew joins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Listings of up to 5,000 rows limit their rows in every task, before the shuffle.
               .config("spark.sql.optimizer.windowGroupLimitThreshold", "5000")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where it is unset, a session that runs in one process takes a private
    temporary folder; a cluster raises, since its executors could not see one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="coldline-"))
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return os.path.join(shared_folder(spark), name, uuid.uuid4().hex)


def materialize(spark: SparkSession, df, name: str):
    """Write an intermediate result to the shared folder and read it back.

    This cuts the lineage without tying the rows to the executors that made them.
    """
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
