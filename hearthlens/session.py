"""Session construction and the shared working folder.

Jobs that write (the report suites, keyed tables, streams) place their output
under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach. Only a local session without that setting gets a private
folder of its own, because a machine-local folder is meaningless on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts from runtime sizes (runtime broadcast of small sides, skew
# splitting, coalescing of small shuffle partitions), and times are UTC.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "hearthlens", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, overridden by ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which is
    then registered as its checkpoint folder. A cluster session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="hearthlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of ``job`` under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table under :func:`shared_dir` and read back.

    Spark then knows how large it is, and broadcasts a small one from the start instead of
    shuffling the table it is joined to.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def durable(df):
    """``df`` materialized in the shared checkpoint folder, its lineage cut.

    Used for intermediate results that several later steps read: they are computed
    once, and a lost executor re-reads them instead of recomputing their history.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
