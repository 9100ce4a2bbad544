"""Where jobs keep their files: the cluster's shared checkpoint folder.

Every job that writes takes its root from `spark.checkpoint.dir`, the shared
folder the cluster names, so executors on any host see the same files and a
lost executor can be replaced without losing data.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Only a local session without one gets a private folder of its own;
    a cluster session must name one.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tunetrail-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/tunetrail/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def reliable_checkpoint(spark: SparkSession, df):
    """Materialise a DataFrame in the shared folder and cut its lineage.

    Used inside iterations and before overwriting files a plan still reads.
    """
    shared_dir(spark)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written to a new folder under the shared folder and read back, for large results that are used several times."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
