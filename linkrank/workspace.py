"""Shared folders for intermediate tables.

Iterative jobs cut their lineage by writing each step as a table.  Those tables
go below the folder the cluster names in ``spark.checkpoint.dir``, which must be
visible to every executor.  Each job takes a fresh sub-folder and only ever
removes folders it created itself during the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir``.  Only when it is unset and
    Spark runs in local mode, where every executor shares one file system, a
    fresh temporary folder is taken instead; on a cluster the setting is
    required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "linkrank needs a shared folder for intermediate tables: set spark.checkpoint.dir"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


class Workspace:
    """A fresh folder below the checkpoint root that belongs to one job run."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark).rstrip('/')}/linkrank-{label}-{uuid.uuid4().hex}"
        self._tables: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def remove(self, name: str) -> None:
        """Delete a sub-folder this workspace wrote earlier in the same run."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        target = jvm.org.apache.hadoop.fs.Path(self.path(name))
        target.getFileSystem(conf).delete(target, True)

    def size(self, name: str) -> int:
        """Bytes of the files below a sub-folder this workspace wrote."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        target = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return int(target.getFileSystem(conf).getContentSummary(target).getLength())

    def bucketed_table(self, df, name: str, buckets: int, keys: list[str]):
        """Write ``df`` as a parquet table bucketed by ``keys`` and return it.

        Joins on ``keys`` against a frame hash-partitioned into ``buckets``
        partitions then read each bucket in place instead of shuffling it.
        """
        table = f"linkrank_{name}_{uuid.uuid4().hex}"
        (
            df.repartition(buckets, *keys)
            .write.bucketBy(buckets, *keys)
            .option("path", self.path(name))
            .format("parquet")
            .saveAsTable(table)
        )
        self._tables.append(table)
        return self.spark.table(table)

    def parquet(self, df, name: str):
        """Write ``df`` as parquet below the workspace and read it back."""
        df.write.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def release_tables(self) -> None:
        """Forget catalog entries of bucketed tables; their files stay in place."""
        for table in self._tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self._tables.clear()
