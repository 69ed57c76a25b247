"""Where intermediate tables go.

Jobs that write intermediate snapshots or materialize a result put them in
the shared folder the cluster names in ``spark.checkpoint.dir``, so every
executor can read them and they outlive the loss of any one executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir``, or else from the folder set on the
    SparkContext with ``setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/activity-ledger/{label}-{uuid.uuid4().hex}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(location, True)


def qualified_location(spark: SparkSession, path: str) -> str:
    """A path with its file system, as Spark will resolve it.

    On a cluster a path without a scheme means the default file system, so
    ``/data/x`` and ``hdfs://host/data/x`` can be one place.  A relative path
    starts from that file system's working folder, such as the user's home on
    HDFS, not from the folder this process runs in.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    location = hadoop.Path(path)
    if not location.isAbsolute():
        return location.getFileSystem(conf).makeQualified(location).toString()
    return location.makeQualified(hadoop.FileSystem.getDefaultUri(conf), hadoop.Path("/")).toString()
