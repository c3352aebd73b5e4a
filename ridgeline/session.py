"""Session helpers: building a session and finding the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors (HDFS, S3, a network mount), so a lost executor never takes written
data with it.  A local session without the setting gets a fresh folder under
the system temporary directory; a cluster session without it is an error,
because a machine-local folder is not visible to the other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "ridgeline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC clock, adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Scan splits and post-shuffle partitions sized to stay well inside
               # executor memory; adaptive execution merges small ones.
               .config("spark.sql.files.maxPartitionBytes", str(256 << 20))
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(128 << 20))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads the session's checkpoint folder (``spark.checkpoint.dir`` or an
    earlier ``setCheckpointDir``).  Only a local-mode session without one gets
    a new private folder, which is then also made its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.sc().getCheckpointDir().get()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir())
    sc.setCheckpointDir(folder)
    return sc._jsc.sc().getCheckpointDir().get()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing location under the work folder."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local Python code can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def materialize(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write an intermediate result once as Parquet in the work folder; read it back.

    Used where several branches of a job need the same expensive result
    (for example a deduplicated archive): the shuffle that builds it runs
    once, later reads get column pruning and filter pushdown, and a lost
    executor never forces it to be rebuilt.  With ``made`` the new path is
    recorded there, so a caller that runs many small units of work (stream
    batches) can remove its own intermediates with ``remove_made``.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    if made is not None:
        made.append(path)
    return df.sparkSession.read.parquet(path)


def remove_made(spark: SparkSession, made: list[str]) -> None:
    """Delete intermediate tables this process wrote (paths from ``materialize``)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    while made:
        hpath = jvm.org.apache.hadoop.fs.Path(made.pop())
        hpath.getFileSystem(conf).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it; None if it is not on a local or mounted disk."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toUri()
    return full.getPath() if full.getScheme() == "file" else None


def rename(spark: SparkSession, path: str, new: str) -> None:
    """Rename a file or folder within its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if not hpath(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(hpath(path), hpath(new)):
        raise OSError(f"cannot rename {path} to {new}")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def table_path(base: str, name: str) -> str:
    """Location of the Parquet table ``name`` under the folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under the folder ``base``."""
    return spark.read.parquet(table_path(base, name))
