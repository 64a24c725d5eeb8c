"""Storage for intermediate results, in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="airtally-")
    if not current_dir.startswith(qualify_path(spark, checkpoint_dir)):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/airtally-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Intended for operators whose result is read later."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark can read."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against the database location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_relative_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths under ``base_dir`` that match a glob pattern, relative to ``base_dir``."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{base_dir}/{pattern}")
    depth = pattern.count("/") + 1
    return [
        "/".join(str(status.getPath()).split("/")[-depth:])
        for status in fs.globStatus(hadoop_path) or ()
    ]


def move(spark: SparkSession, names: Iterable[str], source: str, target: str) -> None:
    """Move the directories in ``names`` from ``source`` to ``target``, preserving their relative paths."""
    fs, _ = _get_fs_and_path(spark, target)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    for name in names:
        destination = path_cls(target, name)
        if "/" in name:
            fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path_cls(source, name), destination):
            raise OSError(f"could not move {name} from {source} to {target}")


class Scratch:
    """Context manager for a temporary directory, under the checkpoint directory or hidden under ``parent_dir``.

    The directory is deleted on success. After an error it is kept for recovery and inspection.
    """

    def __init__(self, spark: SparkSession, parent_dir: str | None = None) -> None:
        self._spark = spark
        self._folder = (
            f"{parent_dir}/_airtally-{uuid.uuid4().hex}"
            if parent_dir
            else new_scratch_path(spark)
        )

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            fs, hadoop_path = _get_fs_and_path(self._spark, self._folder)
            fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return a new unique path in this directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def write(self, df: DataFrame, *partition_cols: str) -> str:
        """Write ``df`` as Parquet, partitioned by ``partition_cols``, and return the path."""
        path = self.new_path()
        df.write.parquet(path, partitionBy=list(partition_cols))
        return path

    def snapshot(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet, giving readers column pruning and accurate size statistics for joins."""
        return self._spark.read.schema(df.schema).parquet(self.write(df))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
