"""Hadoop file system utilities and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, folder: str, destination: str) -> None:
    """Move a newly written folder to its final destination, which must not exist yet."""
    fs, source_path = _get_filesystem_and_path(spark, folder)
    _, destination_path = _get_filesystem_and_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise OSError(f"could not move {folder} to {destination}")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a path under ``parent`` that is unique across runs."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a temporary folder and delete it on exit. The library never deletes anything else."""
    folder = make_unique_path(parent or get_shared_root(spark), "scratch")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so that the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new folder as Parquet and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
