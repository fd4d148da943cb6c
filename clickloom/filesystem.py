"""Hadoop FileSystem helpers for Spark's configured storage (HDFS, object store or local)."""

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_uri_prefix(spark: SparkSession, folder: str) -> str:
    """Return the URI prefix of files under ``folder``: authority, path and trailing slash."""
    uri = _path(spark, qualify_path(spark, folder)).toUri()
    return f"{uri.getRawAuthority() or ''}{uri.getRawPath().rstrip('/')}/"


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist and return its path."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of paths matching ``pattern``."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Move a staged file or folder to its final path with a single rename."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_path(spark, staged), target_path):
        raise OSError(f"could not rename {staged} to {target}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, failing if it already exists."""
    staging_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    write_text(spark, staging_path, text)
    publish(spark, staging_path, path)


class ManagedFolder:
    """A folder created with a unique random name. The library only deletes managed folders."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = uuid.uuid4().hex
        self._spark = spark
        self._path = qualify_path(spark, make_folder(spark, f"{parent}/{self.name}"))

    @property
    def path(self) -> str:
        """The folder's current path."""
        return self._path

    def publish(self, target: str) -> None:
        """Rename the folder to ``target``, which must not already exist."""
        publish(self._spark, self._path, target)
        self._path = target

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _resolve(self._spark, self._path)
        fs.delete(hadoop_path, True)
