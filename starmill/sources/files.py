"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

from starmill.errors import MissingInputError


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, so that equivalent paths compare equal."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def require_path(spark: SparkSession, pattern: str, description: str) -> None:
    """Raise ``MissingInputError`` with the input's ``description`` if nothing matches the path or glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    if not fs.globStatus(hadoop_path):
        raise MissingInputError(f"Cannot find {description} at {pattern}")


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class ManagedFolder:
    """A directory created by this process. The package never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = get_filesystem_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(f"{path} exists already")
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
