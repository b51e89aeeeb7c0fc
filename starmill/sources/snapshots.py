"""Versioned snapshots that allow a table to be replaced during concurrent reads."""

import re

from pyspark.sql import DataFrame, SparkSession

from starmill.errors import EmptyInputError
from starmill.sources import files


class Snapshots:
    """Versioned snapshots of a Parquet table, stored at ``<folder>/version=<n>``.

    A version is committed once Spark writes its ``_SUCCESS`` marker. An interrupted write therefore leaves
    the previous version current, and a new version can be computed from the previous one.

    If ``keep`` is set, this instance retains only that many of the versions it created, deleting the oldest.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None):
        self.spark = spark
        self.folder = folder
        self._keep = keep
        self._created: list[files.ManagedFolder] = []

    def path(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        success_markers = files.glob_paths(
            self.spark, f"{self.folder}/version=*/_SUCCESS"
        )
        return sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in success_markers
        )

    def latest(self) -> int:
        versions = self.versions()
        if not versions:
            raise EmptyInputError(f"Nothing has been written to {self.folder} yet")
        return versions[-1]

    def read(self, *versions: int) -> DataFrame:
        """Read the union of the given versions, or the latest version by default."""
        paths = [self.path(version) for version in versions or [self.latest()]]
        return self.spark.read.parquet(*paths)

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (the next version by default), overwriting any earlier attempt."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        path = self.path(version)
        if files.exists(self.spark, path):
            df.write.mode("overwrite").parquet(path)
        else:
            self._created.append(files.ManagedFolder(self.spark, path))
            df.write.mode("append").parquet(path)
        while self._keep is not None and len(self._created) > self._keep:
            self._created.pop(0).remove()
        return version
