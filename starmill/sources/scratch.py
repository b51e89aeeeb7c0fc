"""Scratch space on storage shared by all executors."""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmill.errors import ConfigurationError
from starmill.sources.files import ManagedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return f"file://{os.path.abspath(tempfile.gettempdir())}"
    raise ConfigurationError(
        "Set spark.checkpoint.dir to a folder that all executors share"
    )


class Scratch:
    """A temporary directory for one job's intermediate tables.

    When used as a context manager, it is deleted on exit. Otherwise it lasts as long as the
    application, so that DataFrames backed by it can be returned to the caller.
    """

    def __init__(self, spark: SparkSession):
        self._folder = ManagedFolder(
            spark, f"{get_checkpoint_dir(spark)}/starmill-{uuid.uuid4().hex}"
        )
        self._folder.remove_at_exit()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def keep(
        self,
        df: DataFrame,
        compression: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

        Unlike a cache, the files survive executor loss, so the input is never rescanned.
        """
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path, partitionBy=partition_by, compression=compression)
        return df.sparkSession.read.schema(df.schema).parquet(path)
