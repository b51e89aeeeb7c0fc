"""Batch and streaming readers for stored tables."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starmill.errors import EmptyInputError
from starmill.schemas import TABLES
from starmill.sources import compaction, files
from starmill.sources.snapshots import Snapshots

# Cap the micro-batch size so that a failure reprocesses one batch rather than the whole backlog.
BATCH_BYTES = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` by its name in ``schemas.TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_table(
    spark: SparkSession, path: str, description: str = "the table"
) -> DataFrame:
    """Read the current rows at ``path``: a Delta table, the latest versioned snapshot, or plain or compacted Parquet.

    An unreadable Delta table raises an error, since falling back to its data files would include deleted rows.
    """
    files.require_path(spark, path, description)
    if files.exists(spark, f"{path}/_delta_log"):
        return spark.read.format("delta").load(path)
    if (snapshots := Snapshots(spark, path)).versions():
        return snapshots.read()
    if compaction.is_compacted(spark, path):
        return spark.read.parquet(*compaction.list_current_files(spark, path))
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "Unable to infer schema" in str(error):
            raise EmptyInputError(f"No rows in {description} at {path}") from error
        raise


def read_non_empty_table(spark: SparkSession, path: str, description: str) -> DataFrame:
    """Read a table with ``read_table`` and raise ``EmptyInputError`` if it has no rows."""
    df = read_table(spark, path, description)
    if df.isEmpty():
        raise EmptyInputError(f"No rows in {description} at {path}")
    return df


def file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="365000d"
    )


def stream_table(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``."""
    if files.is_file(spark, path):
        # The file source rejects a single-file path but accepts a glob that matches only that file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return file_stream_reader(spark, batch_bytes).schema(schema).parquet(path)


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` as a stream."""
    return stream_table(spark, table_path(data_dir, name), TABLES[name])
