"""Helpers for running this package's Arrow kernels on executors."""

import hashlib
import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import DataType

import starmill
from starmill.llm.arrays import SLICE_BYTES, iter_slices
from starmill.sources import files
from starmill.sources.scratch import Scratch

# Number of rows converted to Python objects at a time.
_PYTHON_BATCH_ROWS = 256


def distribute_file(spark: SparkSession, content: bytes, suffix: str) -> str:
    """Distribute ``content`` to all current and future executors and return its ``SparkFiles`` name.

    The source file stays in the shared directory until the application ends. A ``.zip`` is added to the Python path.
    """
    sc = spark.sparkContext
    name = f"starmill-{hashlib.sha256(content).hexdigest()[:20]}{suffix}"
    if not any(added_file.endswith(name) for added_file in sc.listFiles):
        fs, path = files.get_filesystem_and_path(spark, Scratch(spark).path(name))
        stream = fs.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()
        add_file = sc.addPyFile if suffix == ".zip" else sc.addFile
        add_file(fs.makeQualified(path).toString())
    return name


@cache
def _build_package_archive() -> bytes:
    root = Path(starmill.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as zip_file:
        for source in sorted(root.rglob("*.py")):
            zip_file.write(source, source.relative_to(root.parent))
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    distribute_file(spark, _build_package_archive(), ".zip")


def sanitize_text(column: Column | str = "text") -> Column:
    """Prepare a text column for kernels, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


@contextmanager
def lean_memory() -> Iterator[None]:
    """Use the system memory pool and release unused memory on exit.

    Spark reuses workers, and Arrow's default allocator would retain its peak allocation after the task ends.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()


def _iter_with_low_memory(batches: Iterator) -> Iterator:
    with lean_memory():
        yield from batches


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: pa.DataType | str,
    text: Column | str = "text",
    slice_bytes: int = SLICE_BYTES,
    beside: Sequence[Column | str] = (),
) -> Column:
    """Apply ``func`` to slices of the sanitized text and the extra columns in ``beside``, giving one value per row."""

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_with_low_memory(batches):
            for row_slice in iter_slices(batch.field(0), slice_bytes):
                yield func(*batch[row_slice].flatten())

    ship_package(SparkSession.active())
    spark_type = (
        result_type if isinstance(result_type, str) else from_arrow_type(result_type)
    )
    return arrow_udf(process_slices, spark_type)(struct(sanitize_text(text), *beside))


def apply_row_udf(func: Callable, result_type: str, *columns: Column | str) -> Column:
    """Apply ``func`` to the Python values of each row, transferring rows in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _iter_with_low_memory(batches):
            for start in range(0, len(batch), _PYTHON_BATCH_ROWS):
                values = [
                    column.to_pylist()
                    for column in batch[start : start + _PYTHON_BATCH_ROWS].flatten()
                ]
                yield pa.array(list(map(func, *values)), arrow_type)

    ship_package(SparkSession.active())
    return arrow_udf(process_rows, result_type)(struct(*columns))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Sanitize the ``text`` column and apply ``func`` to each partition as an iterator of record batch slices."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_with_low_memory(
            func(
                batch[row_slice]
                for batch in batches
                for row_slice in iter_slices(batch["text"], slice_bytes)
            )
        )

    ship_package(df.sparkSession)
    return df.withColumn("text", sanitize_text()).mapInArrow(process_slices, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` independently. It may return any number of rows."""
    return map_partitions(df, partial(map, func), schema, slice_bytes)
