"""Compact the small files written by a streaming ingest without interrupting the stream.

Compacted files are stored in the table's ``_compacted`` directory, which the stream ignores, alongside a
versioned manifest of the active files and the files they replace. A compaction commits when its manifest is
fully written, so an interrupted compaction has no effect.
"""

import logging
import math
import uuid
from itertools import accumulate
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starmill.errors import ConfigurationError
from starmill.operators.skew import broadcast_if_small
from starmill.session import create_local_df
from starmill.sources import files
from starmill.sources.snapshots import Snapshots

log = logging.getLogger(__name__)

ROWS_PER_FILE = 200_000


def is_compacted(spark: SparkSession, table: str) -> bool:
    return bool(_manifest_snapshots(spark, table).versions())


def list_current_files(spark: SparkSession, table: str) -> list[str]:
    """List a streaming table's active data files: compacted files plus stream output not yet compacted."""
    return _resolve_current_files(spark, table, _read_manifest(spark, table))


def compact(
    spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Compact the table into files of at most ``rows_per_file`` rows, with all but one at least half full.

    Files already in that size range are not rewritten. Replaced files are not deleted, so readers that bypass
    ``read_table`` still see every row exactly once.
    """
    files.require_path(spark, f"{table}/_spark_metadata", "the log of a streamed table")
    if rows_per_file < 1:
        raise ConfigurationError("A file must be allowed at least one row")
    manifest = _read_manifest(spark, table)
    paths = {
        basename(path): path for path in _resolve_current_files(spark, table, manifest)
    }
    row_counts = dict.fromkeys(paths, 0)
    if paths:
        row_counts |= (
            spark.read.parquet(*paths.values())
            .groupBy("_metadata.file_name")
            .count()
            .collect()
        )
    to_compact = {
        name: count
        for name, count in row_counts.items()
        if not rows_per_file // 2 <= count <= rows_per_file
    }
    if len(to_compact) <= 1 and sum(to_compact.values()) <= rows_per_file:
        return

    subdir = f"_compacted/{uuid.uuid4().hex}"
    df = spark.read.option("mergeSchema", True).parquet(*map(paths.get, to_compact))
    _repartition_evenly(df, to_compact, rows_per_file).write.parquet(
        f"{table}/{subdir}"
    )
    compacted_files = [
        f"{subdir}/{basename(path)}"
        for path in files.glob_paths(spark, f"{table}/{subdir}/*.parquet")
    ]
    unchanged_entries = {
        name: in_use
        for name, in_use in manifest.items()
        if basename(name) not in to_compact
    }
    entries = (
        unchanged_entries
        | dict.fromkeys(to_compact, False)
        | dict.fromkeys(compacted_files, True)
    )
    _manifest_snapshots(spark, table).write(
        create_local_df(spark, entries.items(), "file string, in_use boolean").coalesce(
            1
        )
    )
    log.info("Merged %d files into %d", len(to_compact), len(compacted_files))


def _manifest_snapshots(spark: SparkSession, table: str) -> Snapshots:
    return Snapshots(spark, f"{table}/_compacted/files")


def _read_manifest(spark: SparkSession, table: str) -> dict[str, bool]:
    return (
        dict(_manifest_snapshots(spark, table).read().collect())
        if is_compacted(spark, table)
        else {}
    )


def _resolve_current_files(
    spark: SparkSession, table: str, manifest: dict[str, bool]
) -> list[str]:
    # With an explicit schema Spark reads only the sink's metadata log, so this works if replaced files were deleted.
    stream_files = map(
        unquote, spark.read.schema("unused int").parquet(table).inputFiles()
    )
    compacted_files = [f"{table}/{name}" for name, in_use in manifest.items() if in_use]
    return compacted_files + [
        path for path in stream_files if basename(path) not in manifest
    ]


def _repartition_evenly(
    df: DataFrame, row_counts: dict[str, int], rows_per_file: int
) -> DataFrame:
    """Repartition by global row index across the input files so that partition sizes differ by at most one row."""
    total_rows = max(sum(row_counts.values()), 1)
    num_partitions = math.ceil(total_rows / rows_per_file)
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=0))
    offsets_df = broadcast_if_small(
        create_local_df(
            df.sparkSession, offsets, "source_file string, first_row bigint"
        )
    )
    indexed_df = df.withColumns(
        {"source_file": col("_metadata.file_name"), "row": col("_metadata.row_index")}
    )
    partition_id = expr(
        f"int(cast(first_row + row AS decimal(20)) * {num_partitions} div {total_rows})"
    )
    return (
        indexed_df.join(offsets_df, "source_file")
        .repartitionById(num_partitions, partition_id)
        .select(df.columns)
    )
