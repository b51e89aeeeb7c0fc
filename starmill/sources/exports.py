"""Read export files as a table of numbered lines: ``file_name``, ``line_no``, ``line_text``."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from starmill.functions.text import LINE_WHITESPACE
from starmill.operators.skew import join_lookup
from starmill.schemas import REVIEW_LINES
from starmill.sources import files
from starmill.sources.scratch import Scratch
from starmill.sources.tables import BATCH_BYTES, file_stream_reader


def read_export_lines(
    spark: SparkSession, path: str, scratch: Scratch, line_end: str | None = None
) -> DataFrame:
    """Read numbered lines from the export files at ``path`` (a file, directory or glob). Files may be compressed.

    A path ending in ``.parquet`` is read as a table of lines that are already numbered.
    ``line_end`` sets the line separator, which defaults to LF, CRLF or CR.
    """
    files.require_path(spark, path, "the export files")
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(REVIEW_LINES).parquet(path)
    text_df = spark.read.text(path, lineSep=line_end, recursiveFileLookup=True)
    return number_lines(_with_file_metadata(text_df), scratch)


def stream_export_text(
    spark: SparkSession,
    input_dir: str,
    line_end: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream files from ``input_dir``. Each micro-batch contains whole files and can be passed to ``number_lines``."""
    files.require_path(spark, input_dir, "the export folder")
    return _with_file_metadata(
        file_stream_reader(spark, batch_bytes).text(
            input_dir, lineSep=line_end, recursiveFileLookup=True
        )
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def number_lines(text_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign 1-based line numbers per file, even when a file is split into blocks read by different tasks.

    Lines get consecutive IDs within each block. A lookup table of per-block offsets then converts the IDs
    to line numbers, accounting for preceding blocks. The input is materialized once because block boundaries
    depend on the number of executors, so a second scan could produce different splits.

    The stored lines are partitioned by ``kind``, so reads of 'header' and 'odd' lines can prune the 'usual' ones.
    """
    classified_df = _classify_lines(text_df).withColumn(
        "read_id", monotonically_increasing_id()
    )
    staged_df = scratch.keep(classified_df, partition_by="kind")
    block_stats_df = staged_df.groupBy("uri", "block").agg(
        count("*").alias("lines"), F.max("read_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("uri").orderBy("block"))
    # Escape "+": it is literal in a URI, but url_decode assumes form encoding and would turn it into a space.
    file_name = url_decode(replace("uri", lit("+"), lit("%2B")))
    line_offset = last_line_no - col("last_id")
    offsets_df = block_stats_df.select(
        "uri", "block", file_name.alias("file_name"), line_offset.alias("shift")
    )
    joined_df = join_lookup(
        staged_df, offsets_df, ["uri", "block"], spread_by="read_id", scratch=scratch
    )
    return joined_df.select(
        "file_name",
        (col("read_id") + col("shift")).alias("line_no"),
        "line_text",
        "kind",
    )


def _classify_lines(text_df: DataFrame) -> DataFrame:
    """Add ``kind``: 'header' for a file's first line, 'usual' for the expected field count, and 'odd' otherwise.

    The expected count comes from the header. Tasks reading later blocks cannot see the header and use the mode.
    """

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_key, expected_tabs = None, 0
        for batch in batches:
            tab_counts = pc.count_substring(
                pc.utf8_trim(batch["line_text"], LINE_WHITESPACE), "\t"
            ).to_numpy()
            run_ends = np.union1d(
                *(pc.run_end_encode(batch[name]).run_ends for name in ("uri", "block"))
            )
            for start, end in pairwise([0, *run_ends]):
                previous_key = block_key
                block_key = (batch["uri"][start].as_py(), batch["block"][start].as_py())
                is_file_start = block_key != previous_key and block_key[1] == 0
                if block_key != previous_key:
                    expected_tabs = (
                        tab_counts[start]
                        if is_file_start
                        else pc.mode(tab_counts[start:end])[0]["mode"].as_py()
                    )
                kind_codes = (tab_counts[start:end] != expected_tabs).astype(np.int8)
                kind_codes[0] = 2 if is_file_start else kind_codes[0]
                yield batch[start:end].append_column(
                    "kind", pa.array(["usual", "odd", "header"]).take(kind_codes)
                )

    valid_utf8_df = text_df.withColumn("line_text", make_valid_utf8("line_text"))
    return valid_utf8_df.mapInArrow(
        classify_batches, "uri string, block bigint, line_text string, kind string"
    )
