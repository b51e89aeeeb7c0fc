"""Feature building: the review table to the feature table.

Two more tables lie in the feature table's folder, under names that its readers pass over: its rows with their
``review_id``, by which training draws its split, and a list of the review files that it was built from.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.operators.features import with_long_review_flag, measure
from starmill.schemas import FEATURE_TABLE_COLUMNS
from starmill.session import run_in_parallel
from starmill.sources import files
from starmill.sources.scratch import Scratch
from starmill.sources.tables import read_non_empty_table

log = logging.getLogger(__name__)

ROWS_PER_FILE = 200_000
KEYED_ROWS_PATH = "_origin/keyed_rows"
SOURCE_FILES_PATH = "_origin/source_files"


def build_feature_table(
    spark: SparkSession, table: str, target: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite ``target`` with the rating and five features of every review, without shuffling the reviews."""
    reviews = read_non_empty_table(spark, table, "the review table")
    _write_feature_table(
        measure(reviews, keep=["review_id"]),
        _source_files(reviews),
        target,
        rows_per_file,
    )


def refresh_feature_table(
    spark: SparkSession, table: str, target: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Build the same table as ``build_feature_table`` incrementally, reading review text only from new files.

    Existing word counts are reused and compared against the new mean. Falls back to a full rebuild if a source
    file was modified or deleted, or if ``target`` is missing or incomplete.
    """
    reviews = read_non_empty_table(spark, table, "the review table")
    sources = _source_files(reviews)
    manifest, existing = (
        _read_if_committed(spark, f"{target}/{name}")
        for name in (SOURCE_FILES_PATH, KEYED_ROWS_PATH)
    )
    if manifest is None or existing is None or not manifest.subtract(sources).isEmpty():
        log.warning(
            "%s was not built from the present files of %s; measuring all reviews",
            target,
            table,
        )
        features_df = measure(reviews, keep=["review_id"])
    else:
        # Filtering on literal paths lets Spark prune the other files without opening them.
        is_new = col("_metadata.file_path").isin(
            [row["file_path"] for row in sources.subtract(manifest).collect()]
        )
        features_df = existing.drop("is_long_review").unionByName(
            measure(reviews.where(is_new), keep=["review_id"])
        )
    _write_feature_table(features_df, sources, target, rows_per_file)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a feature table, with their ``review_id`` unless another program wrote the table."""
    features_df = read_non_empty_table(spark, path, "the feature table").select(
        *FEATURE_TABLE_COLUMNS
    )
    keyed_df = _read_if_committed(spark, f"{path}/{KEYED_ROWS_PATH}")
    return features_df if keyed_df is None else keyed_df


def _read_if_committed(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if files.exists(spark, f"{path}/_SUCCESS") else None


def _source_files(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).count()


def _write_feature_table(
    features_df: DataFrame, sources: DataFrame, target: str, rows_per_file: int
) -> None:
    spark = features_df.sparkSession
    with Scratch(spark) as scratch:
        keyed_df = with_long_review_flag(features_df, scratch)
        keyed_df.drop("review_id").write.option(
            "maxRecordsPerFile", rows_per_file
        ).mode("overwrite").parquet(target)
        aux_tables = {KEYED_ROWS_PATH: keyed_df, SOURCE_FILES_PATH: sources}
        run_in_parallel(
            spark,
            lambda name: aux_tables[name].write.parquet(f"{target}/{name}"),
            aux_tables,
        )
