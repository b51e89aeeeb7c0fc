"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's full output.

spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmill.llm import stages
from starmill.llm.queries import documents
from starmill.session import get_or_create_session
from starmill.sources.scratch import Scratch

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_MAX_BATCH_BYTES = 3 * 2**20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    Larger batches are allocated off-heap, where freed memory is often not returned to the OS. The setting is not
    restored because stages are evaluated lazily, when the caller writes the result.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_MAX_BATCH_BYTES)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _limit_arrow_batch_size(spark)
    return stages.filter_languages(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _limit_arrow_batch_size(spark)
    return stages.keep_one_per_group(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _limit_arrow_batch_size(spark)
    return stages.cut_repeated_passages(docs)


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _limit_arrow_batch_size(spark)
    return stages.use_surrogates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _limit_arrow_batch_size(spark)
    return stages.pack_sequences(docs)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("pii", pii),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = documents(spark, sf_dir)
    scratch = Scratch(spark)
    for _, stage in STAGES:
        # Delete each stage's input as soon as its output is written.
        with scratch:
            scratch = Scratch(spark)
            docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_or_create_session(), arguments.data).write.parquet(arguments.output)
