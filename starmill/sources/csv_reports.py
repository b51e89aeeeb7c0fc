"""Read and write CSV reports with lossless round-tripping."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.session import create_local_df
from starmill.sources import files

log = logging.getLogger(__name__)

# RFC 4180 quoting, no trimming: ' Y ' and 'Y' are different keys. Null is an empty field; an empty string is "".
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(report_df: DataFrame, report_dir: str) -> None:
    """Overwrite ``report_dir`` with one CSV file with a header. Writes in a single task, so keep results small."""
    report_df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(report_dir)


def read_report(
    spark: SparkSession, report_dir: str, schema: StructType | str
) -> DataFrame:
    """Read all CSV files in ``report_dir``. If there are none, log a warning and return an empty DataFrame."""
    paths = files.glob_paths(spark, f"{report_dir}/*.csv")
    if not paths:
        log.warning("No data in %s: the report has not been written", report_dir)
        return create_local_df(spark, [], schema)
    # Override nullValue: with the default (an empty string), Spark would also read "" as null.
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex)
        .csv(paths)
    )
