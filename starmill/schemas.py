"""Column names and table schemas."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Review fields, in export file column order.
REVIEW_FIELDS = (
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
)
REQUIRED_FIELDS = ("review_id", "product_id", "review_body", "star_rating")
INTEGER_FIELDS = ("star_rating", "helpful_votes", "total_votes")
REVIEW_COLUMNS = (*REVIEW_FIELDS, "review_length")
NUMERIC_COLUMNS = (*INTEGER_FIELDS, "review_length")

# Input columns of every rating model, in feature vector order.
FEATURES = (
    "review_word_count",
    "helpfulness_ratio",
    "headline_length",
    "is_verified",
    "is_long_review",
)
FEATURE_TABLE_COLUMNS = ("star_rating", *FEATURES)

# A label is a star rating minus one.
LABELS = (0, 1, 2, 3, 4)

# Columns that uniquely identify a message within its topic.
POSITION_COLUMNS = ("msg_partition", "msg_offset")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


REVIEWS = _build_schema(
    **dict.fromkeys(REVIEW_FIELDS, StringType())
    | dict.fromkeys(NUMERIC_COLUMNS, IntegerType())
    | {"review_date": DateType()}
)
REVIEW_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
REVIEW_MESSAGES = _build_schema(
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    msg_value=BinaryType(),
)
TRAINING_RUNS = _build_schema(
    run_id=LongType(),
    session_id=LongType(),
    model_name=StringType(),
    started_at=TimestampType(),
)
RUN_PREDICTIONS = _build_schema(
    run_id=LongType(),
    label=DoubleType(),
    prediction=DoubleType(),
    probability=ArrayType(DoubleType()),
    raw_prediction=ArrayType(DoubleType()),
)
RUN_METRICS = _build_schema(
    run_id=LongType(),
    metric_name=StringType(),
    metric_value=DoubleType(),
    logged_at=TimestampType(),
)

TABLES = {
    "reviews": REVIEWS,
    "review_lines": REVIEW_LINES,
    "review_messages": REVIEW_MESSAGES,
    "training_runs": TRAINING_RUNS,
    "run_predictions": RUN_PREDICTIONS,
    "run_metrics": RUN_METRICS,
}
