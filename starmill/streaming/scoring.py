"""Streaming feature extraction and rating prediction for reviews. Both jobs are stateless and need no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmill.models.registry import RegisteredModel
from starmill.operators.features import MEASURED_COLUMNS, flag_long_reviews, measure
from starmill.operators.messages import clean_messages
from starmill.schemas import POSITION_COLUMNS
from starmill.streaming.runner import append_to_table

ID_COLUMNS = (*POSITION_COLUMNS, "review_id")


def predict_ratings(messages: DataFrame, model: RegisteredModel) -> DataFrame:
    """Predict a rating for each complete message in a batch or streaming DataFrame."""
    return model.rate(
        clean_messages(messages, [*ID_COLUMNS, *MEASURED_COLUMNS]), ID_COLUMNS
    )


def start_feature_extraction(
    messages: DataFrame,
    mean_word_count: float,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each review's five features. ``mean_word_count`` is fixed, so features do not depend on earlier rows."""
    features_df = measure(
        clean_messages(messages, [*ID_COLUMNS, *MEASURED_COLUMNS]), ID_COLUMNS
    )
    return append_to_table(
        flag_long_reviews(features_df, mean_word_count), table, checkpoint, interval
    )


def start_scoring(
    messages: DataFrame,
    model: RegisteredModel,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each review's predicted rating."""
    return append_to_table(
        predict_ratings(messages, model), table, checkpoint, interval
    )
