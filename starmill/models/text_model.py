"""Predict star ratings from review text using logistic regression on hashed headline and body tokens.

Feature hashing needs no vocabulary, so the model size is fixed regardless of the number of distinct tokens.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, array_position, col, lit

from starmill.models.training_sets import label_to_class_index, count_examples_by_label
from starmill.operators import examples
from starmill.operators.features import flag_long_reviews, measure
from starmill.operators.tallies import aggregate_weights
from starmill.schemas import LABELS

TEXT_COLUMNS = ("review_id", "review_headline", "review_body")
NUM_HASH_FEATURES = 2**16
MAX_ITERATIONS = 30
# L2 penalty relative to the summed loss, so regularization weakens as the training set grows.
PENALTY = 10.0


@dataclass(frozen=True)
class TextModel:
    """A Spark ML pipeline that maps ``review_headline`` and ``review_body`` to probabilities of the training labels."""

    pipeline: PipelineModel
    labels: tuple[int, ...]

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Add ``probability`` for all five labels and its argmax, ``prediction`` (lowest on ties). No shuffle."""
        scored = self.pipeline.transform(reviews).withColumn(
            "chances", vector_to_array("probability")
        )
        probabilities = {
            label: col("chances")[i] for i, label in enumerate(self.labels)
        }
        with_probabilities = scored.withColumn(
            "probability",
            array(*[probabilities.get(label, lit(0.0)) for label in LABELS]),
        )
        prediction = array_position("probability", array_max("probability")) - 1.0
        return with_probabilities.select(
            *reviews.columns, prediction.alias("prediction"), "probability"
        )


def split_text_examples(reviews: DataFrame) -> DataFrame:
    """Aggregate ``reviews`` into weighted examples with ``TEXT_COLUMNS``, ``label`` and ``split``."""
    # The mean word count is a placeholder: examples only need a valid long-review flag, which any value produces.
    labelled = examples.to_labelled_examples(
        flag_long_reviews(measure(reviews, keep=TEXT_COLUMNS), 0.0)
    )
    return examples.split(aggregate_weights(labelled, *TEXT_COLUMNS, "label"))


def fit_text_model(
    train_df: DataFrame, num_features: int = NUM_HASH_FEATURES
) -> TextModel:
    """Fit on weighted, labelled text, using binary term frequencies of lowercased alphanumeric tokens."""
    label_weights = count_examples_by_label(train_df)
    labels = tuple(sorted(label_weights))
    stages = [
        SQLTransformer(
            statement="SELECT *, concat_ws(' ', review_headline, review_body) AS text FROM __THIS__"
        ),
        RegexTokenizer(
            inputCol="text",
            outputCol="words",
            gaps=False,
            pattern=r"[\p{L}\p{M}\p{N}]+",
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial",
            weightCol="weight",
            maxIter=MAX_ITERATIONS,
            regParam=PENALTY / sum(label_weights.values()),
            standardization=False,
        ),
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        train_df.select(
            "review_headline", "review_body", label_to_class_index(labels), "weight"
        )
    )
    return TextModel(pipeline_model, labels)
