"""Queries that fit rating models on the stored ``reviews``, explain them and apply them."""

from pyspark.sql import DataFrame, SparkSession

from starmill.models import explain
from starmill.models.classifiers import fit_model, fit_models
from starmill.models.per_group import fit_per_group, overall_coefficients
from starmill.models.registry import RegisteredModel, ModelRegistry
from starmill.models.run_store import RunStore
from starmill.models.text_model import fit_text_model, split_text_examples
from starmill.models.training_sets import TrainingSet, build_training_set
from starmill.operators import examples
from starmill.operators.features import (
    feature_rows,
    mean_word_count,
    aggregate_feature_weights,
)
from starmill.operators.skew import repeat_rows
from starmill.plans.features import build_feature_table
from starmill.plans.training import REGISTERED_MODEL_NAME, train_and_compare
from starmill.plans.tuning import tune_trees
from starmill.queries.shared_sql import EXAMPLES, MESSAGE_REVIEWS, with_features
from starmill.schemas import FEATURES
from starmill.session import run_in_parallel, create_local_df
from starmill.sources.scratch import Scratch
from starmill.sources.tables import load, load_stream, table_path
from starmill.streaming.runner import await_queries
from starmill.streaming.scoring import ID_COLUMNS, predict_ratings, start_scoring

_FEATURES = ", ".join(FEATURES)


def _predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Fit the named model on the train split, then score both the train and test splits."""
    scratch = Scratch(spark)
    split_df = examples.split_reviews(load(spark, data_dir, "reviews"), scratch)
    model = fit_model(
        build_training_set(examples.select_split(split_df, "train"), scratch),
        scratch,
        name,
    )
    scored_df = model.predict(repeat_rows(split_df, "weight"))
    return scored_df.withColumnRenamed(
        "scores", "probability" if model.gives_probabilities else "raw_prediction"
    )


def _load_full_training_set(
    spark: SparkSession, data_dir: str, scratch: Scratch
) -> TrainingSet:
    weighted_df = aggregate_feature_weights(load(spark, data_dir, "reviews"), scratch)
    return build_training_set(examples.to_labelled_examples(weighted_df), scratch)


def logistic_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multinomial logistic regression on the train split and score all examples."""
    return _predictions(spark, data_dir, "logistic_regression")


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree of depth 8 on the train split and score all examples."""
    return _predictions(spark, data_dir, "decision_tree")


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest of 80 trees on the train split and score all examples."""
    return _predictions(spark, data_dir, "random_forest")


def gbt_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one-vs-rest gradient-boosted trees on the train split and score all examples."""
    return _predictions(spark, data_dir, "gbt")


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes on the train split and score all examples."""
    return _predictions(spark, data_dir, "naive_bayes")


def predict_rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a text classifier on the train split only and score all examples."""
    split_df = Scratch(spark).keep(
        split_text_examples(load(spark, data_dir, "reviews"))
    )
    return fit_text_model(examples.select_split(split_df, "train")).predict(
        repeat_rows(split_df, "weight")
    )


def tune_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune trees and forests over three depths with three-fold cross-validation, then refit and save the best."""
    registry = ModelRegistry(spark, Scratch(spark).path("models"))
    with Scratch(spark) as scratch:
        return tune_trees(
            feature_rows(load(spark, data_dir, "reviews"), scratch, keep=["review_id"]),
            registry,
        )


def logistic_regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and loss of a logistic regression fitted on all examples."""
    with Scratch(spark) as scratch:
        weighted_df = aggregate_feature_weights(
            load(spark, data_dir, "reviews"), scratch
        )
        return overall_coefficients(examples.to_labelled_examples(weighted_df), scratch)


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priors and feature weights of a naive Bayes model fitted on all examples."""
    with Scratch(spark) as scratch:
        training_set = _load_full_training_set(spark, data_dir, scratch)
        return explain.get_naive_bayes_parameters(
            fit_model(training_set, scratch, "naive_bayes"), training_set
        )


NAIVE_BAYES_PARAMETERS_SQL = f"""
    SELECT label::INT AS label, feature, example_rows,
           ln((example_rows + 1) / (sum(example_rows + 1) OVER (PARTITION BY feature))) AS log_prior,
           ln((total + 1) / (sum(total + 1) OVER (PARTITION BY label))) AS log_weight
    FROM (SELECT label, feature, count(*) AS example_rows, sum(amount) AS total
          FROM (UNPIVOT (SELECT label, {_FEATURES} FROM {EXAMPLES}) ON {_FEATURES} INTO NAME feature VALUE amount)
          GROUP BY ALL)"""


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all five models on all examples, write their feature importance rankings as CSV and return them."""
    with Scratch(spark) as scratch:
        models = fit_models(_load_full_training_set(spark, data_dir, scratch), scratch)
        rankings = {model.name: explain.rank_features(model) for model in models}
    reports = Scratch(spark)
    run_in_parallel(
        spark,
        lambda name: explain.write_ranking(spark, rankings[name], reports.path(name)),
        rankings,
    )
    rows = [(name, *row) for name, ranking in rankings.items() for row in ranking]
    return create_local_df(
        spark, rows, f"model_name string, {explain.IMPORTANCE_SCHEMA}"
    )


def category_rating_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate logistic regression rating model for each product category."""
    scratch = Scratch(spark)
    weighted_df = aggregate_feature_weights(
        load(spark, data_dir, "reviews"), scratch, keep=["product_category"]
    )
    return fit_per_group(
        examples.to_labelled_examples(weighted_df), "product_category", scratch
    ).drop("labels")


def _train(spark: SparkSession, data_dir: str) -> tuple[RunStore, DataFrame]:
    store = RunStore(spark, Scratch(spark).path("runs"))
    with Scratch(spark) as scratch:
        build_feature_table(
            spark, table_path(data_dir, "reviews"), scratch.path("features")
        )
        return store, train_and_compare(spark, scratch.path("features"), store)


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, train and record all five models and register the best; one row per model."""
    return _train(spark, data_dir)[1]


def score_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, register and reload the best model, then predict the rating of every review on the topic."""
    model = _train(spark, data_dir)[0].registry.load(REGISTERED_MODEL_NAME)
    return predict_ratings(load(spark, data_dir, "review_messages"), model).drop(
        "confidence"
    )


def stream_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the review stream with a saved naive Bayes model, returning predicted ratings and their probabilities."""
    scratch = Scratch(spark)
    weighted_df = aggregate_feature_weights(load(spark, data_dir, "reviews"), scratch)
    model = fit_model(
        build_training_set(examples.to_labelled_examples(weighted_df), scratch),
        scratch,
        "naive_bayes",
    )
    registry = ModelRegistry(spark, scratch.path("models"))
    registry.save(model.name, RegisteredModel(model, mean_word_count(weighted_df)))

    output_path = scratch.path("ratings")
    stream_df = load_stream(spark, data_dir, "review_messages")
    await_queries(
        start_scoring(
            stream_df,
            registry.load(model.name),
            output_path,
            scratch.path("checkpoint"),
        )
    )
    return spark.read.parquet(output_path).select(
        *ID_COLUMNS, "predicted_rating", "confidence"
    )


NAIVE_BAYES_RATINGS_SQL = f"""
    WITH scores AS (
        SELECT msg_partition, msg_offset, review_id, label, min(amount) >= 0 AS is_valid,
               any_value(log_prior) + sum(log_weight * amount) AS score
        FROM (UNPIVOT (SELECT msg_partition, msg_offset, review_id, {_FEATURES}
                       FROM {with_features(MESSAGE_REVIEWS, judged_against="reviews")})
              ON {_FEATURES} INTO NAME feature VALUE amount)
        JOIN ({NAIVE_BAYES_PARAMETERS_SQL}) USING (feature)
        GROUP BY msg_partition, msg_offset, review_id, label)
    SELECT msg_partition, msg_offset, review_id,
           CASE WHEN is_valid THEN min(label) FILTER (score = best) + 1 END AS predicted_rating,
           CASE WHEN is_valid THEN 1 / sum(exp(score - best)) END AS confidence
    FROM (SELECT *, max(score) OVER (PARTITION BY msg_partition, msg_offset) AS best FROM scores)
    GROUP BY msg_partition, msg_offset, review_id, is_valid"""
