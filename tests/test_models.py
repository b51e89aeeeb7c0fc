"""Test the five classifiers and per-group models using held-out accuracy and, where possible, NumPy references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, floor, least, lit, rand

from starmill.errors import EmptyInputError, MissingInputError
from starmill.models import explain, newton
from starmill.models.classifiers import MODEL_NAMES, fit_model, fit_models
from starmill.models.per_group import fit_per_group, overall_coefficients
from starmill.models.registry import RegisteredModel, ModelRegistry
from starmill.models.text_model import fit_text_model
from starmill.models.training_sets import (
    BIN_COLUMNS,
    BINS,
    bin_training_set,
    build_training_set,
)
from starmill.operators import examples
from starmill.operators.features import feature_rows
from starmill.plans.tuning import TUNED_MODEL_NAME, tune_trees
from starmill.queries import models as queries
from starmill.queries.features import train_test_split
from starmill.schemas import FEATURES
from starmill.session import create_local_df
from starmill.sources.scratch import Scratch
from starmill.sources.tables import load
from tests.comparing import assert_same_rows
from tests.samples import create_table_df, review

EXAMPLE_SCHEMA = (
    "label double, review_word_count int, helpfulness_ratio double, headline_length int, is_verified int, "
    "is_long_review int"
)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def predict_probabilities(pdf: pd.DataFrame, coefficients) -> np.ndarray:
    design_matrix = np.column_stack([pdf[list(FEATURES)], np.ones(len(pdf))])
    return softmax(design_matrix @ np.reshape(coefficients, (-1, 6)).T)


def log_loss(pdf: pd.DataFrame, coefficients) -> float:
    class_indices = np.unique(pdf["label"], return_inverse=True)[1]
    return float(
        -np.log(
            predict_probabilities(pdf, coefficients)[np.arange(len(pdf)), class_indices]
        ).mean()
    )


def newton_loss(pdf: pd.DataFrame) -> float:
    weights = np.eye(5)[pdf["label"].astype(int)]
    optimizer = newton.NewtonOptimizer(weights.sum(axis=0), len(FEATURES))
    while not optimizer.is_done:
        optimizer.advance(
            newton.compute_loss_and_derivatives(
                optimizer.trial,
                pdf[list(FEATURES)].to_numpy(float),
                weights[:, optimizer.occurs],
            )
        )
    return optimizer.loss


def max_abs_gradient(pdf: pd.DataFrame, probabilities: np.ndarray) -> float:
    """Return the max absolute mean-loss gradient for scaled features. The loss is convex, so 0 marks its minimum."""
    design_matrix = np.column_stack([pdf[list(FEATURES)], np.ones(len(pdf))])
    residuals = (
        probabilities
        - np.eye(probabilities.shape[1])[
            np.unique(pdf["label"], return_inverse=True)[1]
        ]
    )
    return float(
        np.abs(
            residuals.T @ (design_matrix / np.maximum(design_matrix.mean(axis=0), 1))
        ).max()
        / len(pdf)
    )


def macro_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    pairwise_signs = [
        np.sign(scores[labels == k, k][:, None] - scores[labels != k, k])
        for k in range(5)
    ]
    return float(np.mean([(signs.mean() + 1) / 2 for signs in pairwise_signs]))


@pytest.fixture(scope="module")
def predictions(spark, data_dir) -> dict[str, pd.DataFrame]:
    return {
        name: getattr(queries, f"{name}_predictions")(spark, data_dir).toPandas()
        for name in MODEL_NAMES
    }


@pytest.fixture(scope="module")
def two_label_models(spark):
    """Fit all five models on examples with only labels 1 and 3, separable by headline length alone."""
    rows = [
        (1.0 + 2 * (i % 2), 5 + i % 3, 0.0, 3 + 40 * (i % 2), 1, 0) for i in range(60)
    ]
    with Scratch(spark) as scratch:
        yield fit_models(
            build_training_set(create_local_df(spark, rows, EXAMPLE_SCHEMA), scratch),
            scratch,
        )


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_every_example_is_scored_consistently(spark, data_dir, predictions, name):
    pdf = predictions[name]
    assert_same_rows(
        pdf.iloc[:, :-2].values.tolist(), train_test_split(spark, data_dir).collect()
    )
    scores = np.stack(pdf.iloc[:, -1])
    assert scores.shape[1] == 5 and np.isfinite(scores).all()
    assert (pdf["prediction"] == scores.argmax(axis=1)).all()
    assert (
        pd.DataFrame(scores)
        .groupby([pdf[column] for column in FEATURES])
        .nunique()
        .max()
        .max()
        == 1
    )
    if name != "gbt":
        assert (scores >= 0).all() and np.allclose(scores.sum(axis=1), 1)


@pytest.mark.parametrize(
    "name, least_auc",
    [
        ("logistic_regression", 0.68),
        ("decision_tree", 0.77),
        ("random_forest", 0.8),
        ("gbt", 0.8),
    ],
)
def test_held_out_accuracy(predictions, name, least_auc):
    train, test = (
        predictions[name].query(f"split == '{split}'") for split in ("train", "test")
    )
    assert (test["prediction"] == test["label"]).mean() > (
        test["label"] == train["label"].mode()[0]
    ).mean()
    assert macro_auc(test["label"].to_numpy(), np.stack(test.iloc[:, -1])) > least_auc


def test_leaf_probabilities_match_training_label_distribution(predictions):
    train = predictions["decision_tree"].query("split == 'train'")
    leaves = train.groupby(train["probability"].map(tuple))["label"]
    assert 1 < leaves.ngroups <= 256
    for probabilities, labels in leaves:
        assert np.allclose(
            probabilities, np.bincount(labels.astype(int), minlength=5) / len(labels)
        )


def test_logistic_regression_minimizes_training_loss(predictions):
    train = predictions["logistic_regression"].query("split == 'train'")
    assert max_abs_gradient(train, np.stack(train["probability"])) < 1e-6


def test_logistic_regression_converges_with_vote_count_outliers(
    spark, scratch, data_dir
):
    correlated_ratio = least(
        floor(rand(1) * 5 + col("label") * 0.6) / 10 + 0.1, lit(1.0)
    )
    clean_df = examples.to_labelled_examples(
        feature_rows(load(spark, data_dir, "reviews"), scratch)
    ).select("label", *FEATURES)
    clean_df = scratch.keep(clean_df.withColumn("helpfulness_ratio", correlated_ratio))
    df = clean_df.union(
        create_local_df(spark, [(4.0, 5, 2e9, 5, 1, 0)] * 3, EXAMPLE_SCHEMA)
    )
    coefficients = np.column_stack(
        fit_model(
            build_training_set(df, scratch), scratch, "logistic_regression"
        ).linear_terms()
    )

    # Use Spark ML as the reference: its solver is reliable without the outliers, and they add no loss to its model.
    clean_set = build_training_set(clean_df, scratch)
    reference = LogisticRegression(
        family="multinomial", weightCol="weight", tol=1e-9
    ).fit(clean_set.vectors(clean_set.rows))
    min_loss = log_loss(
        df.toPandas(),
        np.column_stack(
            [reference.coefficientMatrix.toArray(), reference.interceptVector]
        ),
    )
    assert log_loss(df.toPandas(), coefficients) == pytest.approx(min_loss, abs=1e-6)
    reported_coefficients = [
        row.coefficient for row in overall_coefficients(df, scratch).collect()
    ]
    assert reported_coefficients == pytest.approx(coefficients.ravel(), abs=1e-6)


def test_naive_bayes_matches_formula_with_missing_class(spark, awkward_dir):
    pdf = queries.naive_bayes_predictions(spark, awkward_dir).toPandas()
    train_by_label = pdf.query("split == 'train'").groupby("label")
    smoothed_sums = train_by_label[list(FEATURES)].sum() + 1
    log_weights = np.log(
        smoothed_sums.div(smoothed_sums.sum(axis=1), axis=0)
    ).to_numpy()
    expected = np.zeros((len(pdf), 5))
    logits = pdf[list(FEATURES)].to_numpy() @ log_weights.T + np.log(
        train_by_label.size().to_numpy() + 1
    )
    expected[:, smoothed_sums.index.astype(int)] = softmax(logits)
    assert len(smoothed_sums) == 4
    assert np.allclose(np.stack(pdf["probability"]), expected, atol=1e-6)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_coefficients_are_optimal_and_match_reported_loss(
    spark, scratch, request, folder
):
    data_dir = request.getfixturevalue(folder)
    pdf = examples.to_labelled_examples(
        feature_rows(load(spark, data_dir, "reviews"), scratch)
    ).toPandas()
    fitted = queries.logistic_regression_coefficients(spark, data_dir).toPandas()
    coefficients = fitted.pivot(index="label", columns="term", values="coefficient")[
        [*FEATURES, "intercept"]
    ]
    assert np.allclose(coefficients.sum(), 0, atol=1e-9)
    assert fitted["log_loss"].unique() == pytest.approx(
        [log_loss(pdf, coefficients.to_numpy())], abs=1e-9
    )
    assert (
        max_abs_gradient(pdf, predict_probabilities(pdf, coefficients.to_numpy()))
        < 1e-6
    )
    classifier = fit_model(
        build_training_set(spark.createDataFrame(pdf), scratch),
        scratch,
        "logistic_regression",
    )
    assert explain.get_feature_importances(classifier) == pytest.approx(
        coefficients.abs().mean()[:5].tolist(), abs=1e-7
    )


def test_unseen_labels_are_never_predicted(spark, two_label_models):
    rows = [
        (0.0, 6, 0.0, 3, 1, 0),
        (0.0, 6, 0.0, 43, 1, 0),
        (0.0, 90_000, 7.0, 0, 0, 1),
        (0.0, 6, -0.5, 3, 1, 0),
    ]
    for model in two_label_models:
        short, long, extreme, negative = model.predict(
            create_local_df(spark, rows, EXAMPLE_SCHEMA)
        ).collect()
        assert (short.prediction, long.prediction) == (1.0, 3.0), model.name
        assert extreme.prediction in (1.0, 3.0) and np.isfinite(extreme.scores).all()
        assert negative[2:3] + negative[-2:] == (-0.5, None, None)


def test_scores_match_spark_ml_pipeline(spark, scratch, tiny_dir):
    df = examples.to_labelled_examples(
        feature_rows(load(spark, tiny_dir, "reviews"), scratch)
    ).select("label", *FEATURES)
    unseen_df = create_local_df(
        spark, [(0.0, 0, 0.0, 0, 0, 1), (0.0, 90_000, 2e9, 500, 7, 0)], EXAMPLE_SCHEMA
    )
    for model in fit_models(build_training_set(df, scratch), scratch):
        scored = model.pipeline.transform(
            model.predict(df.union(unseen_df)).drop("prediction")
        ).collect()
        assert len(scored) == df.count() + 2
        assert np.allclose(
            [row.scores for row in scored],
            [row.class_scores.toArray() for row in scored],
            0,
            1e-9,
        )


def test_predictive_feature_has_highest_importance(two_label_models):
    for model in two_label_models:
        features, importances, normalized, ranks = zip(*explain.rank_features(model))
        assert ranks == (1, 2, 3, 4, 5) and sum(normalized) == pytest.approx(
            1, abs=1e-5
        )
        assert (
            list(importances) == sorted(importances, reverse=True)
            and importances[-1] >= 0
        )
        if model.name != "naive_bayes":
            assert features[0] == "headline_length", model.name
        if model.name == "decision_tree":
            assert features[1:] == tuple(
                name for name in FEATURES if name != "headline_length"
            )


def test_linear_importances_are_per_feature_not_per_label(spark, tiny_dir):
    ranked = (
        queries.model_feature_importance(spark, tiny_dir)
        .toPandas()
        .set_index(["model_name", "feature"])
    )
    terms = (
        queries.logistic_regression_coefficients(spark, tiny_dir)
        .toPandas()
        .groupby("term")["coefficient"]
    )
    weights = (
        queries.naive_bayes_parameters(spark, tiny_dir)
        .toPandas()
        .groupby("feature")["log_weight"]
    )
    assert len(ranked) == 25
    for name in FEATURES:
        importance = ranked["importance"][:, name]
        assert importance["logistic_regression"] == pytest.approx(
            terms.get_group(name).abs().mean(), abs=1e-6
        )
        assert importance["naive_bayes"] == pytest.approx(
            np.ptp(weights.get_group(name)), abs=1e-6
        )


def test_all_models_handle_single_example(spark, scratch):
    df = create_local_df(spark, [(2.0, 0, 0.0, 0, 0, 0)], EXAMPLE_SCHEMA)
    for model in fit_models(build_training_set(df, scratch), scratch):
        scored = model.predict(df).first()
        assert scored.prediction == 2.0 and np.isfinite(scored.scores).all(), model.name
        assert [row[1:3] for row in explain.rank_features(model)] == [(0.0, 0.0)] * 5


def test_empty_training_set_raises_error(spark, scratch):
    with pytest.raises(EmptyInputError):
        build_training_set(create_local_df(spark, [], EXAMPLE_SCHEMA), scratch)


def test_binning_limits_bin_count_and_preserves_total_weight(spark, scratch):
    df = spark.range(50_000).selectExpr(
        "double(id % 5)",
        "int(id)",
        "if(id % 3 = 0, id / 7d, 0d)",
        "int(id % 997)",
        "int(id % 2)",
        "0",
    )
    histogram = bin_training_set(
        build_training_set(df.toDF("label", *FEATURES), scratch), scratch
    ).rows.toPandas()
    assert histogram["weight"].sum() == 50_000
    bins_used = histogram[list(BIN_COLUMNS)].nunique()
    assert bins_used[:3].between(30, BINS).all() and bins_used[3:].tolist() == [2, 1]


def test_random_forest_preserves_class_proportions_with_large_weights(spark, scratch):
    df = create_local_df(
        spark, [(0.0, 1, 0.0, 1, 0, 0), (4.0, 1, 0.0, 1, 0, 0)], EXAMPLE_SCHEMA
    )
    weighted_df = df.withColumn("weight", (col("label") + 1).cast("bigint") * 10**11)
    forest = fit_model(
        build_training_set(weighted_df, scratch), scratch, "random_forest"
    )
    assert forest.predict(df).first().scores == pytest.approx(
        [1 / 6, 0, 0, 0, 5 / 6], abs=0.002
    )


def test_binary_random_forest_works_after_session_uses_observation(spark, scratch):
    df = create_local_df(
        spark, [(0.0, 1, 0.0, 1, 0, 0), (4.0, 9, 0.0, 1, 0, 0)] * 20, EXAMPLE_SCHEMA
    )
    df.observe(Observation(), count("*")).collect()
    forest = fit_model(build_training_set(df, scratch), scratch, "random_forest")
    assert all(row.prediction == row.label for row in forest.predict(df).collect())


def test_registry_round_trip_preserves_predictions(spark, tmp_path, two_label_models):
    registry = ModelRegistry(spark, str(tmp_path))
    reviews = create_table_df(
        spark,
        "reviews",
        [review(review_headline="x" * length) for length in (1, 20, 60)],
    )
    for version, model in enumerate(two_label_models, 1):
        entry = RegisteredModel(model, 1.5, run_id=2**61 + version)
        assert registry.save("ratings", entry) == version
        loaded = registry.load("ratings")
        assert (loaded.mean_word_count, loaded.run_id) == (1.5, entry.run_id)
        assert_same_rows(
            loaded.rate(reviews, ()).collect(),
            entry.rate(reviews, ()).collect(),
            ordered=True,
        )
    assert registry.load("ratings", 1).model.name == MODEL_NAMES[0]


def test_registry_skips_partially_saved_version(spark, tmp_path, two_label_models):
    registry = ModelRegistry(spark, str(tmp_path))
    (tmp_path / "ratings" / "version=1" / "pipeline").mkdir(parents=True)
    with pytest.raises(MissingInputError):
        registry.load("ratings")
    assert registry.save("ratings", RegisteredModel(two_label_models[0], 1.0)) == 2
    assert registry.versions("ratings") == [2]


def test_loss_derivatives_match_finite_differences():
    rng = np.random.default_rng(1)
    coefficients = rng.normal(size=(3, 3))
    features = rng.normal(size=(20, 2))
    weights = rng.random((20, 3))
    analytic = newton.compute_loss_and_derivatives(coefficients, features, weights)
    for i, delta in enumerate(np.eye(9).reshape(9, 3, 3) * 1e-6):
        forward, backward = (
            newton.compute_loss_and_derivatives(
                coefficients + sign * delta, features, weights
            )
            for sign in (1, -1)
        )
        numerical = (forward - backward) / 2e-6
        assert numerical[0] == pytest.approx(analytic[1 + i], abs=1e-5)
        assert numerical[1:10] == pytest.approx(
            analytic[10:].reshape(9, 9)[i], abs=1e-5
        )


@pytest.mark.parametrize("outlier", [1.0, 1e5, 2.0**31])
def test_loss_is_near_zero_on_linearly_separable_data(outlier):
    rng = np.random.default_rng(2)
    for num_rows in [6, 12, 25, 60] * 10:
        features = rng.integers(0, [80, 3, 60, 2, 2], size=(num_rows, 5)).astype(float)
        true_coefficients = rng.normal(size=(5, 5)) / (features.std(axis=0) + 1)
        feature_means = features.mean(axis=0)
        features[:2, 1] = outlier
        labels = ((features - feature_means) @ true_coefficients.T).argmax(axis=1)
        assert (
            newton_loss(pd.DataFrame(features, columns=FEATURES).assign(label=labels))
            < 1e-4
        )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_single_task_and_distributed_group_fits_match(spark, scratch, request, folder):
    reviews = load(spark, request.getfixturevalue(folder), "reviews")
    labelled_df = examples.to_labelled_examples(
        feature_rows(reviews, scratch, keep=["product_category"])
    )
    groups = dict(
        list(labelled_df.toPandas().fillna("<null>").groupby("product_category"))
    )
    for points_per_task in (10**6, 30):
        models = (
            fit_per_group(labelled_df, "product_category", scratch, points_per_task)
            .fillna("<null>")
            .collect()
        )
        assert sorted(model.product_category for model in models) == sorted(groups)
        for model in models:
            group_pdf = groups[model.product_category]
            class_priors = group_pdf["label"].value_counts(normalize=True)
            assert model.example_rows == len(group_pdf)
            assert model.baseline_log_loss == pytest.approx(
                -(class_priors * np.log(class_priors)).sum()
            )
            assert model.log_loss == pytest.approx(
                log_loss(group_pdf, model.coefficients), abs=1e-6
            )
            assert model.log_loss == pytest.approx(newton_loss(group_pdf), abs=1e-4)
            assert (
                max_abs_gradient(
                    group_pdf, predict_probabilities(group_pdf, model.coefficients)
                )
                < 1e-5
            )


def test_separable_and_single_label_groups(spark, scratch):
    rows = [("apart", float(i // 2), i * 10, 0.0, 5, 1, 0) for i in range(10)] + [
        (None, 3.0, 1, 0.0, 5, 1, 0)
    ] * 2
    labelled_df = create_local_df(spark, rows, f"kind string, {EXAMPLE_SCHEMA}")
    single_label, separable = (
        fit_per_group(labelled_df, "kind", scratch).orderBy("kind").collect()
    )
    assert single_label == (None, 2, 0.0, 0.0, [0.0] * 6, [3])
    assert separable.log_loss < 1e-6 and np.isfinite(separable.coefficients).all()


def test_random_forest_bundles_setting_is_recorded_and_applied(spark, scratch):
    df = create_local_df(
        spark, [(0.0, 1, 0.0, 1, 0, 0), (4.0, 1, 0.0, 1, 0, 0)] * 500, EXAMPLE_SCHEMA
    )
    weight_stddevs = {}
    for num_bundles in (4, 1000):
        overrides = {"random_forest": {"bundles": num_bundles}}
        (forest,) = fit_models(
            build_training_set(df, scratch), scratch, ["random_forest"], overrides
        )
        assert forest.settings["bundles"] == num_bundles
        trees = forest.pipeline.stages[-1].trees
        weight_stddevs[num_bundles] = np.std(
            [tree.predictRaw(Vectors.dense([0] * 5)).toArray().sum() for tree in trees]
        )
    assert weight_stddevs[4] > 5 * weight_stddevs[1000]


def test_comparison_metrics_match_model_predictions(spark, data_dir, predictions):
    comparison_df = queries.train_and_compare_models(spark, data_dir)
    assert [dtype for _, dtype in comparison_df.dtypes] == [
        "string",
        *["bigint"] * 3,
        *["double"] * 5,
        "string",
        "double",
        "boolean",
    ]
    rows = comparison_df.collect()
    assert (
        tuple(row.model_name for row in rows) == MODEL_NAMES
        and sum(row.best_model for row in rows) == 1
    )
    for row in rows:
        test = predictions[row.model_name].query("split == 'test'")
        assert (row.example_rows, row.test_rows) == (
            len(predictions[row.model_name]),
            len(test),
        )
        assert row.accuracy == pytest.approx(
            (test["prediction"] == test["label"]).mean()
        )
        assert row.auc_roc == pytest.approx(
            macro_auc(test["label"].to_numpy(), np.stack(test.iloc[:, -1]))
        )


def test_category_model_loss_does_not_exceed_baseline(spark, tiny_dir):
    models_df = queries.category_rating_models(spark, tiny_dir)
    assert models_df.dtypes == [
        ("product_category", "string"),
        ("example_rows", "bigint"),
        ("baseline_log_loss", "double"),
        ("log_loss", "double"),
        ("coefficients", "array<double>"),
    ]
    rows = models_df.collect()
    assert (
        sum(row.example_rows for row in rows)
        == train_test_split(spark, tiny_dir).count()
    )
    assert all(row.log_loss <= row.baseline_log_loss + 1e-12 for row in rows)


def test_text_model_predicts_held_out_ratings(spark, data_dir):
    pdf = queries.predict_rating_from_text(spark, data_dir).toPandas()
    expected = train_test_split(spark, data_dir).select("review_id", "label").collect()
    assert_same_rows(pdf[["review_id", "label"]].values.tolist(), expected)
    test = pdf.query("split == 'test'")
    assert len(test) == pytest.approx(0.2 * len(pdf), rel=0.1)
    assert (test["prediction"] == test["label"]).mean() > 0.8
    assert macro_auc(test["label"].to_numpy(), np.stack(test["probability"])) > 0.95


@pytest.mark.parametrize("labels", [(1.0, 3.0), (2.0, 2.0)])
def test_text_model_ignores_case_and_handles_unseen_words(spark, labels):
    schema = "review_headline string, review_body string, label double, weight bigint"
    model = fit_text_model(
        create_local_df(
            spark,
            [("Bad", "", labels[0], 40), (None, "so good", labels[1], 60)],
            schema,
        )
    )
    rows = [
        (None, "bad"),
        ("BAD", ""),
        ("", "Good, so good!"),
        (None, ""),
        (None, "unheard of"),
    ]
    scored = model.predict(
        create_local_df(spark, rows, "review_headline string, review_body string")
    ).collect()
    assert (
        scored[0][2:] == scored[1][2:]
        and (scored[0].prediction, scored[2].prediction) == labels
    )
    assert all(
        sum(row.probability) == pytest.approx(1) and row.probability[0] == 0
        for row in scored
    )


def test_tuning_selects_best_depth_and_registers_model(spark, tmp_path):
    rows = [(1 + 2 * (i % 3), i % 3 * 10, 0.0, 5, 1, 0) for i in range(900)] + [
        (None, 1, 0.0, 5, 1, 0)
    ]
    registry = ModelRegistry(spark, str(tmp_path))
    features_df = create_local_df(
        spark, rows, EXAMPLE_SCHEMA.replace("label double", "star_rating int")
    )
    trials = tune_trees(features_df, registry, depths=(0, 2)).collect()
    assert len(trials) == 12 and all(
        (row.example_rows, sum(row.confusion)) == (900, 300) for row in trials
    )
    assert [row[:3] for row in trials if row.best] == [
        ("decision_tree", 2, fold) for fold in (1, 2, 3)
    ]
    assert all(
        row.confusion[::12] == [100] * 3 and row.f1_score == 1
        for row in trials
        if row.best
    )
    assert trials[0].mean_f1_score == pytest.approx(1 / 6)
    assert registry.load(TUNED_MODEL_NAME).model.settings["maxDepth"] == 2
