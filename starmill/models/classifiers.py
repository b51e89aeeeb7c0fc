"""The five star-rating classifiers, as Spark ML pipelines fitted on weighted training sets."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegressionModel,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col

from starmill.errors import ConfigurationError
from starmill.models.newton import MAX_ITERATIONS
from starmill.models.per_group import fit_overall
from starmill.models.rating_model import RatingModel, score_all_cells
from starmill.models.training_sets import BINS, TrainingSet, bin_training_set
from starmill.operators.examples import SEED
from starmill.operators.skew import repeat_rows
from starmill.session import run_in_parallel
from starmill.sources.scratch import Scratch

# The random forest bootstraps from about this many equal-weight bundles of similar examples, which caps the rows its
# trees scan. No examples are dropped; if the cap is at least the example count, they are sampled individually.
FOREST_BUNDLES = 100_000
# Default hyperparameters for each model, in comparison order.
DEFAULT_PARAMS = {
    "logistic_regression": {
        "family": "multinomial",
        "solver": "newton",
        "maxIter": MAX_ITERATIONS,
        "regParam": 0.0,
    },
    "decision_tree": {"maxDepth": 8, "seed": SEED},
    "random_forest": {
        "numTrees": 80,
        "maxDepth": 10,
        "seed": SEED,
        "bundles": FOREST_BUNDLES,
    },
    "gbt": {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "seed": SEED},
    "naive_bayes": {"modelType": "multinomial", "smoothing": 1.0},
}
MODEL_NAMES = tuple(DEFAULT_PARAMS)
TREE_MODELS = ("decision_tree", "random_forest", "gbt")

# Every task sends statistics for every tree node, so over-partitioning only adds overhead.
CELLS_PER_TASK = 25_000
BUNDLES_PER_TASK = 12_500


@contextmanager
def _cached_vectors(
    data: TrainingSet, rows: DataFrame, tasks: int
) -> Iterator[DataFrame]:
    """Cache feature vectors, partitioned and sorted by content so seeded sampling is reproducible on any cluster."""
    key_cols = ["label", *data.inputs]
    vectors = data.vectors(
        rows.repartition(tasks, *key_cols).sortWithinPartitions(*key_cols)
    ).persist()
    try:
        yield vectors
    finally:
        vectors.unpersist()


def _estimate_partitions(cells: TrainingSet) -> int:
    return math.ceil(cells.rows.count() / CELLS_PER_TASK)


def _fit_logistic_regression(points: TrainingSet, **settings) -> list[Transformer]:
    """Fit with ``fit_overall`` and wrap the result in a Spark ML model so it is saved and loaded like the others."""
    spark = points.rows.sparkSession
    with Scratch(spark) as scratch:
        coefs = np.reshape(
            fit_overall(points.rows, scratch).first()["coefficients"],
            (len(points.labels), -1),
        )
    weights = DenseMatrix(
        len(coefs), len(points.inputs), coefs[:, :-1].ravel(), isTransposed=True
    )
    # PySpark has no constructor that builds a model from existing coefficients.
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    model = JavaWrapper._new_java_obj(
        java_class,
        "newton",
        weights,
        DenseVector(coefs[:, -1].copy()),
        len(coefs),
        True,
    )
    return [LogisticRegressionModel._from_java(model.setProbabilityCol("class_scores"))]


def _fit_naive_bayes(points: TrainingSet, **settings) -> list[Transformer]:
    return [
        NaiveBayes(probabilityCol="class_scores", **settings).fit(
            points.vectors(points.rows)
        )
    ]


def _fit_decision_tree(cells: TrainingSet, **settings) -> list[Transformer]:
    with _cached_vectors(cells, cells.rows, _estimate_partitions(cells)) as vectors:
        return [
            DecisionTreeClassifier(
                probabilityCol="class_scores", maxBins=BINS, **settings
            ).fit(vectors)
        ]


def _fit_random_forest(
    cells: TrainingSet, bundles: int, **settings
) -> list[Transformer]:
    if bundles < 1:
        raise ConfigurationError("The forest needs at least one bundle to draw from")
    # Bootstrapping samples whole rows, so split each high-weight cell into smaller bundles of equal weight.
    num_splits = ceil(col("weight") / math.ceil(cells.total_weight / bundles))
    bundled = repeat_rows(
        cells.rows.withColumns(
            {"pieces": num_splits, "weight": col("weight") / num_splits}
        ),
        "pieces",
    )
    num_partitions = max(
        _estimate_partitions(cells),
        math.ceil(min(cells.total_weight, bundles) / BUNDLES_PER_TASK),
    )
    with _cached_vectors(cells, bundled, num_partitions) as vectors:
        forest = RandomForestClassifier(
            probabilityCol="class_scores", maxBins=BINS, **settings
        ).fit(vectors)
    # Copy to drop the training summary. For a binary forest it references the session, which cannot be sent to tasks.
    return [forest.copy()]


def _fit_boosted_trees(cells: TrainingSet, **settings) -> list[Transformer]:
    """Fit one binary model per label as chained pipeline stages. ``OneVsRest`` would score row by row in Python."""
    margin_cols = [f"margin_{i}" for i in range(len(cells.labels))]
    with _cached_vectors(cells, cells.rows, _estimate_partitions(cells)) as vectors:

        def fit_one_vs_rest(label_index: int) -> Transformer:
            binary_df = vectors.withColumn(
                "label", (col("label") == label_index).cast("double")
            )
            model = GBTClassifier(maxBins=BINS, **settings).fit(binary_df)
            return (
                model.setRawPredictionCol(margin_cols[label_index])
                .setProbabilityCol("")
                .setPredictionCol("")
            )

        models = run_in_parallel(
            vectors.sparkSession, fit_one_vs_rest, range(len(margin_cols))
        )
    # Each model outputs (-margin, margin), so keep every second element.
    assembler = VectorAssembler(inputCols=margin_cols, outputCol="margins")
    slicer = VectorSlicer(
        inputCol="margins",
        outputCol="class_scores",
        indices=list(range(1, 2 * len(margin_cols), 2)),
    )
    return [*models, assembler, slicer]


_FITTERS = {
    "logistic_regression": _fit_logistic_regression,
    "decision_tree": _fit_decision_tree,
    "random_forest": _fit_random_forest,
    "gbt": _fit_boosted_trees,
    "naive_bayes": _fit_naive_bayes,
}


def fit_pipeline(data: TrainingSet, name: str, **changes) -> PipelineModel:
    """Fit one model's pipeline, with ``changes`` overriding its default hyperparameters.

    Tree models expect the output of ``bin_training_set``.
    """
    stages = [
        data.assembler(),
        *_FITTERS[name](data, weightCol="weight", **DEFAULT_PARAMS[name] | changes),
    ]
    return PipelineModel(stages if data.bins is None else [data.bins, *stages])


def fit_models(
    points: TrainingSet,
    scratch: Scratch,
    names: Sequence[str] = MODEL_NAMES,
    changes: Mapping[str, dict] | None = None,
) -> list[RatingModel]:
    """Fit the named models concurrently, overlapping their many short Spark jobs to keep the cluster busy.

    ``changes`` maps model names to overrides of ``DEFAULT_PARAMS``; the logistic regression's parameters are fixed.
    Tree models store their cell scores in ``scratch``, so they must be used or saved before it is cleaned up.
    """
    spark = points.rows.sparkSession
    cells = bin_training_set(points, scratch) if set(names) & set(TREE_MODELS) else None

    def fit(name: str) -> RatingModel:
        settings = DEFAULT_PARAMS[name] | (changes or {}).get(name, {})
        pipeline = fit_pipeline(
            cells if name in TREE_MODELS else points, name, **settings
        )
        scores = (
            scratch.keep(score_all_cells(spark, pipeline, points.labels))
            if name in TREE_MODELS
            else None
        )
        return RatingModel(name, pipeline, points.labels, scores, settings)

    return run_in_parallel(spark, fit, names)


def fit_model(points: TrainingSet, scratch: Scratch, name: str) -> RatingModel:
    return fit_models(points, scratch, [name])[0]
