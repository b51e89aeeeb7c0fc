"""Save and load rating models by registered name and version."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, lit

from starmill.errors import MissingInputError
from starmill.models.rating_model import RatingModel
from starmill.operators.features import flag_long_reviews, measure
from starmill.session import create_local_df
from starmill.sources import files


@dataclass(frozen=True)
class RegisteredModel:
    """A model and its training-time mean word count, the threshold used to flag long reviews when scoring."""

    model: RatingModel
    mean_word_count: float
    run_id: int | None = None

    def rate(
        self, reviews: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Score reviews, returning ``passthrough_cols`` with the actual and predicted ratings.

        ``confidence`` is the predicted rating's probability, or null if the model does not output probabilities.
        """
        scored = self.model.predict(
            flag_long_reviews(measure(reviews, passthrough_cols), self.mean_word_count)
        )
        confidence = (
            array_max("scores")
            if self.model.gives_probabilities
            else lit(None).cast("double")
        )
        return scored.select(
            *passthrough_cols,
            "star_rating",
            lit(self.model.name).alias("model_name"),
            (col("prediction") + 1).cast("int").alias("predicted_rating"),
            confidence.alias("confidence"),
        )


class ModelRegistry:
    """A registry that stores models under ``<base_path>/<name>/version=<n>``.

    Each version holds a plain Spark ML ``pipeline``, ``cell_scores`` for tree models, and a one-line JSON ``card``.
    The model card is written last, so a partially saved version is never loaded.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.folder = base_path

    def _numbers(self, name: str, path_suffix: str = "") -> list[int]:
        paths = files.glob_paths(
            self.spark, f"{self.folder}/{name}/version=*{path_suffix}"
        )
        return sorted(
            int(re.search(rf"(\d+){path_suffix}$", path)[1]) for path in paths
        )

    def versions(self, name: str) -> list[int]:
        """List the fully saved versions, oldest first."""
        return self._numbers(name, "/card/_SUCCESS")

    def save(self, name: str, entry: RegisteredModel) -> int:
        """Save a new version and return its number. Versions start at 1."""
        version = max(self._numbers(name), default=0) + 1
        path = f"{self.folder}/{name}/version={version}"
        entry.model.pipeline.save(f"{path}/pipeline")
        if entry.model.cell_scores is not None:
            entry.model.cell_scores.write.parquet(f"{path}/cell_scores")
        model_card = {
            "model_name": entry.model.name,
            "labels": entry.model.labels,
            "settings": entry.model.settings,
            "mean_word_count": entry.mean_word_count,
            "run_id": entry.run_id,
        }
        create_local_df(
            self.spark, [[json.dumps(model_card)]], "card string"
        ).write.text(f"{path}/card")
        return version

    def load(self, name: str, version: int | None = None) -> RegisteredModel:
        """Load a model version, defaulting to the latest."""
        versions = [
            candidate
            for candidate in self.versions(name)
            if version in (None, candidate)
        ]
        if not versions:
            raise MissingInputError(
                f"Cannot find version {version or 'any'} of model {name} in {self.folder}"
            )
        path = f"{self.folder}/{name}/version={versions[-1]}"
        model_card = json.loads(self.spark.read.text(f"{path}/card").first()[0])
        has_cell_scores = files.exists(self.spark, f"{path}/cell_scores")
        model = RatingModel(
            model_card["model_name"],
            PipelineModel.load(f"{path}/pipeline"),
            tuple(model_card["labels"]),
            self.spark.read.parquet(f"{path}/cell_scores") if has_cell_scores else None,
            model_card.get("settings", {}),
        )
        return RegisteredModel(
            model, model_card["mean_word_count"], model_card["run_id"]
        )
