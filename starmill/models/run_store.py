"""Track an experiment's training runs as Parquet tables in a single directory."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starmill.models.explain import FeatureImportance, write_ranking
from starmill.models.rating_model import RatingModel
from starmill.models.registry import ModelRegistry
from starmill.operators.examples import LABEL_DEFINITION
from starmill.operators.runs import METRICS, get_latest_metrics, pivot_metrics
from starmill.schemas import RUN_METRICS
from starmill.session import run_in_parallel, create_local_df
from starmill.sources.tables import read_table

RUNS_SCHEMA = "run_id bigint, session_id bigint, model_name string, started_at timestamp, best_model boolean"
PARAMS_SCHEMA = "run_id bigint, param_name string, param_value string"


@dataclass(frozen=True)
class Run:
    """A fitted model and its evaluation results on the test set."""

    run_id: int
    model: RatingModel
    train_rows: int
    test_rows: int
    metrics: Mapping[str, float]
    ranking: Sequence[FeatureImportance]

    def logged_params(self) -> dict[str, object]:
        return {
            "model_name": self.model.name,
            **self.model.settings,
            "train_rows": self.train_rows,
            "test_rows": self.test_rows,
            "label_definition": LABEL_DEFINITION,
            "top_feature_name": self.ranking[0].feature,
        }

    def logged_metrics(self) -> dict[str, float]:
        return {**self.metrics, "top_feature_importance": self.ranking[0].importance}


class RunStore:
    """Storage for tables keyed by ``run_id``, per-run feature importance rankings, and registered models.

    - ``training_runs``: session, model name, start time, and whether the run was the session's ``best_model``
    - ``run_params``, ``run_metrics``: one row per name-value pair
    - ``confusion_matrices``: five rows per run
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.folder = base_path
        self.registry = ModelRegistry(spark, f"{base_path}/models")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}", f"the table {name}")

    def importance_folder(self, run_id: int) -> str:
        return f"{self.folder}/feature_importance/{run_id}"

    def history(self) -> DataFrame:
        """Return all runs with their latest metrics, most recent session first."""
        metrics = pivot_metrics(get_latest_metrics(self.table("run_metrics")), METRICS)
        runs = self.table("training_runs").join(metrics, "run_id", "left")
        return runs.orderBy("started_at", "run_id", ascending=[False, True])

    def record(
        self,
        session_id: int,
        started_at: datetime,
        runs: Sequence[Run],
        best_run: Run,
        confusion_matrices: DataFrame,
    ) -> None:
        """Append a training session. ``training_runs`` is written last, so every listed run has complete details."""
        spark = self.spark
        now = datetime.now(timezone.utc)
        params = [
            (run.run_id, name, str(value))
            for run in runs
            for name, value in run.logged_params().items()
        ]
        metrics = [
            (run.run_id, name, value, now)
            for run in runs
            for name, value in run.logged_metrics().items()
        ]
        detail_tables = {
            "run_params": create_local_df(spark, params, PARAMS_SCHEMA),
            "run_metrics": create_local_df(spark, metrics, RUN_METRICS),
            "confusion_matrices": confusion_matrices,
        }
        run_in_parallel(
            spark, lambda name: self._append(name, detail_tables[name]), detail_tables
        )
        run_in_parallel(
            spark,
            lambda run: write_ranking(
                spark, run.ranking, self.importance_folder(run.run_id)
            ),
            runs,
        )
        run_rows = [
            (run.run_id, session_id, run.model.name, started_at, run is best_run)
            for run in runs
        ]
        self._append("training_runs", create_local_df(spark, run_rows, RUNS_SCHEMA))

    def _append(self, name: str, df: DataFrame) -> None:
        df.coalesce(1).write.mode("append").parquet(f"{self.folder}/{name}")
