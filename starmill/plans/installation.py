"""Orchestrate the five pipeline stages over shared storage paths: publish, ingest, reports, features, train."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmill.errors import EmptyInputError, ConfigurationError
from starmill.models.run_store import RunStore
from starmill.plans.features import build_feature_table
from starmill.plans.publish import PublishResult, publish_exports
from starmill.plans.reports import write_reports
from starmill.plans.training import REGISTERED_MODEL_NAME, train_and_compare
from starmill.sources import files
from starmill.sources.topics import FolderTopic, Topic
from starmill.streaming.ingest import start_monitored_ingest
from starmill.streaming.runner import await_queries

log = logging.getLogger(__name__)

STAGES = ("publish", "ingest", "reports", "features", "train")


class ReviewPipeline:
    """Run the pipeline stages under a single root directory.

    Each dataset is stored in ``<root>/load=<n>``, and the highest number is the current load. The run store
    is kept outside the load directories, so registered models persist across datasets.

    Messages go through ``topic``, which defaults to a directory in the current load. ``reset`` cannot clear a
    caller-supplied topic, so the next dataset needs a new one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        registered_name: str = REGISTERED_MODEL_NAME,
        topic: Topic | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.registered_name = registered_name
        self.run_store = RunStore(spark, f"{self.root}/runs")
        self._topic = topic
        self._queries: list[StreamingQuery] = []
        self._own_load: files.ManagedFolder | None = None
        load_paths = files.glob_paths(spark, f"{self.root}/load=[0-9]*")
        self._number = max(
            (int(re.search(r"\d+$", path)[0]) for path in load_paths), default=0
        )
        if not load_paths:
            self.reset()

    def path(self, name: str) -> str:
        """Return a path within the current load, e.g. for ``topic``, ``reviews``, ``reports`` or ``features``."""
        return f"{self.root}/load={self._number}/{name}"

    @property
    def topic(self) -> Topic:
        return self._topic or FolderTopic(self.path("topic"))

    def publish(self, source: str) -> PublishResult:
        """Publish only the files not yet published in this load, so reruns are idempotent."""
        manifest_path = self.path("published_files")
        is_first_publish = not files.exists(self.spark, manifest_path)
        result = publish_exports(
            self.spark, source, self.topic, self.path("rejected_lines"), manifest_path
        )
        if is_first_publish and not result.sent_lines:
            raise EmptyInputError(
                f"No well-formed lines in the export files at {source}"
            )
        return result

    def start_ingest(
        self, topic: Topic | None = None, interval: str | None = None
    ) -> None:
        """Start ingesting a topic, by default the one that ``publish`` writes to."""
        messages = (topic or self.topic).stream(self.spark)
        self._queries = start_monitored_ingest(
            messages,
            self.path("reviews"),
            self.path("checkpoint"),
            self.path("rating_counts"),
            interval,
        )

    def ingest(self, topic: Topic | None = None) -> None:
        """Ingest until the review table has caught up with the topic."""
        self.start_ingest(topic)
        await_queries(*self._queries)

    def stop(self) -> None:
        while self._queries:
            self._queries.pop().stop()

    def write_reports(self) -> None:
        write_reports(self.spark, self.path("reviews"), self.path("reports"))

    def build_features(self) -> None:
        build_feature_table(self.spark, self.path("reviews"), self.path("features"))

    def train(self) -> DataFrame:
        return train_and_compare(
            self.spark, self.path("features"), self.run_store, self.registered_name
        )

    def run(self, source: str | None, stages: Sequence[str] = STAGES) -> None:
        """Run the selected stages in pipeline order, each reading its upstream stage's output."""
        if unknown := set(stages) - set(STAGES):
            raise ConfigurationError(
                f"There is no stage {', '.join(sorted(unknown))}; choose from {', '.join(STAGES)}"
            )
        if "publish" in stages and not source:
            raise ConfigurationError("The publish stage needs export files to read")
        stage_handlers = {
            "publish": lambda: self.publish(source),
            "ingest": self.ingest,
            "reports": self.write_reports,
            "features": self.build_features,
            "train": self.train,
        }
        for stage in sorted(set(stages), key=STAGES.index):
            log.info("Stage %s", stage)
            stage_handlers[stage]()

    def reset(self) -> None:
        """Stop ingestion and start an empty load with no messages, checkpoint, tables or reports.

        A load created by this instance is cleared in place. A load from an earlier run is not owned by this
        process, so it is left on disk and the load number is incremented.
        """
        self.stop()
        if self._own_load:
            self._own_load.remove()
        else:
            self._number += 1
        self._own_load = files.ManagedFolder(
            self.spark, f"{self.root}/load={self._number}"
        )
