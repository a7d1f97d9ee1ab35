"""Retrain on new loads, keeping every model version and promoting only those that improve."""

import logging
import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, max_by, struct

from tillworth.functions.dates import timestamp_ntz_literal
from tillworth.models.boosting import Learner, create_learners
from tillworth.models.export import export_trees
from tillworth.operators.features import build_training_table
from tillworth.operators.lines import get_max_timestamp
from tillworth.operators.splits import train_test_split
from tillworth.reporting import create_small_dataframe
from tillworth.session import map_concurrently, run_concurrently
from tillworth.settings import HORIZON_DAYS, LearningSettings
from tillworth.sources.tables import StoredTable

logger = logging.getLogger(__name__)

_LOG_SCHEMA = (
    "model_name string, version int, loaded_through timestamp_ntz, train_rows bigint, "
    "test_rows bigint, loss_name string, loss double, serving_loss double, promoted boolean, "
    "serving_version int, seed int, train_share double, path string, serving_path string"
)


class RegistryEntry(NamedTuple):
    """A model version. ``serving_loss`` is the prior serving model's loss on the same test set."""

    model_name: str
    version: int
    loaded_through: datetime
    train_rows: int
    test_rows: int
    loss_name: str
    loss: float | None
    serving_loss: float | None
    promoted: bool
    serving_version: int
    seed: int
    train_share: float
    path: str
    serving_path: str


class ModelRegistry:
    """Stores models under one folder, with a ``log`` of every version and promotion decision.

    The candidate and the serving model are evaluated on the same, latest test set. Both use the
    hash split, which never moves a household between train and test, so no test household leaks
    into any version's training data. A model is registered only once it is logged; a run that
    fails before then is redone on the next call.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.log = StoredTable(
            spark, f"{folder}/log", _LOG_SCHEMA, ["model_name", "version"]
        )

    def latest_entries(self) -> dict[str, RegistryEntry]:
        """Return the latest log entry for each model."""
        latest = (
            self.log.read().groupBy("model_name").agg(max_by(struct("*"), "version"))
        )
        return {name: RegistryEntry(*entry) for name, entry in latest.collect()}

    def serving_paths(self) -> dict[str, str]:
        """Return the paths of the serving models, keyed by model name."""
        entries = self.latest_entries()
        if not entries:
            raise LookupError(f"{self.folder} holds no models yet; retrain first")
        return {name: entry.serving_path for name, entry in sorted(entries.items())}

    def serving_trees(self) -> DataFrame:
        """Export the serving models as a ``model_trees`` table."""
        models = {
            name: PipelineModel.load(path)
            for name, path in self.serving_paths().items()
        }
        return export_trees(self.spark, models)

    def retrain(
        self,
        lines: DataFrame,
        settings: LearningSettings = LearningSettings(),
        as_of: datetime | None = None,
        horizon_days: int = HORIZON_DAYS,
    ) -> list[RegistryEntry]:
        """Train on the lines loaded at or before ``as_of``, or on all lines by default.

        Nothing is trained or registered if there is no new load or the training set is empty.
        """
        if as_of is not None:
            lines = lines.where(col("loaded_at") <= timestamp_ntz_literal(as_of))
        loaded_through = get_max_timestamp(lines, "loaded_at")
        previous = self.latest_entries()
        split_configs = {
            (cfg.seed, cfg.train_share) for cfg in (settings, *previous.values())
        }
        if len(split_configs) > 1:
            raise ValueError(
                "another split would test the serving models on their training rows"
            )
        watermark = max(
            (entry.loaded_through for entry in previous.values()), default=datetime.min
        )
        if loaded_through is None or loaded_through <= watermark:
            logger.info("no new load since the last training")
            return []
        training_df = build_training_table(lines, horizon_days)
        split_df = train_test_split(training_df, settings.train_share, settings.seed)
        if split_df.where("is_train").isEmpty():
            logger.warning(
                "no household has over %d days of history to learn from", horizon_days
            )
            return []
        entries = map_concurrently(
            self.spark,
            lambda learner: self._contest(
                learner, split_df, loaded_through, previous.get(learner.name)
            ),
            create_learners(settings),
        )
        self.log.append(
            create_small_dataframe(self.spark, entries, _LOG_SCHEMA).coalesce(1)
        )
        for entry in entries:
            logger.info("trained %s", entry)
        return entries

    def _contest(
        self,
        learner: Learner,
        split_df: DataFrame,
        loaded_through: datetime,
        previous: RegistryEntry | None,
    ) -> RegistryEntry:
        version = previous.version + 1 if previous else 1
        path = f"{self.folder}/models/{learner.name}/{version:05d}_{uuid.uuid4().hex}"

        def compute_test_loss(model: PipelineModel) -> float | None:
            predictions = learner.predict(model, split_df.where(~col("is_train")))
            return predictions.agg(avg(learner.loss())).first()[0]

        def train_candidate() -> float | None:
            model = learner.fit(split_df.where("is_train"))
            model.save(path)
            return compute_test_loss(model)

        loss, serving_loss, setup = run_concurrently(
            self.spark,
            train_candidate,
            lambda: previous
            and compute_test_loss(PipelineModel.load(previous.serving_path)),
            learner.describe(split_df).first,
        )
        promoted = previous is None or (loss is not None and loss < serving_loss)
        return RegistryEntry(
            model_name=learner.name,
            version=version,
            loaded_through=loaded_through,
            train_rows=setup.train_rows,
            test_rows=setup.test_rows,
            loss_name=learner.loss_name,
            loss=loss,
            serving_loss=serving_loss,
            promoted=promoted,
            serving_version=version if promoted else previous.serving_version,
            seed=learner.settings.seed,
            train_share=learner.settings.train_share,
            path=path,
            serving_path=path if promoted else previous.serving_path,
        )
