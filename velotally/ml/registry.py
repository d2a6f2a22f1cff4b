"""Training run log and versioned model registry."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally import storage
from velotally.frames import create_small_df
from velotally.functions.times import wall_clock
from velotally.functions.values import is_present, nan_to_null
from velotally.ml.base import Regressor, load_model, save_model
from velotally.ml.metrics import Scores, evaluate
from velotally.ml.splits import Split
from velotally.operators.ordering import with_row_position
from velotally.sources.schemas import SOURCE_TABLES
from velotally.sources.tables import Tables

log = logging.getLogger(__name__)

MODEL_NAME = "daily-volume"
BEST_MODEL = "best_model"
METADATA_FILE = "model_metadata.json"

_RUNS_TABLE = "model_runs"
_METADATA_SCHEMA = """
    model_name string, params map<string, string>, cv_mae double, test_mae double,
    test_rmse double, test_r2 double, features array<string>, cutoff_date string, n_train bigint,
    n_test bigint, run_ids array<string>"""


@dataclass(frozen=True)
class Run:
    """A model fitted on a split's training set, with any available evaluation metrics."""

    family: str
    setting: Regressor
    model: Transformer
    split: Split
    test: Scores | None = None
    cv_mae: float | None = None
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def tested(
        cls,
        family: str,
        estimator: Regressor,
        model: Transformer,
        split: Split,
        **kwargs: Any,
    ) -> Run:
        """Evaluate the model on the test set and return a run with the resulting metrics."""
        test_scores = evaluate(model.transform(split.test), estimator.features.label)
        return cls(family, estimator, model, split, test_scores, **kwargs)

    @property
    def params(self) -> dict[str, str]:
        return {name: str(value) for name, value in self.setting.settings().items()}

    @property
    def scores(self) -> dict[str, float | None]:
        test_scores = {
            f"test_{name}": getattr(self.test, name, None) for name in Scores._fields
        }
        return {"cv_mae": self.cv_mae, **test_scores}


class LoadedModel(NamedTuple):
    """A model and its metadata. ``version`` and ``experiment`` are ``None`` for the fallback."""

    model: Transformer
    version: int | None
    family: str
    experiment: str | None


@dataclass(frozen=True)
class ModelStore:
    """A directory with an append-only run log, each run's model, and the best model with metadata.

    Version numbers are derived from the log, so concurrent writers are not supported.
    """

    tables: Tables

    def _path(self, name: str) -> str:
        return storage.qualify_path(self.tables.spark, f"{self.tables.folder}/{name}")

    def runs(self) -> DataFrame:
        return self.tables.read_optional(_RUNS_TABLE, SOURCE_TABLES[_RUNS_TABLE])

    def append(self, records_df: DataFrame) -> None:
        """Append records to the run log, for example from an older store."""
        records_df.write.mode("append").parquet(self.tables.path(_RUNS_TABLE))

    def register(
        self, runs: Sequence[Run], name: str = MODEL_NAME, experiment: str = MODEL_NAME
    ) -> None:
        """Save the runs' models as new versions of ``name``, then log all runs in one file.

        An interruption can leave an orphaned model, but never a log record without its model.
        """
        versions_df = self.runs().where(F.col("registered_name") == name)
        max_version = versions_df.agg(F.max("model_version")).first()[0] or 0
        records = []
        for version, run in enumerate(runs, start=max_version + 1):
            path = self._path(f"runs/{run.run_id}/model")
            run.model.save(path)
            run_info = (
                run.run_id,
                experiment,
                run.started_at,
                run.family,
                name,
                version,
                path,
            )
            params = list(run.params.items())
            records.append((*run_info, run.split.n_train, params, *run.scores.values()))
        self.append(
            create_small_df(
                self.tables.spark, records, SOURCE_TABLES[_RUNS_TABLE]
            ).coalesce(1)
        )

    def load_latest(self, name: str = MODEL_NAME) -> LoadedModel:
        """Load the latest version regardless of its metrics, falling back to the best model."""
        versions_df = self.runs().where(F.col("registered_name") == name)
        latest = latest_versions(versions_df).where(~F.col("is_fallback")).first()
        if latest is None or not storage.exists(self.tables.spark, latest.model_path):
            log.warning("There is no latest version of %s; using %s", name, BEST_MODEL)
            family = self.best_metadata().first().model_name
            return LoadedModel(self.load_best(), None, family, None)
        run = versions_df.where(F.col("run_id") == latest.run_id).first()
        model = load_model(self.tables.spark, run.model_path)
        return LoadedModel(model, run.model_version, run.model_family, run.experiment)

    def save_best(self, best_run: Run, candidate_runs: Sequence[Run] = ()) -> None:
        """Overwrite the best model and its metadata."""
        save_model(best_run.model, self._path(BEST_MODEL))
        metadata = {
            "model_name": best_run.family,
            "params": best_run.params,
            **best_run.scores,
            "features": best_run.setting.features.inputs,
            "cutoff_date": best_run.split.cutoff.isoformat(),
            "n_train": best_run.split.n_train,
            "n_test": best_run.split.n_test,
            "run_ids": [run.run_id for run in candidate_runs],
        }
        storage.write_json(self.tables.spark, self._path(METADATA_FILE), metadata)

    def load_best(self) -> Transformer:
        return load_model(self.tables.spark, self._path(BEST_MODEL))

    def best_metadata(self) -> DataFrame:
        reader = self.tables.spark.read.schema(_METADATA_SCHEMA)
        return reader.json(self._path(METADATA_FILE), multiLine=True, mode="FAILFAST")


def leaderboard(runs_df: DataFrame) -> DataFrame:
    """Rank runs by test MAE within each experiment; runs without a test MAE rank last."""
    order_by = [
        nan_to_null("test_mae").asc_nulls_last(),
        F.desc("started_at"),
        "run_id",
    ]
    output_cols = [
        "run_id",
        "model_family",
        "cv_mae",
        "test_mae",
        "test_rmse",
        "test_r2",
    ]
    ranked_df = with_row_position(
        runs_df.select("experiment", "started_at", *output_cols),
        order_by,
        ["experiment"],
    )
    return ranked_df.select(
        "experiment",
        (F.col("position") + 1).cast("int").alias("rank"),
        *output_cols,
        ((F.col("position") == 0) & is_present("test_mae")).alias("is_best"),
    )


def latest_versions(runs_df: DataFrame) -> DataFrame:
    """Return the latest version for each experiment or model name, or the fallback if none."""
    is_registered_version = (
        F.col("registered_name").eqNullSafe(F.col("model_name"))
        & F.isnotnull("model_version")
        & F.isnotnull("model_path")
    )
    # This struct sorts by version descending, start time descending, then run ID ascending.
    sort_key = F.struct(
        F.bitwise_not("model_version"),
        wall_clock("1970-01-01") - F.col("started_at"),
        "run_id",
    )
    latest = F.min_by(
        F.struct("model_version", "run_id", "model_path"),
        F.when(is_registered_version, sort_key),
    )
    names = F.array_compact(F.array_distinct(F.array("experiment", "registered_name")))
    return (
        runs_df.withColumn("model_name", F.explode(names))
        .groupBy("model_name")
        .agg(
            F.count_if(is_registered_version).alias("n_versions"),
            latest["model_version"].alias("model_version"),
            latest["run_id"].alias("run_id"),
            F.coalesce(latest["model_path"], F.lit(BEST_MODEL)).alias("model_path"),
            (F.count_if(is_registered_version) == 0).alias("is_fallback"),
        )
    )
