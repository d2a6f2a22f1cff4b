"""Online ridge regression over a stream of daily rows, without rereading earlier batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from velotally import storage
from velotally.ml.base import load_model, save_model
from velotally.ml.features import daily_model_rows
from velotally.ml.moments import Moments, compute_moments
from velotally.ml.ridge import Ridge, RidgeModel
from velotally.sources.tables import Tables
from velotally.streaming.job import StreamJob

_MODEL_DIR = "model"
_MOMENTS_FILE = "moments.json"


class OnlineRidgeJob(StreamJob):
    """Saves a model after each batch that is equivalent to a full refit on all rows seen so far.

    Each batch writes its model and cumulative moments to its own directory. The moments build on
    those of the previous batch, so a replay cannot double-count rows. The moments file is written
    last as a commit marker, so the latest directory containing one always has a usable model.
    """

    def __init__(self, tables: Tables, ridge: Ridge | None = None):
        super().__init__(tables)
        self._ridge = ridge or Ridge()

    def _path(self, batch_id: int | str, name: str) -> str:
        return f"{self.tables.folder}/batches/{batch_id}/{name}"

    def _last_batch(self, before: float = math.inf) -> int | None:
        committed_paths = storage.glob(
            self.tables.spark, self._path("*", _MOMENTS_FILE)
        )
        batch_ids = (int(path.split("/")[-2]) for path in committed_paths)
        return max(
            (batch_id for batch_id in batch_ids if batch_id < before), default=None
        )

    def _newest(self, name: str) -> str:
        if (batch_id := self._last_batch()) is None:
            raise RuntimeError("No complete rows have arrived yet")
        return self._path(batch_id, name)

    def _read_moments(self, path: str) -> Moments:
        return Moments.from_dict(storage.read_json(self.tables.spark, path))

    def moments(self) -> Moments:
        """Return the cumulative moments of all training rows."""
        return self._read_moments(self._newest(_MOMENTS_FILE))

    def model(self) -> RidgeModel:
        return load_model(self.tables.spark, self._newest(_MODEL_DIR))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        moments = compute_moments(
            daily_model_rows(batch_df), self._ridge.features, self._ridge.max_slots
        )
        if moments is None:
            return
        if (previous_batch_id := self._last_batch(before=batch_id)) is not None:
            moments = (
                self._read_moments(self._path(previous_batch_id, _MOMENTS_FILE))
                + moments
            )
        save_model(self._ridge.solve(moments), self._path(batch_id, _MODEL_DIR))
        moments_path = self._path(batch_id, _MOMENTS_FILE)
        storage.write_json_if_absent(self.tables.spark, moments_path, moments.to_dict())
