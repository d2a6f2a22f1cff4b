"""NumPy reference implementations, written for clarity, used to validate the Spark models."""

from __future__ import annotations

import numpy as np
import pandas as pd

from velotally.ml.features import DAILY_FEATURES

NUMERIC = list(DAILY_FEATURES.numeric)
FLAGS = list(DAILY_FEATURES.flags)


def sort_by_time(df: pd.DataFrame) -> pd.DataFrame:
    sorted_df = df.assign(text=df["site_id"].astype(str)).sort_values(
        ["obs_date", "text"]
    )
    return sorted_df.drop(columns="text").reset_index(drop=True)


def encode(df: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    stddevs = train[NUMERIC].std(ddof=0)
    scaled = (df[NUMERIC] - train[NUMERIC].mean()) / stddevs.where(stddevs > 1e-9, 1)
    one_hot = {
        f"{name}={value}": df[name] == value
        for name in DAILY_FEATURES.categorical
        for value in sorted(set(train[name]))
    }
    return pd.concat([scaled, pd.DataFrame(one_hot), df[FLAGS]], axis=1).astype(float)


class Ridge:
    """Ridge regression solved as least squares, augmented with one row per penalised weight."""

    def __init__(self, train: pd.DataFrame, alpha: float = 1.0):
        self.train = train
        design = encode(train, train).assign(intercept=1.0)
        penalty = np.sqrt(alpha) * np.eye(design.shape[1])[:-1]
        targets = np.r_[train["volume"], np.zeros(len(penalty))]
        solution = np.linalg.lstsq(np.vstack([design, penalty]), targets)[0]
        self.weights = pd.Series(solution, design.columns)

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return (
            encode(df, self.train).assign(intercept=1.0).to_numpy()
            @ self.weights.to_numpy()
        )


def scores(actual, predicted) -> tuple[float, float, float]:
    """Return MAE, RMSE and R squared."""
    errors = np.asarray(actual) - predicted
    mse = np.mean(errors**2)
    return np.mean(np.abs(errors)), np.sqrt(mse), 1 - mse / np.var(actual)


def predict_tree(features, targets, depth: int, min_leaf_rows: int) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return each row's prediction.

    Rows with a NaN target are predicted but not used for fitting. Ties go to the first split.
    """
    is_labelled = ~np.isnan(targets)

    def squared_error(mask: np.ndarray) -> float:
        labels = targets[mask & is_labelled]
        return np.var(labels) * len(labels) if len(labels) >= min_leaf_rows else np.inf

    fitted = np.full(len(targets), targets[is_labelled].mean())
    if depth:
        splits = [
            col <= value for col in features.T for value in np.unique(col[is_labelled])
        ]
        left = min(splits, key=lambda mask: squared_error(mask) + squared_error(~mask))
        if squared_error(left) + squared_error(~left) < np.inf:
            for mask in (left, ~left):
                fitted[mask] = predict_tree(
                    features[mask], targets[mask], depth - 1, min_leaf_rows
                )
    return fitted


def staged_boosting_predictions(features, targets, params) -> list[np.ndarray]:
    """Return predictions after 0, 1, 2, ... rounds, calling ``predict_tree`` once per round."""
    stages = [np.full(len(targets), np.nanmean(targets))]
    for _ in range(params.n_rounds):
        step = predict_tree(
            features, targets - stages[-1], params.max_depth, params.min_leaf_rows
        )
        stages.append(stages[-1] + params.learning_rate * step)
    return stages
