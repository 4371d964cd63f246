"""Fit the price model on the training frames from `price_series.build_frame_segments`.

The squared error is quadratic in the weights, so the loss and gradient over any number of frames can be
computed exactly from the Gram matrix of the frames' columns, which Spark aggregates in a single scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slabhouse.forecast.model import (
    FEATURES,
    PriceModel,
    split_inputs_and_targets,
    compute_level_and_features,
    scaled,
)
from slabhouse.operators.segments import sum_segments
from slabhouse.plans.price_series import TARGET_POINTS

# Column layout per frame: features, targets minus level, input mean minus level, and a constant 1.
_GRAM_MATRIX_SIZE = FEATURES + TARGET_POINTS + 2
_FEATURES = slice(0, FEATURES)
_TARGETS = slice(FEATURES, -2)
_INPUT_MEAN = -2
_ONE = -1


def _compute_gram_matrix(
    prices: np.ndarray, lowest: float, highest: float
) -> np.ndarray:
    inputs, targets = split_inputs_and_targets(scaled(prices, lowest, highest))
    level, features = compute_level_and_features(inputs)
    matrix = np.hstack(
        [
            features,
            targets - level,
            inputs.mean(axis=1, keepdims=True) - level,
            np.ones_like(level),
        ]
    )
    return matrix.T @ matrix


@dataclass(frozen=True, eq=False)
class _Moments:
    """Sufficient statistics for a split: a fixed-size Gram matrix summed over all of its frames."""

    sums: np.ndarray

    @classmethod
    def of(cls, segments: DataFrame, split: str) -> "_Moments":
        split_segments = segments.filter(col("split") == split)
        return cls(
            sum_segments(
                split_segments,
                ["prices", "min_price", "max_price"],
                _compute_gram_matrix,
                (_GRAM_MATRIX_SIZE, _GRAM_MATRIX_SIZE),
            )
        )

    @property
    def frames(self) -> int:
        return int(self.sums[_ONE, _ONE])

    @property
    def gram(self) -> np.ndarray:
        return self.sums[_FEATURES, _FEATURES]

    @property
    def cross(self) -> np.ndarray:
        return self.sums[_FEATURES, _TARGETS]

    def mse(
        self, weights: np.ndarray | float, columns: slice | int = _FEATURES
    ) -> float | None:
        """Return the MSE of predicting the targets as `columns` times `weights`, or None if there are no frames."""
        if not self.frames:
            return None
        error_coefficients = np.zeros((_GRAM_MATRIX_SIZE, TARGET_POINTS))
        error_coefficients[_TARGETS], error_coefficients[columns] = (
            np.eye(TARGET_POINTS),
            -weights,
        )
        sse = float((error_coefficients * (self.sums @ error_coefficients)).sum())
        return max(sse, 0.0) / (self.frames * TARGET_POINTS)


def fit(segments: DataFrame, prior_frames: float = 4000.0) -> PriceModel:
    """Fit a multi-output ridge regression for all 24 hours.

    Spark ML's regression is single-output and would need 24 scans of fully materialized frames.
    The penalty shrinks the weights towards the untrained model, a prior worth roughly `prior_frames` frames.
    """
    train = _Moments.of(segments, "train")
    prior = PriceModel.untrained()
    if not train.gram.any():
        return prior
    penalty = prior_frames * train.mse(prior.weights)
    residual = train.cross - train.gram @ prior.weights
    return PriceModel(
        prior.weights
        + np.linalg.lstsq(train.gram + penalty * np.eye(FEATURES), residual)[0]
    )


@dataclass(frozen=True)
class Epoch:
    """The model and metrics after one training epoch. An MSE is None if its split has no frames."""

    model: PriceModel
    train_frames: int
    validation_frames: int
    baseline_mse: float | None
    train_mse: float | None
    validation_mse: float | None


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return np.divide(dividend, divisor, out=np.zeros_like(dividend), where=divisor > 0)


def fit_iteratively(segments: DataFrame, passes: int = 10) -> Iterator[Epoch]:
    """Train from zero weights, yielding an `Epoch` after each full-batch conjugate gradient step.

    All epochs reuse the same Gram matrices, so the frames are read only once. The first epoch takes a half
    step in the direction of the untrained model. The baseline predicts the mean of each frame's inputs.
    """
    train, validation = (
        _Moments.of(segments, split) for split in ("train", "validation")
    )
    weights = np.zeros((FEATURES, TARGET_POINTS))
    direction = PriceModel.untrained().weights
    residual = train.cross
    prev_sq_norm = np.zeros(TARGET_POINTS)
    for step_scale in [0.5] + [1.0] * (passes - 1):
        curvature = (direction * (train.gram @ direction)).sum(axis=0)
        weights = (
            weights
            + step_scale
            * _safe_divide((direction * residual).sum(axis=0), curvature)
            * direction
        )
        residual = train.cross - train.gram @ weights
        sq_norm = (residual**2).sum(axis=0)
        direction = residual + _safe_divide(sq_norm, prev_sq_norm) * direction
        prev_sq_norm = sq_norm
        yield Epoch(
            PriceModel(weights),
            train_frames=train.frames,
            validation_frames=validation.frames,
            baseline_mse=train.mse(1.0, _INPUT_MEAN),
            train_mse=train.mse(weights),
            validation_mse=validation.mse(weights),
        )
