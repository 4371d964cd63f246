"""A linear model, shared by all markets, that predicts the next 24 scaled prices from the previous 336.

Each input is decomposed into a value clipped to the typical range for its hour of day in that window, and an
outlier residual. The two are weighted separately, so daily peaks are preserved, a single spike doesn't distort
two weeks of forecasts, and the model can still learn that the previous day's residuals tend to persist.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from slabhouse.plans.price_series import FRAME_POINTS, INPUT_POINTS, TARGET_POINTS

_INPUT_DAYS = INPUT_POINTS // TARGET_POINTS
# Lags whose residuals are used as features: one week and one day before the forecast day.
_LAG_DAYS = [-7, -1]
FEATURES = INPUT_POINTS + len(_LAG_DAYS) * TARGET_POINTS

# Prices are clipped at this multiple of the 90th percentile absolute deviation from the hourly medians.
_OUTLIER_THRESHOLD = 2.5
_P90_INDEX = INPUT_POINTS * 9 // 10


def scaled(prices: np.ndarray, min_price: float, max_price: float) -> np.ndarray:
    """Min-max scale prices to [0, 1] using their market's range. A constant series maps to 0."""
    return (prices - min_price) / ((max_price - min_price) or 1.0)


def split_inputs_and_targets(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inputs and targets of each frame (sliding window) in a segment as zero-copy views, one per row."""
    frames = sliding_window_view(segment, FRAME_POINTS)
    return frames[:, :INPUT_POINTS], frames[:, INPUT_POINTS:]


def compute_level_and_features(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's level (mean of hourly medians) and features (clipped prices minus level, lag residuals)."""
    by_day = inputs.reshape(len(inputs), _INPUT_DAYS, TARGET_POINTS)
    medians = np.sort(by_day, axis=1)[
        :, [(_INPUT_DAYS - 1) // 2, _INPUT_DAYS // 2]
    ].mean(axis=1, keepdims=True)
    abs_deviations = np.abs(by_day - medians).reshape(inputs.shape)
    max_deviation = (
        _OUTLIER_THRESHOLD
        * np.partition(abs_deviations, _P90_INDEX)[:, _P90_INDEX, None, None]
    )
    clipped = np.clip(by_day, medians - max_deviation, medians + max_deviation)
    level = medians.mean(axis=2, keepdims=True)
    features = np.concatenate(
        [clipped - level, by_day[:, _LAG_DAYS] - clipped[:, _LAG_DAYS]], axis=1
    )
    return level[:, 0], features.reshape(len(inputs), FEATURES)


@dataclass(frozen=True, eq=False)
class PriceModel:
    """Linear price model, where `weights[i, h]` is the weight of feature i in the forecast for hour h."""

    weights: np.ndarray

    @classmethod
    def untrained(cls) -> "PriceModel":
        """Return a model that predicts each hour's mean clipped price over the last 14 days."""
        weights = np.zeros((FEATURES, TARGET_POINTS))
        weights[:INPUT_POINTS] = (
            np.tile(np.eye(TARGET_POINTS), (_INPUT_DAYS, 1)) / _INPUT_DAYS
        )
        return cls(weights)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return scaled forecasts for windows of scaled prices, one window per row."""
        level, features = compute_level_and_features(inputs)
        return level + features @ self.weights

    def forecast(
        self, inputs: np.ndarray, min_price: float, max_price: float
    ) -> np.ndarray:
        """Run `predict` and invert the min-max scaling to return forecasts in price units."""
        return min_price + self.predict(inputs) * (max_price - min_price)
