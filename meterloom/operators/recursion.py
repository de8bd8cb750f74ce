"""Recursive multi-step forecasting, where each prediction is fed back as input for the next hour."""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterloom.columns import Keys
from meterloom.operators.features import (
    HOURS_PER_DAY,
    FORECAST_FEATURES,
    HISTORY_FEATURES,
    HOUR_FEATURES,
    LAGS,
    HOURS_PER_WEEK,
)
from meterloom.operators.per_series import map_series_with_model
from meterloom.operators.series import filter_before, tail
from meterloom.trees.ensemble import Ensemble

HORIZON_HOURS = 672
STEP_SCHEMA = "step int, hourly_pow double, dt timestamp_ntz"
STEP_WITH_FEATURES_SCHEMA = ", ".join(
    [STEP_SCHEMA, *(f"{name} double" for name in HISTORY_FEATURES)]
)

# Predicts the load for each row of ``FORECAST_FEATURES``. NaN marks a missing feature.
Predictor = Callable[[np.ndarray], np.ndarray | float]

_ONE_HOUR = np.timedelta64(1, "h")


def forecast_recursively(
    history: DataFrame,
    nodes: DataFrame,
    keys: Keys,
    start: datetime,
    n_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Forecast ``n_hours`` from ``start`` for each series that has both history and a model.

    Output rows are numbered by ``step``. Only history before ``start`` is used, and only its last
    week of rows is sent to the task. Steps within a series are sequential, so the work is
    parallelized across series. Features match ``build_forecast_start_features``; missing values
    are routed by each node's ``missing_left``.
    """

    def forecast_group(lookback: pa.Table, model: pa.Table) -> pa.Table:
        return forecast_series(lookback, model, start, n_hours)

    return map_series_with_model(
        select_lookback_window(history, keys, start),
        nodes,
        keys,
        forecast_group,
        STEP_SCHEMA,
    )


def select_lookback_window(
    history: DataFrame, keys: Keys, start: datetime
) -> DataFrame:
    """Return the historical loads needed to forecast from ``start``."""
    return tail(
        filter_before(history, start).select(*keys, "dt", "hourly_pow"),
        keys,
        HOURS_PER_WEEK,
    )


def forecast_series(
    history: pa.Table, model: pa.Table, start: datetime, n_hours: int
) -> pa.Table:
    """Forecast one series from its time-sorted rows before ``start``. Runs on executors."""
    ensemble = Ensemble(model, FORECAST_FEATURES)
    leaf_values = model["leaf_value"].to_numpy()

    def predict(features: np.ndarray) -> float:
        return ensemble.total_of_one(features[0], leaf_values)

    [(_, forecast)] = forecast_series_with_features([history], predict, start, n_hours)
    return forecast.drop_columns(list(HISTORY_FEATURES))


def forecast_series_with_features(
    histories: Sequence[pa.Table], predict: Predictor, start: datetime, n_hours: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield each history with its forecast and input features, using one shared predictor.

    Series with the same lookback length are forecast together in a vectorized batch.
    """
    start_time = np.datetime64(start, "us")
    offsets = np.arange(n_hours, dtype=np.int32)
    histories_by_length = {}
    for history in histories:
        histories_by_length.setdefault(min(len(history), HOURS_PER_WEEK), []).append(
            history
        )
    for group in histories_by_length.values():
        times, observed_loads = (
            np.array([history[-HOURS_PER_WEEK:][name].to_numpy() for history in group])
            for name in ("dt", "hourly_pow")
        )
        results = _predict_recursively(
            observed_loads,
            (start_time - times) // _ONE_HOUR,
            predict,
            start.hour,
            n_hours,
        )
        for history, predictions, feature_rows in zip(group, *results):
            features = dict(zip(FORECAST_FEATURES, feature_rows.T))
            history_features = {
                name: pa.array(features[name], from_pandas=True)
                for name in HISTORY_FEATURES
            }
            forecast = {
                "step": offsets + 1,
                "hourly_pow": predictions,
                "dt": start_time + offsets * _ONE_HOUR,
            }
            yield history, pa.table(forecast | history_features)


def _predict_recursively(
    loads: np.ndarray,
    hours_back: np.ndarray,
    predict: Predictor,
    start_hour: int,
    n_hours: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predictions and their features for each series (one row of ``loads`` each)."""
    n_series, n_observed = loads.shape
    features = np.full((n_hours, len(FORECAST_FEATURES), n_series), np.nan)
    hour_features, lags, rolling_stats = np.split(
        features, np.cumsum([len(HOUR_FEATURES), len(LAGS)]), axis=1
    )

    # Lags are looked up by clock hour, whereas rolling statistics use row-based windows.
    loads_by_hour = np.full((HOURS_PER_WEEK + n_hours, n_series), np.nan)
    in_lookback = hours_back <= HOURS_PER_WEEK
    loads_by_hour[
        HOURS_PER_WEEK - hours_back[in_lookback], in_lookback.nonzero()[0]
    ] = loads[in_lookback]
    loads_by_row = np.hstack([loads, np.empty((n_series, n_hours))])
    angles = (2 * np.pi * hour / HOURS_PER_DAY for hour in range(HOURS_PER_DAY))
    hour_encodings = np.array(
        [(hour, np.sin(angle), np.cos(angle)) for hour, angle in enumerate(angles)]
    )
    hour_features[:] = hour_encodings[
        (start_hour + np.arange(n_hours)) % HOURS_PER_DAY, :, None
    ]
    for step, lag_indices in enumerate(
        HOURS_PER_WEEK + np.arange(n_hours)[:, None] - LAGS
    ):
        history = loads_by_row[:, : n_observed + step]
        day, week, (day_mean, day_std, week_mean) = (
            history[:, -HOURS_PER_DAY:],
            history[:, -HOURS_PER_WEEK:],
            rolling_stats[step],
        )
        lags[step] = loads_by_hour.take(lag_indices, axis=0)
        # Use ufuncs directly: on arrays this small, input checks dominate np.mean and np.std.
        np.divide(np.add.reduce(day, 1), day.shape[1], day_mean)
        np.divide(np.add.reduce(week, 1), week.shape[1], week_mean)
        if day.shape[1] > 1:
            sum_squares = np.add.reduce(np.square(day - day_mean[:, None]), 1)
            np.sqrt(sum_squares / (day.shape[1] - 1), day_std)
        loads_by_hour[HOURS_PER_WEEK + step] = loads_by_row[:, n_observed + step] = (
            predict(features[step].T)
        )
    return loads_by_row[:, n_observed:], features.transpose(2, 0, 1)
