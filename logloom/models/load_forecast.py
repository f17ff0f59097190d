"""Forecast daily request counts using a linear trend with multiplicative weekly seasonality."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.times import day_of
from logloom.models.evaluation import EvaluationResult, before

_DAYS_PER_WEEK = 7


def forecast_load(
    log: DataFrame, start_date: date, horizon: int = 14
) -> EvaluationResult:
    """Return predicted and actual request counts for ``horizon`` days from ``start_date``.

    The model is fitted on earlier days and evaluated by mean absolute error. The baseline always
    predicts the training mean. Spark aggregates the log to daily counts, and only that short
    series is fitted on the driver.
    """
    daily_counts = (
        log.filter(before(start_date + timedelta(horizon)))
        .groupBy(F.datediff(day_of("logged_at"), F.lit(start_date)))
        .agg(F.count_distinct("request_id"))
    )
    counts = dict(daily_counts.collect())
    history = np.array(
        [counts.get(day, 0) for day in range(min(counts, default=0), 0)], dtype=float
    )
    actual = np.array([counts.get(day, 0) for day in range(horizon)], dtype=np.int64)
    predicted = _extrapolate(history, horizon)

    forecast = {
        "log_date": [start_date + timedelta(day) for day in range(horizon)],
        "actual_requests": actual,
        "predicted_requests": predicted,
    }
    baseline = history.mean() if len(history) else 0.0
    metrics = {
        "error": float(np.abs(predicted - actual).mean()),
        "baseline_error": float(np.abs(baseline - actual).mean()),
    }
    return EvaluationResult(
        log.sparkSession.createDataFrame(pa.table(forecast)), metrics
    )


def _extrapolate(history: np.ndarray, horizon: int) -> np.ndarray:
    """Extrapolate a daily series, falling back to the mean with under two weeks of history."""
    if not history.any():
        return np.zeros(horizon)
    if len(history) < 2 * _DAYS_PER_WEEK:
        return np.full(horizon, history.mean())
    seasonality = (
        np.array([history[day::_DAYS_PER_WEEK].mean() for day in range(_DAYS_PER_WEEK)])
        / history.mean()
    )
    day_index = np.arange(len(history) + horizon)
    seasonal_factor = seasonality[day_index % _DAYS_PER_WEEK]
    design_matrix = np.column_stack([seasonal_factor, seasonal_factor * day_index])
    level_and_slope = np.linalg.lstsq(design_matrix[: len(history)], history)[0]
    return np.maximum(design_matrix[len(history) :] @ level_and_slope, 0.0)
