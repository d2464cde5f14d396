"""Forecast daily posting volume using a linear trend with multiplicative day-of-week seasonality."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from vacancylake.learning.features import TEST, in_split
from vacancylake.operators.days import fill_missing_dates
from vacancylake.operators.staging import materialize
from vacancylake.plans.marts import job_volume

log = logging.getLogger(__name__)

# With less history than this, day-of-week seasonality would dominate the fitted slope.
_MIN_TREND_DAYS = 28


def forecast_volume(postings: DataFrame, horizon: int = 28) -> DataFrame:
    """Backtest the last ``horizon`` days using the preceding history, and forecast the next ``horizon`` days.

    ``baseline`` is the daily mean before the test period. All steps after the daily aggregation
    operate on one row per calendar day.
    """
    day = F.col("date")
    jobs_posted = F.col("jobs_posted")
    last_day = F.col("last_day")
    days_ahead = F.sequence(F.lit(0), F.when(day == last_day, horizon).otherwise(0))
    calendar = (
        fill_missing_dates(
            job_volume(postings).select(day, jobs_posted), min_days=horizon
        )
        .withColumn("last_day", F.max(day).over(Window.partitionBy()))
        .withColumn("ahead", F.explode(days_ahead))
        .withColumns(
            {
                "date": F.date_add(day, F.col("ahead")),
                "jobs_posted": F.when(F.col("ahead") == 0, jobs_posted),
            }
        )
    )
    is_train = day <= F.date_sub(last_day, horizon)
    is_future = day > last_day
    train_volume = F.when(is_train, jobs_posted)
    return materialize(
        calendar.withColumns(
            {
                "data_split": F.when(is_future, "future").otherwise(TEST),
                "forecast": F.when(is_future, _fit_and_predict(jobs_posted)).otherwise(
                    _fit_and_predict(train_volume)
                ),
                "baseline": F.avg(train_volume).over(Window.partitionBy()),
            }
        )
        .filter(~is_train)
        .select(day, "data_split", jobs_posted, "forecast", "baseline")
    )


def _fit_and_predict(observed: Column) -> Column:
    """Fit on the days where ``observed`` is not null and return a prediction for every day."""
    all_days = Window.partitionBy()
    time = F.datediff("date", "last_day")
    mean = F.avg(observed).over(all_days)
    trend = (
        F.regr_intercept(observed, time).over(all_days)
        + F.regr_slope(observed, time).over(all_days) * time
    )
    level = F.when(
        F.count(observed).over(all_days) >= _MIN_TREND_DAYS, trend
    ).otherwise(mean)
    weekday_factor = F.try_divide(
        F.avg(observed).over(Window.partitionBy(F.weekday("date"))), mean
    )
    return F.greatest(level * F.coalesce(weekday_factor, F.lit(1.0)), F.lit(0.0))


def evaluate(forecasts: DataFrame) -> Row:
    """Return the mean absolute error of ``forecast`` and ``baseline`` over the test period."""
    errors = (
        F.avg(F.abs(F.col(name) - F.col("jobs_posted"))).alias(name)
        for name in ("forecast", "baseline")
    )
    metrics = forecasts.filter(in_split(TEST)).agg(*errors).first()
    log.info("volume forecast: test error %s, baseline %s", *metrics)
    return metrics
