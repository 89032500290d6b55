"""Forecast monthly sales per category from trend and seasonality, using one model for any history length.

A forecast is the category's trailing 12-month mean, multiplied by the calendar month's seasonal factor and shop-wide
growth. Its deviation from the mean is scaled by the similarity of the last two years. The model uses the more
conservative of the two years' seasonal factors, and of annual and recent growth. This avoids extrapolating one-off
promotions or growth that has stopped, and needs no special handling for short histories or isolated old sales.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.amounts import sum_or_zero
from shoplake.functions.constants import typed_literal
from shoplake.functions.dates import month_label, month_number
from shoplake.operators.reports import aggregate_sales_by_category
from shoplake.runtime import checkpoint

# Shrinkage priors: the number of sales at which observed growth has the same weight as zero growth, and a
# category's seasonality has the same weight as shop-wide seasonality.
GROWTH_PRIOR = 200
SEASON_PRIOR = 200
RECENT_MONTHS = 2
# Year-over-year monthly changes outside these quantiles are treated as outliers.
CHANGE_QUANTILES = (0.15, 0.85)
# Two years are considered similar only if their covariance exceeds this many standard deviations of noise.
SIGNIFICANCE_THRESHOLD = 3

SHOP_FACTORS_TYPE = """array<struct<
    run string, start int, target int,
    likeness double, shop_factor double, shares array<double>, was_open double, usual_share double
>>"""


def forecast_category_sales(
    sales: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    as_of: date,
    horizon: int = 3,
) -> DataFrame:
    """Forecast sales for each of ``categories`` over ``horizon`` months, starting with the month of ``as_of``.

    The result includes a ``backtest`` run, which predicts the preceding ``horizon`` months from earlier sales
    and populates ``actual_sales``. ``baseline_sales`` is the monthly mean of the 12 months before each run.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("the horizon must be 1 to 12 months")
    current_month = as_of.year * 12 + as_of.month - 1
    category_names = categories.select(F.col("name").alias("category")).distinct()
    # Group all months before the two-year lookback into one bucket to limit the rows collected to the driver.
    month_bucket = F.greatest(
        month_number("sold_at"), F.lit(current_month - horizon - 25)
    )
    counts = aggregate_sales_by_category(
        sales.filter(month_number("sold_at") < current_month),
        products,
        month=month_bucket,
    )
    counts = checkpoint(
        category_names.join(
            counts.select("category", "month", "n_sales"), "category", "left"
        )
    )
    monthly_sales = dict(counts.dropna().groupBy("month").sum("n_sales").collect())
    shop_factors = [
        {
            "run": run,
            "start": start,
            "target": start + step,
            **_compute_shop_factors(monthly_sales, start, step),
        }
        for run, start in (
            ("backtest", current_month - horizon),
            ("forecast", current_month),
        )
        for step in range(horizon)
    ]
    month = F.col("month")
    start = F.col("outlook.start")
    target = F.col("outlook.target")

    def sum_sales(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("n_sales")))

    history = (
        counts.withColumn(
            "outlook", F.explode(typed_literal(shop_factors, SHOP_FACTORS_TYPE))
        )
        .groupBy("category", "outlook")
        .agg(
            F.array(
                *(
                    sum_sales(month.between(start - lag, start - lag + 11))
                    for lag in (12, 24)
                )
            ).alias("in_year"),
            F.array(*(sum_sales(month == target - lag) for lag in (12, 24))).alias(
                "in_season"
            ),
            sum_sales(month == target).alias("actual"),
        )
    )
    return history.select(
        "category",
        "outlook.run",
        month_label(target).alias("month"),
        F.when(F.col("outlook.run") == "backtest", F.col("actual")).alias(
            "actual_sales"
        ),
        _predict_sales(F.col("in_year"), F.col("in_season"), F.col("outlook")).alias(
            "predicted_sales"
        ),
        (F.col("in_year")[0] / 12).alias("baseline_sales"),
    )


def backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Return total actual sales and the total absolute errors of the model and the baseline."""
    actual = F.col("actual_sales")
    return forecasts.agg(
        F.sum(actual).alias("actual_sales"),
        F.sum(F.abs(F.col("predicted_sales") - actual)).alias("model_error"),
        F.sum(F.abs(F.col("baseline_sales") - actual)).alias("baseline_error"),
    )


def _compute_shop_factors(
    monthly_sales: Mapping[int, int], start: int, step: int
) -> dict:
    """Compute shop-wide forecast factors for month ``start + step`` from the monthly sales before ``start``."""
    prior_year, last_year = np.array(
        [monthly_sales.get(month, 0) for month in range(start - 24, start)], float
    ).reshape(2, 12)
    if not last_year.any():
        return dict.fromkeys(
            ["likeness", "shop_factor", "was_open", "usual_share"], 0.0
        ) | {"shares": [0.0, 0.0]}
    # Weight each month's growth by its coverage in both years. Far fewer sales in one year indicates poor coverage.
    min_sales = np.minimum(prior_year, last_year)
    max_sales = np.maximum(prior_year, last_year).clip(1)
    weights = min_sales * (min_sales / max_sales) ** 4
    log_growth = np.log(last_year.clip(1) / prior_year.clip(1))
    annual_growth, recent_growth = (
        weights[-n:] @ log_growth[-n:] / (weights[-n:].sum() + GROWTH_PRIOR * n / 12)
        for n in (12, RECENT_MONTHS)
    )
    is_covered = 4 * prior_year > last_year
    clipped_sales = last_year[step]
    if is_covered[step]:
        # Project the prior year's month forward, clipping its growth to the typical range across months.
        clipped_sales = prior_year[step] * np.exp(
            np.clip(
                log_growth[step], *np.quantile(log_growth[is_covered], CHANGE_QUANTILES)
            )
        )
    levels = (
        np.array([last_year[step], clipped_sales])
        * np.exp(np.median([0, annual_growth, recent_growth]))
        / last_year.mean()
    )
    cumulative_sales = sum(
        count for month, count in monthly_sales.items() if month <= start + step - 12
    )
    return {
        "likeness": _series_similarity(
            prior_year[is_covered] * np.exp(annual_growth), last_year[is_covered]
        ),
        "shop_factor": np.median([1, *levels]),
        "shares": [
            last_year[step] / last_year.sum(),
            prior_year[step] / prior_year.sum() if is_covered[step] else 0.0,
        ],
        "was_open": min(1.0, cumulative_sales / (last_year.mean() / 2)),
        # Sales-weighted mean of the monthly shares, so months without sales have no effect.
        "usual_share": last_year @ last_year / last_year.sum() ** 2,
    }


def _series_similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Return the normalized covariance of two count series, from 0 to 1, or 0 if it is not significantly positive."""
    if len(x) < 2:
        return 0.0
    x_dev, y_dev = x - x.mean(), y - y.mean()
    # Assume Poisson noise, where the variance of a count equals its mean.
    noise_std = np.sqrt(x_dev**2 @ y + y_dev**2 @ x)
    covariation = x_dev @ y_dev
    return (
        2 * covariation / (x_dev @ x_dev + y_dev @ y_dev)
        if covariation > SIGNIFICANCE_THRESHOLD * noise_std
        else 0.0
    )


def _predict_sales(
    annual_sales: Column, same_month_sales: Column, factors: Column
) -> Column:
    """Predict a category's sales from its annual and target-calendar-month sales in each of the last two years."""

    def relative_seasonality(year: int) -> Column:
        shop_share = factors["shares"][year]
        category_share = (same_month_sales[year] + SEASON_PRIOR * shop_share) / (
            annual_sales[year] + SEASON_PRIOR
        )
        return F.try_divide(category_share, shop_share)

    latest_factor = F.coalesce(relative_seasonality(0), F.lit(1.0))
    category_factor = F.sort_array(
        F.array(
            F.lit(1.0),
            latest_factor,
            F.coalesce(relative_seasonality(1), latest_factor),
        )
    )[1]
    seasonal_sales = (
        annual_sales[0]
        / 12
        * (1 + factors["likeness"] * (factors["shop_factor"] * category_factor - 1))
    )
    return (
        factors["was_open"] * seasonal_sales
        + (1 - factors["was_open"]) * annual_sales[0] * factors["usual_share"]
    )
