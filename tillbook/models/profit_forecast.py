"""Forecast each branch's monthly profit one year ahead.

Monthly profit is modelled as the branch's level times a seasonal factor shared by all branches. The level follows a
linear yearly trend, fitted by weighted least squares with higher weights on recent months. The slope is shrunk
towards the company-wide growth rate to stabilize new and noisy branches. Fitting takes only a few aggregations, so
the cost per branch is independent of the number of branches.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analytics.branches import compute_monthly_profit
from tillbook.functions.dates import month_start
from tillbook.functions.money import total
from tillbook.sources.scratch import materialize, materialize_observed

MONTHS = range(1, 13)
HALF_LIFE_MONTHS = 18
# Weight of the company-wide growth rate in a branch's slope, equivalent to about 3-4 years of branch history.
SLOPE_SHRINKAGE = 12.0
MIN_SEASONAL_FACTOR = 0.1


def forecast_year(shifts: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` for branches active in the prior year, training only on earlier shifts.

    The result includes ``actual_profit`` and ``baseline_profit``, the profit for the same month of the prior year.
    """
    monthly_profit = materialize(
        shifts.groupBy("branch_name", month_start("date").alias("date")).agg(
            total("profit").alias("profit")
        )
    )
    active_branches = monthly_profit.filter(F.year("date") == year - 1)
    training = monthly_profit.filter(F.year("date") < year).join(
        active_branches, "branch_name", "left_semi"
    )
    history, seasonal_factor = _fit_seasonality(
        compute_monthly_profit(training, through=F.lit(date(year - 1, 12, 1)))
    )
    forecasts = (
        _levels(history, seasonal_factor, year)
        .withColumn(
            "month_start",
            F.explode(F.array(*(F.lit(date(year, month, 1)) for month in MONTHS))),
        )
        # Round to cents so that floating-point summation order does not affect the output.
        .withColumn(
            "forecast_profit",
            F.round(F.greatest(F.col("level") * seasonal_factor, F.lit(0.0)), 2),
        )
        .drop("level")
    )
    join_keys = ["branch_name", "month_start"]
    baseline = monthly_profit.withColumn("date", F.add_months("date", 12))
    return (
        forecasts.join(
            monthly_profit.toDF(*join_keys, "actual_profit"), join_keys, "left"
        )
        .join(baseline.toDF(*join_keys, "baseline_profit"), join_keys, "left")
        .fillna(0, ["actual_profit", "baseline_profit"])
    )


def forecast_errors() -> dict[str, Column]:
    """Return aggregates over :func:`forecast_year` for the total absolute error of the model and the baseline."""
    return {
        "model_error": F.sum(F.abs(F.col("forecast_profit") - F.col("actual_profit"))),
        "baseline_error": F.sum(
            F.abs(F.col("baseline_profit") - F.col("actual_profit"))
        ),
    }


def _fit_seasonality(history: DataFrame) -> tuple[DataFrame, Column]:
    """Return the materialized history and the seasonal factor for ``month_start``, fitted on complete years."""
    is_whole_year = F.count("*").over(
        Window.partitionBy("branch_name", F.year("month_start"))
    ) == len(MONTHS)
    materialized, totals = materialize_observed(
        history.withColumn("is_whole_year", is_whole_year),
        **{
            f"month_{n}": total(
                "profit", F.col("is_whole_year") & (F.month("month_start") == n)
            )
            for n in MONTHS
        },
    )
    mean = sum(totals.values()) / len(MONTHS)
    factors = [
        (
            max(float(totals[f"month_{n}"] / mean), MIN_SEASONAL_FACTOR)
            if mean > 0
            else 1.0
        )
        for n in MONTHS
    ]
    return materialized, F.element_at(F.lit(factors), F.month("month_start"))


def _levels(history: DataFrame, seasonal_factor: Column, year: int) -> DataFrame:
    """Fit a linear trend to each branch's seasonally adjusted profit and evaluate it at ``year``."""
    x = F.year("month_start") - year
    y = F.col("profit").cast("double") / seasonal_factor
    weight = F.pow(
        0.5, F.months_between(F.lit(date(year, 1, 1)), "month_start") / HALF_LIFE_MONTHS
    )
    mean_x, mean_y = (F.sum(weight * value) / F.sum(weight) for value in (x, y))
    moments, company_stats = materialize_observed(
        history.groupBy("branch_name").agg(
            mean_x.alias("mean_x"),
            mean_y.alias("mean_y"),
            (F.sum(weight * x * x) - F.sum(weight) * mean_x * mean_x).alias("spread"),
            (F.sum(weight * x * y) - F.sum(weight) * mean_x * mean_y).alias(
                "comovement"
            ),
        ),
        growth=F.try_divide(
            F.sum("comovement"), F.sum(F.round("spread", 9) * F.col("mean_y"))
        ),
    )
    company_slope = F.col("mean_y") * (company_stats["growth"] or 0.0)
    slope = (F.col("comovement") + SLOPE_SHRINKAGE * company_slope) / (
        F.col("spread") + SLOPE_SHRINKAGE
    )
    return moments.select(
        "branch_name", (F.col("mean_y") - slope * F.col("mean_x")).alias("level")
    )
