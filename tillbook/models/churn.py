"""Predict 12-month churn for recently active customers with logistic regression.

The model trains on all earlier month-end snapshots, so even a few months of history yield examples. Snapshots less
than a year old are right-censored: the label is whether the customer has been inactive so far. These examples are
down-weighted, and a feature encodes the shorter observation window.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.cuts import spread
from tillbook.schema import PHONE
from tillbook.sources.scratch import materialize_counted
from tillbook.sources.tables import create_literal_table

INTERCEPT = "intercept"
MONTHS = 12
_METRIC_COLUMNS = (
    "days_silent",
    "days_known",
    "transactions",
    "last_quarter_transactions",
    "active_months",
    "lifetime_transactions",
    "lifetime_months",
    "months_watched",
    "stayed_away",
)
# Synthetic examples that act as a prior: even with little training data, a regular customer gets a lower churn risk
# than one who visited once long ago. Values are in _METRIC_COLUMNS order.
_PRIOR_EXAMPLES = (
    (330, 330, 1, 0, 1, 1, 1, 12, 1),
    (150, 200, 2, 0, 2, 2, 2, 6, 1),
    (20, 200, 8, 4, 5, 8, 5, 6, 0),
    (5, 700, 24, 6, 12, 48, 24, 12, 0),
)


def customer_snapshots(standardized: DataFrame) -> DataFrame:
    """Return one row per customer and month end (``cutoff``) with activity in the trailing twelve months.

    ``cutoff`` is a month index. Only ``next_month`` and ``churned`` use data from after the cutoff.
    """
    month = F.col("month")
    cutoff = F.col("cutoff")
    customer_window = Window.partitionBy(PHONE).orderBy("month")
    monthly_activity = (
        standardized.dropna(subset=[PHONE, "date"])
        .groupBy(PHONE, (F.year("date") * MONTHS + F.month("date")).alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        # Each task holds all snapshots for its customers, far more data than Spark estimates from the shuffle size.
        .transform(spread, [PHONE], standardized.count())
        .withColumns(
            {
                "first_date": F.min("first_date").over(customer_window),
                "lifetime_transactions": F.sum("rows").over(customer_window),
                "lifetime_months": F.count("*").over(customer_window),
                "next_month": F.lead(month).over(customer_window),
            }
        )
    )
    month_end = F.last_day(
        F.add_months(F.make_date(F.lit(1), F.lit(1), F.lit(1)), cutoff - MONTHS - 1)
    )
    return (
        monthly_activity.withColumn(
            "cutoff", F.explode(F.sequence(month, month + MONTHS - 1))
        )
        .groupBy(PHONE, "cutoff")
        .agg(
            F.sum("rows").alias("transactions"),
            F.sum(F.when(month > cutoff - 3, F.col("rows")).otherwise(0)).alias(
                "last_quarter_transactions"
            ),
            F.count("*").alias("active_months"),
            F.datediff(month_end, F.max("last_date")).alias("days_silent"),
            F.datediff(month_end, F.min("first_date")).alias("days_known"),
            *(
                F.max(name).alias(name)
                for name in ("last_date", "lifetime_transactions", "lifetime_months")
            ),
            F.max_by("next_month", month).alias("next_month"),
        )
        .withColumn("churned", _is_inactive_for(F.lit(MONTHS)))
    )


def year_end(year: int) -> int:
    """Return the ``cutoff`` month index for December of ``year``."""
    return (year + 1) * MONTHS


def fit_churn_model(snapshots: DataFrame, year: int) -> DataFrame:
    """Fit the model on data available at the end of ``year`` and return the ``weight`` of each ``feature``.

    ``trained_on`` is the number of training examples, excluding synthetic ones.
    """
    features = _features()
    months_observed = F.least(year_end(year) - F.col("cutoff"), F.lit(MONTHS))
    labelled = snapshots.filter(months_observed > 0).withColumns(
        {
            "months_watched": months_observed,
            "stayed_away": _is_inactive_for(months_observed),
        }
    )
    synthetic = (
        dict(zip(_METRIC_COLUMNS, example, strict=True)) for example in _PRIOR_EXAMPLES
    )
    synthetic = create_literal_table(
        snapshots.sparkSession,
        synthetic,
        ", ".join(f"{name} double" for name in _METRIC_COLUMNS),
    )
    metrics = (F.col(name).cast("double") for name in _METRIC_COLUMNS)
    examples, num_examples = materialize_counted(
        labelled.select(*metrics).union(synthetic)
    )

    examples = examples.withColumns(
        {**features, "importance": F.col("months_watched") / MONTHS}
    )
    # Iteratively reweighted least squares (IRLS) converges in a few passes over the data.
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="stayed_away",
        weightCol="importance",
        regParam=1e-3,
        tol=1e-4,
    )
    model = regression.fit(
        VectorAssembler(inputCols=[*features], outputCol="features").transform(examples)
    )
    weights = {
        INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients, strict=True)),
    }
    trained_on = num_examples - len(_PRIOR_EXAMPLES)
    rows = (
        {"feature": name, "weight": float(weight), "trained_on": trained_on}
        for name, weight in weights.items()
    )
    return create_literal_table(
        snapshots.sparkSession, rows, "feature string, weight double, trained_on bigint"
    )


def score_churn(snapshots: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``churn_probability`` to the output of :func:`customer_snapshots`."""
    terms = {INTERCEPT: F.lit(1.0), **_features(), "short_wait": F.lit(0.0)}
    log_odds = sum(
        terms[row["feature"]] * row["weight"] for row in sorted(model.collect())
    )
    return snapshots.withColumn("churn_probability", 1 / (1 + F.exp(-log_odds)))


def churn_errors() -> dict[str, Column]:
    """Return aggregate expressions for the Brier scores of the model and the best constant-probability baseline."""
    label = F.col("churned").cast("double")
    return {
        "model_error": F.avg(F.pow(F.col("churn_probability") - label, 2)),
        "baseline_error": F.var_pop(label),
    }


def _is_inactive_for(months: Column) -> Column:
    return ~(F.col("next_month") <= F.col("cutoff") + months).eqNullSafe(True)


def _features() -> dict[str, Column]:
    recency_days = F.col("days_silent")
    tenure_days = F.col("days_known")
    return {
        "days_silent": F.sqrt(recency_days),
        "days_known": F.log1p(tenure_days),
        # Expected number of visits since the last transaction, at the customer's historical rate.
        "visits_missed": F.log1p(
            recency_days * F.col("lifetime_transactions") / (tenure_days + 30)
        ),
        "transactions": F.log("transactions"),
        "last_quarter_transactions": F.log1p("last_quarter_transactions"),
        "active_months": F.log("active_months"),
        "lifetime_months": F.log("lifetime_months"),
        "short_wait": 1 / F.col("months_watched") - 1 / MONTHS,
    }
