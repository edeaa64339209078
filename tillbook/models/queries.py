"""Train and score the models on the input tables in a data directory.

The last business year is held out so that predictions can be compared with actuals. Models, predictions and error
metrics are written to the ``models`` layer of ``warehouse``, which defaults to a temporary warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.layers.books import Books
from tillbook.models import churn, lost_amounts, profit_forecast, segments
from tillbook.models.evaluation import store_with_errors
from tillbook.schema import PHONE
from tillbook.sources.scratch import materialize
from tillbook.sources.warehouse import Warehouse


def forecast_branch_profit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Forecast each branch's monthly profit for the last business year from the preceding years."""
    books = Books.of_history(spark, data_dir)
    forecasts = profit_forecast.forecast_year(
        books.dated_shifts, books.policy.last_date.year
    )
    warehouse = warehouse or Warehouse.temporary(spark)
    return store_with_errors(
        warehouse,
        "models.profit_forecasts",
        forecasts,
        profit_forecast.forecast_errors(),
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit four behavioural segments, store the model, and assign each customer to a segment."""
    behaviour = materialize(
        segments.customer_behaviour(Books.of_history(spark, data_dir).ledger)
    )
    model = (warehouse or Warehouse.temporary(spark)).store(
        "models.segments", segments.fit_segments(behaviour)
    )
    return segments.assign_segments(behaviour, model)


def customer_churn_scores(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict the probability of churn in the last business year for each customer active in the prior year."""
    books = Books.of_history(spark, data_dir)
    year = books.policy.last_date.year - 1
    snapshots = materialize(churn.customer_snapshots(books.standardized))
    warehouse = warehouse or Warehouse.temporary(spark)
    model = warehouse.store("models.churn", churn.fit_churn_model(snapshots, year))
    scores = churn.score_churn(
        snapshots.filter(F.col("cutoff") == churn.year_end(year)), model
    ).select(
        PHONE,
        "last_date",
        F.col("transactions").alias(f"transactions_{year}"),
        "churned",
        "churn_probability",
    )
    return store_with_errors(
        warehouse, "models.churn_scores", scores, churn.churn_errors()
    )


def estimate_lost_amounts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the backlog's missing amounts and held-out test amounts, and store them in a separate table."""
    entries = materialize(
        lost_amounts.with_split_label(Books.of_backlog(spark, data_dir).ledger)
    )
    is_training = F.col("row_role") == "train"
    training = entries.filter(is_training)
    estimates = lost_amounts.estimate_amounts(
        training, entries.filter(~is_training)
    ).drop(*lost_amounts.FEATURES)
    warehouse = warehouse or Warehouse.temporary(spark)
    return store_with_errors(
        warehouse,
        "models.amount_estimates",
        estimates,
        lost_amounts.estimate_errors(training),
    )
