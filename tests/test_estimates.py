"""Tests that compare sketches with exact results and evaluate models on holdout data."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_dataframes_equal, assert_rows_equal, connect
from tillbook.analytics import queries as reports
from tests.rows import history, slip, write_tables
from tillbook.analytics.sketches import QUANTILES, estimate_frequent_customers
from tillbook.functions.cleaning import parse_business_date
from tillbook.layers.books import Books
from tillbook.models import churn, lost_amounts, profit_forecast, segments
from tillbook.models import queries as models
from tillbook.schema import PHONE
from tillbook.sources.tables import read_history
from tillbook.sql_checks import statement


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_active_customers_are_within_five_percent(spark, large_data):
    sql = f"""
        SELECT branch_name, year(date), count(*), count(DISTINCT {PHONE}) FROM ({statement("standardized")})
        WHERE {PHONE} IS NOT NULL AND branch_name IS NOT NULL AND date IS NOT NULL GROUP BY CUBE (1, 2)"""
    expected = {row[:3]: row[3] for row in run_reference_sql(large_data, sql)}
    estimates = {
        row[:3]: row[3]
        for row in reports.approx_active_customers(spark, large_data).collect()
    }
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_amount_quantiles_are_observed_values_within_rank_tolerance(
    spark, large_data
):
    sql = f"""
        SELECT branch_name, transaction_type, list(amount ORDER BY amount) FROM ({statement("ledger")})
        WHERE amount IS NOT NULL GROUP BY ALL"""
    amounts_by_group = {row[:2]: row[2] for row in run_reference_sql(large_data, sql)}
    for row in reports.approx_amount_quantiles(spark, large_data).collect():
        amounts = amounts_by_group.pop(row[:2])
        assert (row.transactions, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in QUANTILES.items():
            lower_rank = bisect_left(amounts, row[name])
            upper_rank = bisect_right(amounts, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.002) * len(amounts) and upper_rank >= (
                quantile - 0.002
            ) * len(amounts)
    assert not amounts_by_group


def test_frequent_customers_match_exact_counts_on_sample_history(spark, medium_data):
    sql = f"SELECT {PHONE}, count(*) FROM ({statement('standardized')}) WHERE {PHONE} IS NOT NULL GROUP BY ALL"
    counts = dict(run_reference_sql(medium_data, sql))
    total_rows = sum(counts.values())
    expected = [
        (phone, count, total_rows)
        for phone, count in counts.items()
        if count * 2000 >= total_rows
    ]
    assert_rows_equal(
        reports.approx_frequent_customers(spark, medium_data).collect(), expected
    )


def test_frequent_customers_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    phone_sql = "CASE WHEN id % 2000 = 0 THEN 'at the share' WHEN id % 2600 = 1 THEN 'below' ELSE string(id) END"
    (actual,) = estimate_frequent_customers(
        spark.range(1_000_000).select(F.expr(phone_sql).alias(PHONE))
    ).collect()
    assert actual == ("at the share", pytest.approx(500, abs=100), 1_000_000)


def test_all_null_phones_return_no_frequent_customers(spark):
    assert (
        estimate_frequent_customers(
            spark.range(9).select(F.when(F.col("id") < 0, "").alias(PHONE))
        ).collect()
        == []
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_data, warehouse):
    forecasts = models.forecast_branch_profit(spark, large_data, warehouse).collect()
    sql = f"SELECT branch_name, month_start, profit, profit_year_ago FROM ({statement('branch_growth')})"
    expected = [
        row for row in run_reference_sql(large_data, sql) if row[1].year == 2026
    ]
    assert_rows_equal(((*row[:2], *row[3:]) for row in forecasts), expected)
    errors = {
        "model_error": sum(
            abs(row.forecast_profit - float(row.actual_profit)) for row in forecasts
        ),
        "baseline_error": float(
            sum(abs(row.baseline_profit - row.actual_profit) for row in forecasts)
        ),
    }
    assert errors["model_error"] < 0.9 * errors["baseline_error"]
    assert warehouse.table("models.profit_forecasts").notes == pytest.approx(errors)


def write_filtered_history(spark, data_dir: str, output_dir, condition: str) -> str:
    """Write history rows matching ``condition``, which may use the business ``date``, and return the directory."""
    df = (
        read_history(spark, data_dir)
        .withColumn("date", parse_business_date(F.col("timestamp_text")))
        .filter(condition)
    )
    write_tables(output_dir, wallet_transactions=df.toArrow().to_pylist())
    return str(output_dir)


def test_forecast_includes_branch_closed_in_last_training_year(
    spark, small_data, tmp_path
):
    shifts_sql = f"({statement('dated_shifts')})"
    ((closed_branch,),) = run_reference_sql(
        small_data,
        f"SELECT min(branch_name) FROM {shifts_sql} WHERE date::VARCHAR LIKE '2025-0%'",
    )
    data_dir = write_filtered_history(
        spark,
        small_data,
        tmp_path,
        f"branch_name != {closed_branch!r} OR date < '2025-10-01'",
    )
    forecasts_df = models.forecast_branch_profit(spark, data_dir)
    sql = f"SELECT DISTINCT branch_name, 12 FROM {shifts_sql} WHERE year(date) = 2025"
    assert_rows_equal(
        forecasts_df.groupBy("branch_name").count().collect(),
        run_reference_sql(data_dir, sql),
    )
    assert all(
        row.actual_profit == 0 <= row.forecast_profit
        for row in forecasts_df.collect()
        if row[0] == closed_branch
    )


def test_churn_model_without_training_data_reports_zero_examples_and_varies_scores(
    spark,
):
    snapshots_df = churn.customer_snapshots(
        Books(history(spark, [slip(1)])).standardized
    )
    model_df = churn.fit_churn_model(snapshots_df, 2023)
    scores = [
        row.churn_probability
        for row in churn.score_churn(snapshots_df, model_df).orderBy("cutoff").collect()
    ]
    assert model_df.first().trained_on == 0 and scores == sorted(set(scores))


@pytest.mark.parametrize("first_year", [2015, 2025])
def test_churn_model_outperforms_constant_baseline_on_auc_and_brier_score(
    spark, medium_data, tmp_path, first_year
):
    data_dir = write_filtered_history(
        spark, medium_data, tmp_path, f"year(date) >= {first_year}"
    )
    scored_df = models.customer_churn_scores(spark, data_dir)
    sql = f"""
        SELECT {PHONE}, max(date) FILTER (year(date) = 2025), count(*) FILTER (year(date) = 2025) AS visits,
            NOT bool_or(year(date) = 2026)
        FROM ({statement("standardized")}) WHERE {PHONE} IS NOT NULL GROUP BY ALL HAVING visits > 0"""
    assert_rows_equal(
        scored_df.drop("churn_probability").collect(), run_reference_sql(data_dir, sql)
    )
    labels, probabilities = np.array(
        scored_df.select("churned", "churn_probability").collect()
    ).T
    churned_scores = probabilities[labels == 1]
    retained_scores = probabilities[labels == 0]
    assert (churned_scores[:, None] > retained_scores).mean() > 0.75
    assert ((probabilities - labels) ** 2).mean() < labels.var()


def test_holdout_year_does_not_leak_into_forecasts_or_churn_scores(spark, medium_data):
    books = Books.of_history(spark, medium_data)
    before_holdout = F.year("date") < 2026

    def forecast(shifts_df):
        return profit_forecast.forecast_year(shifts_df, 2026).drop("actual_profit")

    def compute_scores(df):
        snapshots_df = churn.customer_snapshots(df)
        latest_df = snapshots_df.filter(F.col("cutoff") == churn.year_end(2025))
        scored_df = churn.score_churn(
            latest_df, churn.fit_churn_model(snapshots_df, 2025)
        )
        return dict(scored_df.select(PHONE, "churn_probability").collect())

    assert_dataframes_equal(
        forecast(books.dated_shifts),
        forecast(books.dated_shifts.filter(before_holdout)),
    )
    assert compute_scores(books.standardized) == pytest.approx(
        compute_scores(books.standardized.filter(before_holdout))
    )


def test_clusters_are_compact_and_saved_model_reproduces_assignments(
    spark, medium_data, warehouse
):
    clustered_df = models.customer_clusters(spark, medium_data, warehouse)
    sql = f"""
        SELECT {PHONE}, count(*), avg(amount)::DOUBLE, count(*) FILTER (transaction_type = 'receive') / count(*)
        FROM ({statement("ledger")}) WHERE {PHONE} IS NOT NULL AND amount > 0 GROUP BY ALL"""
    assert_rows_equal(
        clustered_df.drop("cluster_id").collect(), run_reference_sql(medium_data, sql)
    )

    transactions, mean_amount, receive_share, cluster_ids = np.array(
        clustered_df.drop(PHONE).collect()
    ).T
    features = np.column_stack(
        [np.log(transactions), np.log(mean_amount), receive_share]
    )
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(0) for cluster_id in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == cluster_ids).mean() >= 0.95
    assert ((features - centroids[cluster_ids.astype(int)]) ** 2).sum() <= (
        features**2
    ).sum() / 2

    one_time_customers_df = clustered_df.filter("transactions = 1")
    assigned_df = segments.assign_segments(
        one_time_customers_df.drop("cluster_id"), warehouse.read("models.segments")
    )
    assert_dataframes_equal(assigned_df, one_time_customers_df)


@pytest.mark.parametrize("kinds", [1, 2])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, kinds):
    columns = (
        f"1 + id % {kinds} AS transactions",
        "9d AS mean_amount",
        "1d AS receive_share",
    )
    features_df = spark.range(6).selectExpr(*columns)
    clustered_df = segments.assign_segments(
        features_df, segments.fit_segments(features_df)
    )
    assert clustered_df.select("cluster_id").distinct().count() == kinds


def test_amount_imputation_outperforms_median_baseline(spark, medium_data, warehouse):
    estimates = models.estimate_lost_amounts(spark, medium_data, warehouse).collect()
    amounts = dict(
        run_reference_sql(
            medium_data, f"SELECT entry_id, amount FROM ({statement('paper_ledger')})"
        )
    )
    labeled = {
        entry_id: amount
        for entry_id, amount in amounts.items()
        if amount is not None and amount > 0
    }
    holdout = {
        entry_id: amount
        for entry_id, amount in labeled.items()
        if entry_id % lost_amounts.HOLDOUT_MODULUS == 0
    }
    missing_rows = [
        (entry_id, "lost", None)
        for entry_id, amount in amounts.items()
        if amount is None
    ]
    holdout_rows = [(entry_id, "test", amount) for entry_id, amount in holdout.items()]
    assert_rows_equal((row[:3] for row in estimates), missing_rows + holdout_rows)
    assert all(row.estimated_amount > 0 for row in estimates)

    actual, predicted = np.log(
        [(float(row.amount), row.estimated_amount) for row in estimates if row.amount]
    ).T
    median = np.median(
        [
            float(amount)
            for entry_id, amount in labeled.items()
            if entry_id not in holdout
        ]
    )
    errors = {
        "model_error": np.abs(predicted - actual).mean(),
        "baseline_error": np.abs(np.log(median) - actual).mean(),
    }
    assert errors["model_error"] <= 0.8 * errors["baseline_error"]
    assert warehouse.table("models.amount_estimates").notes == pytest.approx(
        errors, rel=0.01
    )
