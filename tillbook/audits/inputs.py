"""Audits of the raw input: files, column profiles, duplicate and missing ids, and late-arriving rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import file_date, month_start
from tillbook.functions.money import total
from tillbook.operators.joins import lookup
from tillbook.operators.sequences import Sequences
from tillbook.schema import RAW_COLUMNS, RAW_SCHEMA, RAW_TYPES
from tillbook.sources.archive import is_blank
from tillbook.sources.exports import CSV_DIALECT, is_export
from tillbook.sources.scratch import materialize

EXPECTED_HEADER = ",".join(RAW_COLUMNS).replace("timestamp_text", "timestamp")


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each archived file's load eligibility, header check, malformed line count and unparseable cell count."""
    text_schema = ", ".join(
        f"{column} string" for column in (*RAW_COLUMNS, "misshapen")
    )
    parsed = lines.withColumns(
        {
            "text": F.from_csv(
                "line_text",
                text_schema,
                {**CSV_DIALECT, "columnNameOfCorruptRecord": "misshapen"},
            ),
            "typed": F.from_csv("line_text", RAW_SCHEMA, CSV_DIALECT),
            "position": F.when(~is_blank(F.col("line_text")), F.col("line_no")),
        }
    )
    parse_failure_count = sum(
        (F.col("text")[column].isNotNull() & F.col("typed")[column].isNull()).cast(
            "int"
        )
        for column, data_type in RAW_TYPES.items()
        if data_type != "string"
    )
    line_metrics = {
        "data_lines": F.lit(1),
        "ragged_lines": F.col("text.misshapen").isNotNull().cast("int"),
        "unreadable_cells": parse_failure_count,
    }

    def sum_excluding_header(metric: str) -> Column:
        # Subtract the header's value from the total to avoid a separate pass to locate the header.
        sum_with_header = F.sum(F.when(F.col("position").isNotNull(), F.col(metric)))
        return F.zeroifnull(sum_with_header - F.min_by(metric, "position")).alias(
            metric
        )

    has_expected_header = F.min_by(
        F.col("line_text") == EXPECTED_HEADER, "position"
    ).eqNullSafe(True)
    return (
        parsed.withColumns(line_metrics)
        .groupBy("file_path")
        .agg(
            is_export(F.col("file_path")).alias("is_loaded"),
            file_date(F.col("file_path")).alias("file_date"),
            has_expected_header.alias("header_matches"),
            *map(sum_excluding_header, line_metrics),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, distinct and top-value counts and string lengths per raw column, in one scan per table."""
    cells = reduce(
        DataFrame.union, (_unpivot_columns(name, df) for name, df in tables.items())
    )
    value_counts = cells.groupBy("table_name", "column_name", "value").agg(
        F.sum("rows").alias("rows")
    )
    is_null = F.col("value").isNull()
    string_columns = [
        column for column, data_type in RAW_TYPES.items() if data_type == "string"
    ]
    length = F.when(F.col("column_name").isin(string_columns), F.length("value"))
    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(is_null, F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(is_null, 0).otherwise(F.col("rows"))).alias("top_count"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )


def summarize_duplicate_ids(standardized: DataFrame) -> DataFrame:
    """Return each duplicated transaction id with its number of distinct versions and the columns that differ."""
    compared_columns = sorted(
        {*RAW_COLUMNS, "date"} - {"transaction_id", "timestamp_text"}
    )
    duplicate_ids = (
        standardized.groupBy("transaction_id").count().filter(F.col("count") > 1)
    )
    versions = (
        lookup(
            standardized, materialize(duplicate_ids), ["transaction_id"], "left_semi"
        )
        .groupBy("transaction_id", *compared_columns)
        .agg(
            F.count("*").alias("entries"),
            F.min("entry_id").alias("first"),
            F.max("entry_id").alias("last"),
        )
    )

    def has_conflicting_values(column: str) -> Column:
        return (F.min(column) != F.max(column)) | F.count(column).between(
            1, F.count("*") - 1
        )

    return versions.groupBy("transaction_id").agg(
        F.sum("entries").alias("entries"),
        F.count("*").alias("versions"),
        F.concat_ws(
            ",",
            *(
                F.when(has_conflicting_values(column), column)
                for column in compared_columns
            ),
        ).alias("differing_columns"),
        F.min("first").alias("first_entry_id"),
        F.max("last").alias("last_entry_id"),
    )


def find_id_gaps(history: DataFrame) -> DataFrame:
    """Return each range of missing ids between the minimum and maximum, with the source files before and after it."""
    ids = history.select("transaction_id", "source_file")
    ids_with_previous = (
        Sequences.of(ids, [], ["transaction_id"])
        .with_previous(F.struct(*ids.columns), "below")
        .rows
    )
    previous_id = F.col("below.transaction_id")
    current_id = F.col("transaction_id")
    return ids_with_previous.filter(current_id - previous_id > 1).select(
        (previous_id + 1).alias("first_missing"),
        (current_id - 1).alias("last_missing"),
        (current_id - previous_id - 1).alias("missing_ids"),
        F.col("below.source_file").alias("file_before"),
        F.col("source_file").alias("file_after"),
    )


def summarize_late_arrivals(ledger: DataFrame) -> DataFrame:
    """Summarize late-arriving rows per branch and month, including rows and commission delivered after month end."""
    with_delivery_date = ledger.withColumn(
        "delivered_on", file_date(F.col("source_file"))
    )
    delay_days = F.datediff("delivered_on", "date")
    is_after_month_end = F.col("delivered_on") > F.last_day("date")
    return (
        with_delivery_date.filter(delay_days.isNotNull())
        .groupBy("branch_name", month_start("date").alias("month_start"))
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(delay_days > 0).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
            F.count_if(is_after_month_end).alias("after_month_rows"),
            total("commission", is_after_month_end).alias("after_month_commission"),
        )
    )


def _unpivot_columns(table_name: str, df: DataFrame) -> DataFrame:
    string_df = df.select(
        *(F.col(column).cast("string") for column in RAW_COLUMNS),
        F.lit(1).alias("rows"),
    )
    # Add a zero-weight row of nulls so that every column has a null group, even in an empty table.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("rows")
    )
    cells = string_df.unionByName(placeholder_df, allowMissingColumns=True).unpivot(
        "rows", RAW_COLUMNS, "column_name", "value"
    )
    return cells.withColumn("table_name", F.lit(table_name))
