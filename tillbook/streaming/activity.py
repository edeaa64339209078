"""Streaming aggregations over unrepaired transactions: hourly revenue and customer visits."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillbook.functions.cleaning import local_time, standard_phone
from tillbook.functions.dates import hour_start
from tillbook.functions.money import tariff_fee, total
from tillbook.operators.cuts import spread
from tillbook.schema import PHONE
from tillbook.sources.partitions import PartitionedTable
from tillbook.sources.warehouse import TableVersion
from tillbook.streaming.intake import deduplicate_batch
from tillbook.streaming.runner import StreamJob
from tillbook.table_names import LIVE_HOURLY_REVENUE, LIVE_VISITS

VISIT_GAP_MINUTES = 30
VISITOR_KEY = [PHONE, "branch_name"]


class HourlyTakings(StreamJob):
    """Maintains provisional revenue per branch and clock hour. Null amounts are counted, not imputed."""

    name = "hourly_takings"

    def stage(self, batch_df: DataFrame) -> list[TableVersion]:
        priced_df = batch_df.select(
            "transaction_id",
            "branch_name",
            hour_start(local_time(F.col("timestamp_text"))).alias("hour_start"),
            "amount",
            tariff_fee(F.col("transaction_type"), F.col("amount"), self.policy).alias(
                "commission"
            ),
        )
        new_df, state = deduplicate_batch(
            self.warehouse, f"{LIVE_HOURLY_REVENUE}_counted", priced_df, self.layout
        )
        partials_df = (
            new_df.dropna(subset=["branch_name", "hour_start"])
            .withColumns(
                {
                    "transactions": F.lit(1),
                    "unpriced": F.col("amount").isNull().cast("int"),
                }
            )
            .drop("transaction_id")
        )
        revenue_table = PartitionedTable(
            self.warehouse, LIVE_HOURLY_REVENUE, self.layout.by_date("hour_start")
        )
        partitions = set()
        if revenue_table.published:
            partitions = revenue_table.partitions_of(partials_df)
            partials_df = partials_df.unionByName(revenue_table.read(partitions))
        hourly_df = partials_df.groupBy("branch_name", "hour_start").agg(
            F.sum("transactions").alias("transactions"),
            F.sum("unpriced").alias("unpriced"),
            total("amount").alias("amount"),
            total("commission").alias("commission"),
        )
        return [state, revenue_table.stage_partitions(partitions, hourly_df)]

    def result(self) -> DataFrame:
        return self.warehouse.read(LIVE_HOURLY_REVENUE)


class CustomerVisits(StreamJob):
    """Sessionizes transactions into visits per customer and branch. A late row can extend a visit or merge two."""

    name = "customer_visits"

    def stage(self, batch_df: DataFrame) -> list[TableVersion]:
        events_df = batch_df.select(
            "transaction_id",
            standard_phone(F.col(PHONE)).alias(PHONE),
            "branch_name",
            local_time(F.col("timestamp_text")).alias("time"),
            "amount",
        )
        new_df, state = deduplicate_batch(
            self.warehouse, f"{LIVE_VISITS}_counted", events_df, self.layout
        )
        row_count = new_df.count()
        new_df = new_df.dropna(subset=[*VISITOR_KEY, "time"])
        partials_df = _build_partial_visits(new_df)
        visits_table = PartitionedTable(
            self.warehouse, LIVE_VISITS, self.layout.by_date("ended_at")
        )
        partitions, max_visit_days = set(), 0
        if visits_table.published:
            # A new row can only affect visits that end between one day before it and max_visit_days + 1 days after it.
            max_visit_days = visits_table.published.notes["longest_days"]
            days_df = new_df.select(F.to_date("time").alias("day")).distinct()
            day_offset = F.explode(
                F.sequence(F.lit(-1), F.lit(max_visit_days + 1))
            ).alias("offset")
            end_dates_df = days_df.select("day", day_offset).select(
                F.date_add("day", "offset").alias("ended_at")
            )
            partitions = visits_table.partitions_of(end_dates_df)
            existing_df = visits_table.read(partitions)
            row_count = row_count + existing_df.count()
            partials_df = partials_df.unionByName(existing_df)

        observation = Observation()
        merged_df = _merge_partial_visits(spread(partials_df, VISITOR_KEY, row_count))
        merged_df = merged_df.observe(
            observation, F.max(F.datediff("ended_at", "started_at")).alias("days")
        )
        staged = visits_table.stage_partitions(partitions, merged_df)
        return [
            state,
            replace(
                staged,
                notes={
                    "longest_days": max(max_visit_days, observation.get["days"] or 0)
                },
            ),
        ]

    def result(self) -> DataFrame:
        return self.warehouse.read(LIVE_VISITS)


def _build_partial_visits(df: DataFrame) -> DataFrame:
    """Pre-aggregate rows into time buckets no longer than the session gap, so each bucket belongs to a single visit.

    This caps each visitor key at a few dozen rows per day, so downstream window size is bounded by the date range.
    """
    time_bucket = F.floor((F.hour("time") * 60 + F.minute("time")) / VISIT_GAP_MINUTES)
    return (
        df.groupBy(
            *VISITOR_KEY, F.to_date("time").alias("day"), time_bucket.alias("interval")
        )
        .agg(
            F.min("time").alias("started_at"),
            F.max("time").alias("ended_at"),
            F.count("*").alias("transactions"),
            total("amount").alias("amount"),
        )
        .drop("day", "interval")
    )


def _merge_partial_visits(partials_df: DataFrame) -> DataFrame:
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("started_at", "ended_at")
    latest_end = F.max("ended_at").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = F.col("started_at") > latest_end + F.lit(
        timedelta(minutes=VISIT_GAP_MINUTES)
    )
    return (
        partials_df.withColumn("starts_visit", is_new_visit)
        .withColumn("visit", F.count_if("starts_visit").over(visitor_window))
        .groupBy(*VISITOR_KEY, "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("transactions").alias("transactions"),
            total("amount").alias("amount"),
        )
        .drop("visit")
    )
