"""Backfill a streaming job by replaying stored rows through a file source, as a live feed would deliver them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.files import Folder
from tillbook.sources.partitions import Layout
from tillbook.sources.scratch import new_scratch_location
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import FILE_SOURCE_OPTIONS, StreamJob

NUM_REPLAY_BATCHES = 3


def assign_replay_batches(
    df: DataFrame, id_column: str, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Add a ``wave`` column holding each row's replay batch ID.

    Rows are distributed evenly by a hash of ``id_column``, so every batch after the first has many late-arriving rows.
    """
    return df.withColumn("wave", F.pmod(F.xxhash64(id_column), num_batches))


def replay(job_cls: type[StreamJob], df: DataFrame) -> StreamJob:
    """Replay ``df`` in ``wave`` order through a job on a temporary warehouse, restarting the query between batches."""
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_location(spark, "feed"))
    batch_sizes = dict(df.groupBy("wave").count().collect())

    job = job_cls(
        Warehouse.temporary(spark), Layout.for_rows(sum(batch_sizes.values()))
    )
    source_df = df.drop("wave")
    stream_df = (
        spark.readStream.schema(source_df.schema)
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(folder.path("watched/*"))
    )
    for batch_id in sorted(batch_sizes):
        # Write each batch separately: partitionBy("wave") would make every task buffer and sort all its input rows.
        df.filter(F.col("wave") == batch_id).drop("wave").write.parquet(
            folder.path(f"waiting/{batch_id}")
        )
        folder.move(f"waiting/{batch_id}", f"watched/{batch_id}")
        job.catch_up(stream_df)
    if not batch_sizes:
        job.apply(source_df, 0)
    return job
