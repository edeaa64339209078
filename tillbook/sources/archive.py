"""Restore archived export lines to CSV files so they can be ingested like any other export."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.exports import PATH_LEVELS
from tillbook.sources.files import Folder
from tillbook.sources.scratch import new_scratch_location

LINES_PER_CHUNK = 500_000


def is_blank(line: Column) -> Column:
    """Return whether the line has only spaces and control characters, in which case the CSV reader skips it."""
    return line.rlike(r"\A[\x00-\x20]*\z")


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line as ``header_no`` and ``header_text``, both null if it has none."""
    non_blank_line_no = F.when(~is_blank(F.col("line_text")), F.col("line_no"))
    return lines.groupBy("file_path").agg(
        F.min(non_blank_line_no).alias("header_no"),
        F.min_by("line_text", non_blank_line_no).alias("header_text"),
    )


class RestoredExports:
    """Files rebuilt from ``file_path``, ``line_no`` and ``line_text``, staged in batches (``waves``) until published.

    Tasks write each file as a directory at the path the reader expects. A file with more than ``lines_per_volume``
    lines is split into chunks (volumes) written by several tasks. Each chunk repeats the header and has its own landing
    directory; ``landing`` is a glob matching them all. All chunks of a file belong to the same batch.
    """

    def __init__(
        self,
        lines: DataFrame,
        location: str,
        waves: int = 1,
        lines_per_volume: int = LINES_PER_CHUNK,
    ):
        self._folder = Folder(lines.sparkSession, location)
        self._waiting = f"waiting-{uuid4().hex}"
        path_parts = F.split("file_path", "/", len(PATH_LEVELS))
        partition_columns = {
            "wave": F.pmod(F.xxhash64("file_path"), waves),
            "volume": F.col("volume"),
            **{
                level: F.get(path_parts, depth)
                for depth, level in enumerate(PATH_LEVELS)
            },
        }
        (
            _split_into_chunks(lines, lines_per_volume)
            .repartition("file_path", "volume")
            .withColumns(partition_columns)
            .sortWithinPartitions(*partition_columns, "line_no")
            .select(*partition_columns, "line_text")
            .write.partitionBy(*partition_columns)
            .option("maxRecordsPerFile", 0)
            .text(self._folder.path(self._waiting), compression="none")
        )
        self._folder.create("landing/empty/empty")
        self.landing = self._folder.path("landing/*/*")

    def land(self, batch_id: int) -> None:
        """Atomically publish all files in a batch to the landing directory with a single rename."""
        if self._folder.exists(f"{self._waiting}/wave={batch_id}"):
            self._folder.move(f"{self._waiting}/wave={batch_id}", f"landing/{batch_id}")


def restore_exports(lines: DataFrame, location: str | None = None) -> str:
    """Restore all archived files under ``location`` (scratch space by default) and return the landing path glob."""
    restored = RestoredExports(
        lines, location or new_scratch_location(lines.sparkSession, "exports")
    )
    restored.land(0)
    return restored.landing


def _split_into_chunks(lines: DataFrame, lines_per_volume: int) -> DataFrame:
    chunked_lines = lines.withColumn(
        "volume", F.expr(f"line_no div {lines_per_volume}")
    )
    subsequent_chunks = chunked_lines.filter(
        F.col("line_no") >= lines_per_volume
    ).groupBy("file_path", "volume")
    repeated_headers = (
        subsequent_chunks.agg(F.min("line_no").alias("first_line_no"))
        .join(get_header_lines(lines), "file_path")
        .filter(F.col("header_no") < F.col("first_line_no"))
        .select(
            "file_path",
            "volume",
            F.col("header_no").alias("line_no"),
            F.col("header_text").alias("line_text"),
        )
    )
    return chunked_lines.unionByName(repeated_headers)
