"""Bronze layer: read daily CSV exports with a fixed schema and record the source file of each row.

Exports are nested two folders deep in the landing folder. Fields map to columns by position regardless of the header,
and malformed values become null, so no rows are dropped.

Spark cannot control output file names, so an export ``a/b/c.csv`` may also arrive as part files, each with a header,
in the partition folder ``top=a/sub=b/file=c.csv``.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import date_parts, file_date
from tillbook.schema import HISTORY_SCHEMA, RAW_SCHEMA
from tillbook.sources.files import Folder
from tillbook.sources.tables import create_literal_table

EXPORT_GLOB = "*/*/*.csv"
EXPORT_PATH = r"[^/]+/[^/]+/[^/]*\.csv\z"
PATH_LEVELS = ("top", "sub", "file")
CSV_DIALECT = {"quote": '"', "escape": "\\", "mode": "PERMISSIVE"}
# recursiveFileLookup stops Spark from inferring partition columns from folder names.
_READ_OPTIONS = {"header": True, "recursiveFileLookup": True, **CSV_DIALECT}


def is_export(relative_path: Column) -> Column:
    """Return whether a path relative to the landing folder matches the export pattern used for ingestion."""
    return relative_path.rlike(rf"\A{EXPORT_PATH}")


def read_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the raw columns and ``source_file`` of all exports in ``landing_dir``, which may be a glob pattern.

    Returns an empty DataFrame if the folder has no exports. Raises an error if the folder does not exist.
    """
    folder = Folder(spark, landing_dir)
    if folder.matches() and not folder.matches(EXPORT_GLOB):
        return create_literal_table(spark, [], HISTORY_SCHEMA)
    raw_df = spark.read.options(**_READ_OPTIONS).csv(
        f"{landing_dir}/{EXPORT_GLOB}", RAW_SCHEMA
    )
    return _with_source_file(raw_df, landing_dir)


def stream_exports(
    spark: SparkSession, landing_dir: str, options: Mapping[str, str]
) -> DataFrame:
    """Streaming version of :func:`read_exports`. Additional ``options`` are passed to the file source."""
    reader = spark.readStream.options(**_READ_OPTIONS, **options)
    return _with_source_file(
        reader.csv(f"{landing_dir}/{EXPORT_GLOB}", RAW_SCHEMA), landing_dir
    )


def with_lineage(raw_df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the date parsed from ``source_file``, its date parts, and the ingestion timestamp (default: now)."""
    ingestion_ts = F.current_timestamp() if loaded_at is None else F.lit(loaded_at)
    dated_df = raw_df.withColumn("file_date", file_date(F.col("source_file")))
    return dated_df.withColumns(
        {**date_parts(F.col("file_date")), "ingestion_timestamp": ingestion_ts}
    )


def _with_source_file(raw_df: DataFrame, landing_dir: str) -> DataFrame:
    """Filter to rows from export files and add ``source_file``.

    Spark evaluates the filter and path expression for every row, so they are limited to a single regex.
    """
    uri = F.col("_metadata.file_path")
    depth = sum(
        1
        for part in Folder(raw_df.sparkSession, landing_dir).location.split("/")
        if part
    )
    # The glob also matches files inside any folder whose name ends in ".csv".
    partition_pattern = "".join(
        f"{level}=(?!__HIVE_DEFAULT_PARTITION__/)[^/]+/" for level in PATH_LEVELS
    )
    uri_pattern = (
        rf"\A(?>[^/]+/+){{{depth}}}(?:(?!.*%252F){partition_pattern}|{EXPORT_PATH})"
    )
    exports_df = raw_df.filter(~uri.contains(".csv/") | uri.rlike(uri_pattern))

    partition_path = F.substring_index(F.substring_index(uri, "/", -4), "/", 3)
    for level in PATH_LEVELS:
        partition_path = F.replace(partition_path, F.lit(f"{level}="))
    path = F.when(uri.endswith(".csv"), F.substring_index(uri, "/", -3)).otherwise(
        partition_path
    )
    # Decode twice: the URI encodes the on-disk name, which may itself encode characters that Hadoop cannot list.
    return exports_df.withColumn(
        "source_file",
        F.when(uri.contains("%"), _unescape(_unescape(path))).otherwise(path),
    )


def _unescape(path: Column) -> Column:
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.coalesce(decoded, path)
