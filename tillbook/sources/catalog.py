"""Register ``layer.table`` views in the session catalog over the published files of one warehouse."""

import threading
from collections.abc import Callable, Collection, Mapping
from typing import Protocol

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillbook.sources.files import Folder

_registration_lock = threading.Lock()
# Maps each application id to its registered warehouse location and view names.
_registered_tables: dict[str, tuple[str, set[str]]] = {}


class StoredTable(Protocol):
    schema: dict
    folders: list[str]


def serve(
    spark: SparkSession,
    root: Folder,
    get_published_tables: Callable[[], Mapping[str, StoredTable]],
    names: Collection[str] | None,
) -> None:
    """Refresh the named views, or all if ``names`` is None. Views for another warehouse are replaced or dropped."""
    with _registration_lock:
        tables = get_published_tables()
        app_id = spark.sparkContext.applicationId
        location, registered_views = _registered_tables.get(app_id, (None, set()))
        for name in registered_views - tables.keys():
            spark.sql(f"DROP VIEW IF EXISTS {name}")
        for name in tables if names is None or location != root.location else names:
            layer = name.partition(".")[0]
            # Give the database its own empty directory so that dropping it cannot delete table data.
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {root.path(f'_catalog/{layer}')!r}"
            )
            # Prefer ALTER VIEW, because replacing a view briefly leaves it missing for concurrent readers.
            ddl_command = (
                "ALTER VIEW"
                if name in registered_views and spark.catalog.tableExists(name)
                else "CREATE OR REPLACE VIEW"
            )
            spark.sql(
                f"{ddl_command} {name} AS {_build_select_sql(root, tables[name])}"
            )
        _registered_tables[app_id] = root.location, set(tables)


def _build_select_sql(root: Folder, table: StoredTable) -> str:
    schema = StructType.fromJson(table.schema)
    if not table.folders:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    path_glob = root.path(f"{{{','.join(table.folders)}}}")
    return f"SELECT {', '.join(f'`{name}`' for name in schema.names)} FROM parquet.`{path_glob}`"
