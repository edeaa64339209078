"""Compaction and orphan folder detection for warehouse tables updated by streams and corrections."""

from collections.abc import Iterator
from dataclasses import replace

from tillbook.sources.warehouse import PARTITION_COLUMN, Warehouse


def compact_table(warehouse: Warehouse, name: str) -> None:
    """Compact a table to one folder per partition. The version is preserved, so downstream tables stay current."""
    table = warehouse.table(name)
    compacted = warehouse.stage(name, warehouse.open(table), table.partitioning)
    warehouse.publish(replace(table, folders=compacted.folders))


def find_unreferenced_folders(warehouse: Warehouse) -> Iterator[str]:
    """Yield the paths of version and partition folders that the latest release does not reference.

    A running job may still be reading them or about to publish them, so only delete folders older than any such job.
    """
    release = warehouse.release()
    root = warehouse.folder
    referenced = {
        folder
        for table in (*release.tables.values(), *release.drafts.values())
        for folder in table.folders
    }
    partitioned_versions = {
        folder.partition(f"/{PARTITION_COLUMN}=")[0] for folder in referenced
    } - referenced

    def list_children(*folders: str) -> list[str]:
        return [
            f"{folder}/{name}".lstrip("/")
            for folder in folders
            for name in root.names(folder)
            if name[0] != "_"
        ]

    for version_dir in list_children(*list_children(*list_children(""))):
        candidates = (
            list_children(version_dir)
            if version_dir in partitioned_versions
            else [version_dir]
        )
        yield from (
            root.path(candidate)
            for candidate in candidates
            if candidate not in referenced
        )
