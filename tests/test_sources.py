from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_rows_equal
from tests.rows import to_arrow_table, export_lines, history, money, slip
from tillbook.layers.queries import ingest_timestamp
from tillbook.schema import EXPORT_LINES_SCHEMA
from tillbook.session import run_concurrently
from tillbook.sources.archive import RestoredExports, restore_exports
from tillbook.sources.exports import read_exports, with_lineage
from tillbook.sources.files import Folder
from tillbook.sources.maintenance import compact_table, find_unreferenced_folders
from tillbook.sources.partitions import MAX_PARTITIONS, Layout, PartitionedTable
from tillbook.sources.scratch import materialize, new_scratch_location, scratch_scope
from tillbook.sources.warehouse import Warehouse


def create_export_lines_df(spark, files):
    return spark.createDataFrame(
        to_arrow_table(export_lines(files), EXPORT_LINES_SCHEMA)
    )


def test_exports_are_read_by_column_position_and_only_at_depth_two(spark, tmp_path):
    csv_text = 'any,header\n3000000000,send,1.005,,"Al, \\"B\\"",,,,,,,TRUE,extra\n\n?,receive,n/a,, Bo ,,,,,,,1\n'
    for path in (
        "2024/03/a.csv",
        "2024/a.csv",
        "2024/03/a.csv.tmp",
        "2024/03/folder.csv/a.csv",
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(csv_text)
    columns = (
        "transaction_id",
        "amount",
        "customer_name",
        "is_cashout_row",
        "source_file",
    )
    exports_df = read_exports(spark, f"{tmp_path}/").select(*columns)
    expected = [
        (3_000_000_000, money("1.01"), 'Al, "B"', True, "2024/03/a.csv"),
        (None, None, " Bo ", None, "2024/03/a.csv"),
    ]
    assert_rows_equal(exports_df.collect(), expected)


def test_ingestion_timestamp_is_constant_per_load_and_defaults_to_now(
    spark, small_data
):
    started_at = datetime.now()
    ((loaded_at,),) = (
        ingest_timestamp(spark, small_data)
        .select("ingestion_timestamp")
        .distinct()
        .collect()
    )
    assert started_at <= loaded_at <= datetime.now()
    assert (
        with_lineage(history(spark, [slip(1)]), loaded_at=started_at)
        .first()
        .ingestion_timestamp
        == started_at
    )


def test_restored_file_matches_archived_text(spark, tmp_path):
    lines = ["header", "", '1,"é, ""x"""', " 2 "]
    restore_exports(
        create_export_lines_df(spark, {"2024/03/a.csv": lines}).repartition(3),
        str(tmp_path),
    )
    (file,) = tmp_path.glob("landing/*/*/*2024/*03/*a.csv/part-*")
    assert file.read_text("utf-8").splitlines() == lines


def test_large_file_is_restored_in_parts_and_read_as_one_source_file(spark, tmp_path):
    lines = ["", "", "", "", "", "header", *map(str, range(20))]
    restored = RestoredExports(
        create_export_lines_df(spark, {"2024/03/a.csv": lines}),
        str(tmp_path),
        lines_per_volume=4,
    )
    restored.land(0)
    assert len(list(tmp_path.glob("landing/**/part-*"))) == 7
    exports_df = read_exports(spark, restored.landing).select(
        "transaction_id", "source_file"
    )
    assert_rows_equal(
        exports_df.collect(), [(txn_id, "2024/03/a.csv") for txn_id in range(20)]
    )


def test_restore_prevents_path_traversal(spark, tmp_path):
    restore_exports(
        create_export_lines_df(spark, {"../../../outside.csv": ["header"]}),
        str(tmp_path / "restore"),
    )
    (file,) = tmp_path.rglob("part-*")
    assert file.is_relative_to(tmp_path / "restore/landing")


def test_publish_is_atomic_and_preserves_reader_snapshots(spark, warehouse):
    snapshot_df = warehouse.store("gold.a", spark.range(1))
    staged = [warehouse.stage(name, spark.range(5)) for name in ("gold.a", "gold.b")]
    reader = Warehouse(spark, warehouse.folder.location)
    assert reader.read("gold.a").count() == 1
    with pytest.raises(LookupError, match="gold.b is not published"):
        reader.read("gold.b")
    warehouse.publish(*staged)
    assert [
        reader.read("gold.a").count(),
        reader.read("gold.b").count(),
        snapshot_df.count(),
    ] == [5, 5, 1]


def test_publish_preserves_concurrent_commit(spark, warehouse, monkeypatch):
    stale_releases = [warehouse.release()]
    Warehouse(spark, warehouse.folder.location).store("gold.theirs", spark.range(1))
    get_latest_release = warehouse.release
    monkeypatch.setattr(
        warehouse,
        "release",
        lambda: stale_releases.pop() if stale_releases else get_latest_release(),
    )
    warehouse.store("gold.ours", spark.range(1))
    assert list(get_latest_release().tables) == ["gold.theirs", "gold.ours"]


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    def make_df(*ids, label):
        return (
            spark.range(100)
            .selectExpr("id AS transaction_id", f"'{label}' AS label")
            .filter(f"id IN {ids}")
        )

    partitioning = Layout(ids_per_partition=10).by_id()
    warehouse.store("live.rows", make_df(1, 2, 11, 21, label="old"), partitioning)
    table = PartitionedTable(warehouse, "live.rows", partitioning)
    merged = table.stage_merge(
        ["transaction_id"],
        make_df(2, 31, label="new"),
        make_df(21, 99, label="").drop("label"),
    )
    assert sorted(warehouse.open(merged).collect()) == [
        (1, "old"),
        (2, "new"),
        (11, "old"),
        (31, "new"),
    ]
    assert set(merged.folders) & set(table.published.folders) == set(
        table.published.folders_of([1])
    )


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(
    spark, warehouse
):
    for _ in range(3):
        warehouse.publish(
            warehouse.appended(warehouse.stage("live.rows", spark.range(4), "id % 2"))
        )
    warehouse.keep_draft(warehouse.stage("gold.draft", spark.range(1)))
    uncompacted = warehouse.table("live.rows")
    assert list(find_unreferenced_folders(warehouse)) == []

    compact_table(warehouse, "live.rows")
    assert len(warehouse.table("live.rows").folders) == 2
    assert_rows_equal(
        warehouse.read("live.rows").collect(), warehouse.open(uncompacted).collect()
    )
    old_versions = {
        warehouse.folder.path(folder.rpartition("/")[0])
        for folder in uncompacted.folders
    }
    assert set(find_unreferenced_folders(warehouse)) == old_versions


def test_landing_folder_may_be_empty_but_must_exist(spark, tmp_path):
    assert read_exports(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_exports(spark, str(tmp_path / "mistyped"))


def test_partition_count_scales_with_row_count_up_to_max():
    assert [
        Layout.for_rows(row_count).partitions for row_count in (0, 10**9, 10**13)
    ] == [1, 100, MAX_PARTITIONS]


def test_published_tables_can_be_queried_by_name_in_sql(spark, warehouse):
    warehouse.store("shop.plain", spark.range(3))
    warehouse.store("shop.split", spark.range(4), "id % 2")
    warehouse.store("shop.empty", spark.range(0), "id % 2")
    sums = [
        spark.sql(f"SELECT sum(id) FROM shop.{name}").first()[0]
        for name in ("plain", "split", "empty")
    ]
    assert sums == [3, 6, None]


def test_catalog_tracks_latest_release_of_active_warehouse(spark, warehouse, tmp_path):
    warehouse.store("shop.plain", spark.range(3))
    warehouse.store("shop.plain", spark.range(2).toDF("renamed"))
    warehouse.stage("shop.plain", spark.range(9))
    Warehouse.temporary(spark).store("shop.plain", spark.range(9))
    assert spark.sql("SELECT sum(renamed) FROM shop.plain").first()[0] == 1
    Warehouse(spark, str(tmp_path / "other")).store("shop.other", spark.range(1))
    assert not spark.catalog.tableExists("shop.plain")


def test_repeated_appends_are_auto_compacted(spark, monkeypatch):
    monkeypatch.setattr("tillbook.sources.warehouse.FOLDERS_PER_MERGE", 3)
    warehouse = Warehouse.temporary(spark)
    for batch in range(10):
        staged = warehouse.stage(
            "live.rows", spark.range(2 * batch, 2 * batch + 2), "id % 2"
        )
        warehouse.publish(warehouse.appended(staged))
    assert len(warehouse.table("live.rows").folders) == 4
    assert sorted(
        row.id for row in warehouse.open(warehouse.table("live.rows"), [1]).collect()
    ) == [*range(1, 20, 2)]


def test_restore_uses_single_rename_regardless_of_file_count(spark, monkeypatch):
    move_calls, original_move = [], Folder.move
    monkeypatch.setattr(
        Folder, "move", lambda *args: move_calls.append(original_move(*args))
    )
    files = {
        f"top=2024/sub=03/file={index}.csv": ["header", str(index)]
        for index in range(5)
    }
    ignored_files = {
        path: ["header", "9"]
        for path in ("a/b/c.csv/d.csv", "a//c.csv", "/b/c.csv", "c.csv")
    }
    exports_df = read_exports(
        spark, restore_exports(create_export_lines_df(spark, files | ignored_files))
    )
    assert (
        sorted(row.source_file for row in exports_df.collect()) == list(files)
        and len(move_calls) == 1
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        file = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()
    assert outer_df.count() == 3


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(
            SimpleNamespace(conf={}, sparkContext=spark_context), "table"
        )
