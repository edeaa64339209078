import pyarrow.parquet as pq
import pytest

from tests.rows import to_arrow_table, add_row_numbers, slip, write_tables
from tillbook.cli import main
from tillbook.schema import BACKLOG_SCHEMA

pytestmark = pytest.mark.usefixtures("spark")


def test_run_writes_listed_query_to_output_directory(small_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "dim_transaction_type" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "dim_transaction_type",
                "--data",
                small_data,
                "--output",
                str(tmp_path / "types"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "types").num_rows == 3
    with pytest.raises(SystemExit, match="no query named nothing"):
        main(["run", "nothing", "--data", small_data])


def test_quality_gate_failure_exits_nonzero_and_logs_violated_rules(
    tmp_path, caplog, capsys
):
    (tmp_path / "landing/2024/03").mkdir(parents=True)
    (tmp_path / "landing/2024/03/day.csv").write_text("header\n1,send\n")
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert (
        main(
            [
                "stream",
                "bronze_ingest",
                "--feed",
                str(tmp_path / "landing"),
                *warehouse_args,
            ]
        )
        == 0
    )
    assert main(["resume", *warehouse_args]) == 1
    assert "valid_phone (1 rows)" in caplog.text
    assert main(["status", *warehouse_args]) == 0
    assert capsys.readouterr().out.count("published") == 1


def test_streamed_tables_can_be_queried_in_sql(tmp_path, capsys):
    (tmp_path / "feed").mkdir()
    slips = add_row_numbers([slip(1), slip(2, commission=None)], "entry_id")
    pq.write_table(
        to_arrow_table(slips, BACKLOG_SCHEMA), tmp_path / "feed/slips.parquet"
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert (
        main(
            [
                "stream",
                "slip_routing",
                "--feed",
                str(tmp_path / "feed"),
                *warehouse_args,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "sql",
                "SELECT broken_rules FROM backlog.quarantined_slips",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert "commission_positive" in capsys.readouterr().out


def test_corrections_are_reported_only_on_first_run(tmp_path):
    corrections = add_row_numbers([slip(1, amount=600)], "correction_id")
    write_tables(
        tmp_path, wallet_transactions=[slip(1)], transaction_corrections=corrections
    )
    path_args = ["--data", str(tmp_path), "--warehouse", str(tmp_path / "warehouse")]
    assert main(["open-books", *path_args]) == 0
    for output, profit_changes in ((tmp_path / "first", [5]), (tmp_path / "again", [])):
        assert main(["correct", *path_args, "--output", str(output)]) == 0
        assert pq.read_table(output)["profit_change"].to_pylist() == profit_changes
