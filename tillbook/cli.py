"""Command-line interface. See ``python -m tillbook --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.expectations import GateError
from tillbook.plans.refresh import Refresh, refresh_from_landing, refresh_report
from tillbook.plans.restatement import open_books, restate
from tillbook.schema import BACKLOG_SCHEMA, HISTORY_SCHEMA
from tillbook.session import build_session
from tillbook.sources.exports import stream_exports
from tillbook.sources.maintenance import compact_table, find_unreferenced_folders
from tillbook.sources.partitions import Layout
from tillbook.sources.tables import read_corrections, read_history
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.activity import CustomerVisits, HourlyTakings
from tillbook.streaming.intake import BronzeIngest, Deduplication, SlipRouting
from tillbook.streaming.ledger import LedgerRepair, ShiftAlerts, WalletBalances
from tillbook.streaming.runner import FILE_SOURCE_OPTIONS

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "plans",
    "audits",
    "analytics",
    "recovery",
    "models",
    "streaming",
    "layers",
)
SLIP_JOBS = (SlipRouting, ShiftAlerts)
TRANSACTION_JOBS = (
    Deduplication,
    LedgerRepair,
    WalletBalances,
    HourlyTakings,
    CustomerVisits,
)
STREAM_JOBS = {job.name: job for job in (BronzeIngest, *SLIP_JOBS, *TRANSACTION_JOBS)}

ARGUMENTS = {
    "--landing": {
        "required": True,
        "help": "folder with CSV exports two levels below it",
    },
    "--warehouse": {"required": True, "help": "location of the warehouse"},
    "--data": {"required": True, "help": "folder with the Parquet input tables"},
    "--feed": {
        "required": True,
        "help": "folder to watch: CSV exports for bronze_ingest, otherwise Parquet files",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping when caught up"
    },
    "--rows": {
        "type": int,
        "default": 10**9,
        "help": "about how many transactions new tables are laid out for",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "job": {"choices": STREAM_JOBS},
    "name": {"help": "a name that the list command shows"},
    "table": {"help": "a name such as bronze.bronze_transactions"},
    "statement": {"help": "Spark SQL over tables such as gold.dim_branch"},
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"tillbook.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def refresh(landing: str, warehouse: str) -> None:
    """Load the exports and rebuild bronze, silver and gold."""
    refresh_from_landing(build_session(), landing, warehouse)


def resume(warehouse: str) -> None:
    """Build the tables that are not up to date with bronze, after an interrupted refresh or streaming ingestion."""
    Refresh(_open_warehouse(warehouse)).resume()


def gold(warehouse: str) -> None:
    """Rebuild the seven gold tables from the stored ledger."""
    Refresh(_open_warehouse(warehouse)).rebuild_gold()


def status(warehouse: str) -> None:
    """Show each table's refresh status, row count and control total."""
    refresh_report(_open_warehouse(warehouse)).select(
        "table_name", "status", "stored_rows", "control_total"
    ).show(truncate=False)


def start_books(data: str, warehouse: str) -> None:
    """Store the history with its ledger, shifts and star schema so that corrections can be applied."""
    target = _open_warehouse(warehouse)
    history = read_history(target.spark, data)
    open_books(target, history, Layout.for_rows(history.count()), with_star=True)


def correct(data: str, warehouse: str, output: str | None) -> None:
    """Apply corrections to the tables created by open-books and report the shifts that changed."""
    target = _open_warehouse(warehouse)
    _write_or_show(
        restate(target, read_corrections(target.spark, data)).shift_changes(), output
    )


def stream(job: str, feed: str, warehouse: str, every: str | None, rows: int) -> None:
    """Run a streaming job on a watched directory."""
    target = _open_warehouse(warehouse)
    job_class = STREAM_JOBS[job]
    if job_class is BronzeIngest:
        source = stream_exports(target.spark, feed, FILE_SOURCE_OPTIONS)
    else:
        schema = BACKLOG_SCHEMA if job_class in SLIP_JOBS else HISTORY_SCHEMA
        source = (
            target.spark.readStream.schema(schema)
            .options(**FILE_SOURCE_OPTIONS)
            .parquet(feed)
        )
    job_class(target, Layout.for_rows(rows)).start(source, every).awaitTermination()


def compact(table: str, warehouse: str) -> None:
    """Compact the small files left by repeated appends to a table. Stop the job that writes to it first."""
    compact_table(_open_warehouse(warehouse), table)


def unused(warehouse: str) -> None:
    """List the directories that no published table or draft references, for a retention job to remove."""
    for folder in find_unreferenced_folders(_open_warehouse(warehouse)):
        print(folder)


def sql(statement: str, warehouse: str, output: str | None) -> None:
    """Query the published tables."""
    target = _open_warehouse(warehouse)
    target.serve()
    _write_or_show(target.spark.sql(statement), output)


def run(name: str, data: str, output: str | None) -> None:
    """Run a named query on the input tables."""
    query = discover_queries().get(name)
    if query is None:
        raise SystemExit(
            f"there is no query named {name}; the list command shows them all"
        )
    _write_or_show(query(build_session(), data), output)


def list_queries() -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


COMMANDS = {
    "refresh": (refresh, "--landing", "--warehouse"),
    "resume": (resume, "--warehouse"),
    "gold": (gold, "--warehouse"),
    "status": (status, "--warehouse"),
    "open-books": (start_books, "--data", "--warehouse"),
    "correct": (correct, "--data", "--warehouse", "--output"),
    "stream": (stream, "job", "--feed", "--warehouse", "--every", "--rows"),
    "compact": (compact, "table", "--warehouse"),
    "unused": (unused, "--warehouse"),
    "sql": (sql, "statement", "--warehouse", "--output"),
    "run": (run, "name", "--data", "--output"),
    "list": (list_queries,),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a quality gate failed."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Clean, repair, audit and model wallet ledgers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, *arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        options.pop("command")(**options)
    except GateError as error:
        log.error("stopped: %s", error)
        return 1
    return 0


def _open_warehouse(location: str) -> Warehouse:
    return Warehouse(build_session(), location)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)
