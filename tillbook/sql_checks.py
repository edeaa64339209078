"""DuckDB reference SQL for each query, used to validate Spark results on data that fits on one machine.

Each statement is stored in ``sql/<name>.sql`` next to the code it validates and reads the input tables by name.
``{name}`` includes another statement. ``{raw}`` is a placeholder for the raw source, which defaults to ``history``;
``{name:source}`` includes a statement with a different raw source.
"""

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)(?::([a-z_]+))?\}")


def list_statement_names() -> Collection[str]:
    return _find_sql_files().keys()


def statement(name: str) -> str:
    """Render the full SQL for a statement, defining each included statement once as a CTE."""
    ctes: dict[str, str] = {}

    def resolve(include_name: str, source: str) -> str:
        include_name = source if include_name == "raw" else include_name
        alias = f"{include_name}_of_{source}"
        if alias not in ctes:
            template = _find_sql_files()[include_name].read_text("utf-8")
            ctes[alias] = INCLUDE_PATTERN.sub(
                lambda match: f"({resolve(match[1], match[2] or source)})", template
            )
        return f"SELECT * FROM {alias}"

    final_select = resolve(name, "history")
    return (
        "WITH "
        + ", ".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\n{final_select}"
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
