"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_passthrough_columns(
    rows: DataFrame, /, *input_cols: str, **derived_cols: Column
) -> DataFrame:
    """Select an operator's working columns, plus all columns of ``rows`` under collision-free aliases."""
    aliases = map(_passthrough_alias, range(len(rows.columns)))
    return rows.select("*", *input_cols, *derived_cols.values()).toDF(
        *aliases, *input_cols, *derived_cols
    )


def restore(
    working_df: DataFrame,
    original_df: DataFrame,
    /,
    *output_cols: str,
    **derived_cols: Column,
) -> DataFrame:
    """Restore the columns of ``original_df`` and append the operator's outputs, replacing columns of the same name."""
    outputs = {**{name: F.col(name) for name in output_cols}, **derived_cols}
    replaced_names = {name.lower() for name in outputs}
    passthrough = [
        (name, F.col(_passthrough_alias(i)))
        for i, name in enumerate(original_df.columns)
        if name.lower() not in replaced_names
    ]
    return working_df.select(
        *(column.alias(name) for name, column in [*passthrough, *outputs.items()])
    )


def _passthrough_alias(position: int) -> str:
    return f"_carried_{position}"
