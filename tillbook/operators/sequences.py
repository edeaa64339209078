"""Skew-tolerant window functions that stay parallel when one key holds most of the rows.

A plain window sends all rows of a key to one task, and adaptive query execution cannot split it. This module
range-partitions rows on ``(keys, order)`` into slices of similar size, using sampled boundaries. Only keys too large
for one task are split across slices. Windows run per key and slice, and a summary of the preceding slices (their
count, sum, maximum or last rows) is carried forward into each later one.

The rows are shuffled once. Only split keys need a summary, so there are fewer than ``2 * MAX_SLICES`` summary rows
regardless of input size. The sample affects the balance of the slices, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.cuts import Cuts, rows_per_slice, spread
from tillbook.operators.joins import join_null_safe
from tillbook.sources.scratch import materialize, materialize_counted

_SLICE = "_slice"
_PLACE = "_place"
_COPY = "_copy"
_SUMMARY = "_summary"
_CARRY = "_carry"


@dataclass(frozen=True)
class Sequences:
    """Builds window columns over rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    Null is treated as a regular key, and without keys all rows form one sequence. Ties in ``order`` are broken
    arbitrarily, so tied rows should be equal in every column that the window expressions read.
    """

    _sliced: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _cuts: Cuts
    # For large inputs, the same rows repartitioned across enough tasks. Summaries read ``_sliced`` to skip that shuffle.
    _spread: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        count: int | None = None,
    ) -> "Sequences":
        """Build from a DataFrame that is cheap to rescan, such as a stored table. Pass its row ``count`` if known."""
        count = df.count() if count is None else count
        boundaries = Cuts.sample(df, [*keys, *order], count)
        if boundaries.has_ties:
            # Add a random tiebreaker, materialized so that it is stable across scans.
            df = materialize(df.withColumn(_COPY, F.rand()))
            order = [*order, _COPY]
            boundaries = Cuts.sample(df, [*keys, *order], count)
        if not boundaries.positions and not keys:
            # One task can sort these rows, but they may be filtered from a large table, so keep the scan parallel.
            df = df.repartition(1)
        return cls._cut(df, keys, order, boundaries.of_large_keys(keys, count), count)

    @classmethod
    def _cut(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        boundaries: Cuts,
        count: int,
    ) -> "Sequences":
        row_number = F.row_number().over(
            Window.partitionBy(*keys, _SLICE).orderBy(*order)
        )
        sliced_df = boundaries.with_slice(
            df, _SLICE, boundaries.falls_on(keys) if boundaries.positions else None
        )
        partition_cols = [*keys, _SLICE] if boundaries.positions else keys
        is_large = count > rows_per_slice(df.sparkSession)
        repartitioned_df = (
            spread(sliced_df, partition_cols, count).withColumn(_PLACE, row_number)
            if is_large and partition_cols
            else None
        )
        return cls(
            sliced_df.withColumn(_PLACE, row_number),
            tuple(keys),
            tuple(order),
            boundaries,
            repartitioned_df,
        )

    @classmethod
    def of_computed(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Build from a DataFrame that is expensive to compute, materializing it first."""
        materialized_df, count = materialize_counted(df)
        if keys or count > rows_per_slice(df.sparkSession):
            return cls.of(materialized_df, keys, order, count)
        # A materialized sequence that fits in one slice needs no shuffle.
        return cls._cut(
            materialized_df.coalesce(1),
            keys,
            order,
            Cuts.sample(materialized_df, order, count),
            count,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        return (self._sliced if self._spread is None else self._spread).drop(
            _SLICE, _PLACE, _COPY
        )

    def with_row_number(self, name: str) -> "Sequences":
        """Add a bigint row number that starts at 1 within each sequence."""
        return self._accumulate(
            name, F.col(_PLACE).cast("bigint"), F.count("*"), F.sum, _add_null_safe
        )

    def with_running_sum(self, name: str, value: Column) -> "Sequences":
        """Add the running sum of ``value`` up to and including each row, ignoring nulls."""
        return self._accumulate(
            name, F.sum(value).over(self._so_far), F.sum(value), F.sum, _add_null_safe
        )

    def with_running_max(self, name: str, value: Column) -> "Sequences":
        """Add the running maximum of ``value`` up to and including each row, ignoring nulls."""
        return self._accumulate(
            name, F.max(value).over(self._so_far), F.max(value), F.max, F.greatest
        )

    def with_previous(
        self, value: Column, *names: str, settled_by: Sequence[str] = ()
    ) -> "Sequences":
        """Add lags of ``value``: lag 1 under the first name, lag 2 under the second, and so on.

        If a prefix of the sort columns determines ``value``, pass it as ``settled_by`` to find the last rows of each
        slice by sorting on that prefix alone.
        """
        offsets = {name: offset for offset, name in enumerate(names, 1)}
        window = self._window
        lags = {
            name: F.lag(value, offset).over(window) for name, offset in offsets.items()
        }
        # Recompute the row number here so that one window operator produces both it and the lags.
        lagged = self._then(
            lambda df: df.withColumns({**lags, _PLACE: F.row_number().over(window)})
        )
        if not self._cuts.positions:
            return lagged

        max_lag = len(names)
        descending_window = Window.partitionBy(*self._keys, _SLICE).orderBy(
            *map(F.desc, settled_by or self._order)
        )
        slice_tails = (
            self._rows_of_cut_keys()
            .select(
                *self._keys,
                _SLICE,
                F.row_number().over(descending_window).alias("_back"),
                value.alias("_value"),
            )
            .filter(F.col("_back") <= max_lag)
            .groupBy(*self._keys, _SLICE)
            .agg(
                F.sort_array(F.collect_list(F.struct("_back", "_value")), asc=False)[
                    "_value"
                ].alias(_SUMMARY)
            )
        )
        # Every summarized slice is non-empty, so the last ``max_lag`` slices contain the last ``max_lag`` rows.
        carry = F.flatten(
            F.collect_list(_SUMMARY).over(self._across_slices.rowsBetween(-max_lag, -1))
        )
        row_number = F.col(_PLACE)
        filled_lags = {
            name: F.when(row_number > offset, F.col(name)).otherwise(
                F.try_element_at(_CARRY, row_number - offset - 1)
            )
            for name, offset in offsets.items()
        }
        return lagged._with_carry(slice_tails.withColumn(_CARRY, carry), filled_lags)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)

    @property
    def _so_far(self) -> WindowSpec:
        return self._window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(_SLICE)

    def _accumulate(
        self,
        name: str,
        window_expr: Column,
        summary_expr: Column,
        merge_summaries: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "Sequences":
        partial_result = self._then(lambda df: df.withColumn(name, window_expr))
        if not self._cuts.positions:
            return partial_result
        summaries = (
            self._rows_of_cut_keys()
            .groupBy(*self._keys, _SLICE)
            .agg(summary_expr.alias(_SUMMARY))
        )
        carry = merge_summaries(_SUMMARY).over(
            self._across_slices.rowsBetween(Window.unboundedPreceding, -1)
        )
        combined = combine(F.col(name), F.col(_CARRY)).cast(
            partial_result._sliced.schema.toNullable()[name].dataType
        )
        return partial_result._with_carry(
            summaries.withColumn(_CARRY, carry), {name: combined}
        )

    def _rows_of_cut_keys(self) -> DataFrame:
        if not self._keys:
            return self._sliced
        if (is_split_key := self._cuts.falls_on(self._keys)) is not None:
            return self._sliced.filter(is_split_key)
        split_keys = F.broadcast(self._cuts.as_rows().select(*self._keys))
        return join_null_safe(self._sliced, split_keys, self._keys, "left_semi")

    def _with_carry(
        self, summaries: DataFrame, columns: dict[str, Column]
    ) -> "Sequences":
        carry_df = F.broadcast(materialize(summaries.drop(_SUMMARY)))
        join_keys = [*self._keys, _SLICE]
        return self._then(
            lambda df: join_null_safe(df, carry_df, join_keys, "left")
            .withColumns(columns)
            .drop(_CARRY)
        )

    def _then(self, transform: Callable[[DataFrame], DataFrame]) -> "Sequences":
        return replace(
            self,
            _sliced=transform(self._sliced),
            _spread=None if self._spread is None else transform(self._spread),
        )


def _add_null_safe(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
