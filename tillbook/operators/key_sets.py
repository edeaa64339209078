"""Semi-joins and anti-joins of a large table against a key set that avoid shuffling most unmatched rows."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cuts import KeySample
from tillbook.operators.joins import fits_broadcast, lookup
from tillbook.sources.scratch import materialize, materialize_counted

MAX_MASKS = 2**20


class KeySet:
    """A set of join keys, materialized separately so that as many as possible fit in a broadcast.

    For a set too large to broadcast, a Bloom filter is broadcast instead. It rules out most rows before the shuffle
    and the rest are joined, so it affects shuffle size but never the result. Pass DataFrames that are cheap to rescan.
    """

    def __init__(self, keys_df: DataFrame, null_safe: bool = True):
        self._keys, self.size = materialize_counted(keys_df)
        self._null_safe = null_safe
        self.is_small = not self.size or fits_broadcast(self._keys)

    def inside(self, df: DataFrame, sample: KeySample | None = None) -> DataFrame:
        """Return rows whose key is in the set. With a ``sample`` (see :func:`lookup`), ``df`` is scanned only once."""
        return self._join(
            df if self.is_small else self._screened(df, may_match=True),
            "left_semi",
            sample,
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set."""
        if self.is_small:
            return self._join(df, "left_anti") if self.size else df
        candidates_df = self._screened(df, may_match=True)
        return self._screened(df, may_match=False).union(
            self._join(candidates_df, "left_anti")
        )

    def _join(
        self, df: DataFrame, how: str, sample: KeySample | None = None
    ) -> DataFrame:
        return lookup(
            df,
            self._keys,
            self._keys.columns,
            how,
            null_safe=self._null_safe,
            sample=sample,
        )

    def _screened(self, df: DataFrame, may_match: bool) -> DataFrame:
        mask_index, key_bits = self._hashed
        joined_df = df.join(
            F.broadcast(self._masks), mask_index == F.col("_mask_no"), "left"
        )
        return joined_df.filter(
            (F.zeroifnull("_mask").bitwiseAND(key_bits) == key_bits) == may_match
        ).select(df.columns)

    @cached_property
    def _masks(self) -> DataFrame:
        mask_index, key_bits = self._hashed
        return materialize(
            self._keys.groupBy(mask_index.alias("_mask_no")).agg(
                F.bit_or(key_bits).alias("_mask")
            )
        )

    @cached_property
    def _hashed(self) -> tuple[Column, Column]:
        """The index of a key's Bloom filter mask, and the bits that the key sets in it."""
        hash_sql = f"xxhash64({', '.join(f'CAST(`{name}` AS {dtype})' for name, dtype in self._keys.dtypes)})"
        bits_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
            for offset in (40, 46, 52)
        )
        return F.expr(f"pmod({hash_sql}, {min(self.size, MAX_MASKS)})"), F.expr(
            bits_sql
        )
