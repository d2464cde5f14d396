"""Filter wide rows by id, avoiding a shuffle where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.operators.staging import materialize_with_metrics


class IdSet:
    """An exact set of integer ids, stored as a bitmap with one row per 64 consecutive ids.

    The set is broadcast if its measured size is within the session's threshold; otherwise a shuffle join
    is used. Null is never a member.
    """

    def __init__(self, ids: DataFrame, key: str = "doc_id") -> None:
        self._key = key
        id_col = F.col(key).cast("long")
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), id_col.bitwiseAND(63).cast("int")
        )
        blocks = ids.filter(id_col.isNotNull()).groupBy(
            F.shiftright(id_col, 6).alias("block")
        )
        self._blocks = materialize_with_metrics(
            blocks.agg(F.bit_or(bit_mask).alias("bits"))
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        return self._filter(df, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set. Null ids bypass the shuffle to avoid skewing one partition."""
        if self.needs_no_shuffle:
            return self._filter(df, "left_anti")
        has_id = F.col(self._key).isNotNull()
        return self._filter(df.filter(has_id), "left_anti").union(df.filter(~has_id))

    @property
    def needs_no_shuffle(self) -> bool:
        return self._blocks.fits_broadcast

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        blocks = self._blocks.join_side().toDF("block", "bits")
        id_col = df[self._key].cast("long")
        is_set = F.getbit(blocks["bits"], id_col.bitwiseAND(63).cast("int")) == 1
        return df.join(
            blocks, (F.shiftright(id_col, 6) == blocks["block"]) & is_set, how
        )


def left_join_sparse(
    df: DataFrame, lookup_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Left join wide rows to a staged ``lookup_df`` that matches only some of them.

    Unmatched rows bypass the shuffle if the set of lookup ids is small enough to broadcast. Rows with a null
    join key always bypass it.
    """
    lookup_ids = IdSet(lookup_df, key)
    if not lookup_ids.needs_no_shuffle:
        has_id = F.col(key).isNotNull()
        return (
            df.filter(has_id)
            .join(lookup_df, key, "left")
            .unionByName(df.filter(~has_id), allowMissingColumns=True)
        )
    return (
        lookup_ids.keep(df)
        .join(lookup_df, key)
        .unionByName(lookup_ids.drop(df), allowMissingColumns=True)
    )
