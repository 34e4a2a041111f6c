"""Picks the rows of a large table whose ids are in a set, before the table is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Masks of 64 bits in a filter: some 6 MB to broadcast, however many ids there are.
MASKS = 1 << 18


def _place(ids: Column) -> tuple[Column, Column]:
    """The mask and the bit that stand for an id."""
    slot = F.pmod(F.xxhash64(ids), F.lit(64 * MASKS))
    return F.floor(slot / 64), (slot % 64).cast("int")


def split_by_ids(frame: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``frame`` in two parts: rows whose ``column`` may be among ``ids`` (one column), and rows where it surely isn't.

    An id outside the set passes as a member if it shares a bit with one inside, so a join has to
    follow. Beyond some ten million ids most rows pass: the join is then as large as without
    the filter, and its result is the same. Null ids are in no set.
    """
    mask, bit = _place(ids[ids.columns[0]])
    masks = ids.where(ids[ids.columns[0]].isNotNull()).select(mask.alias("_mask"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    masks = F.broadcast(masks.groupBy("_mask").agg(F.bit_or("_bit").alias("_bits")))
    mask, bit = _place(frame[column])
    among = (mask == masks["_mask"]) & (F.getbit(masks["_bits"], bit) == 1)
    return frame.join(masks, among, "left_semi"), frame.join(masks, among, "left_anti")
