"""A quick test of whether an id may be in a table, so that other rows need no shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Flags kept, one bit each: 8 MB whatever the table's size.
_FLAGS = 1 << 26


def _place(doc_id: Column) -> Column:
    return F.xxhash64(doc_id.cast("long")).bitwiseAND(_FLAGS - 1)


def may_hold(ids: DataFrame) -> Callable[[Column], Column]:
    """A condition that is true for every id of a table with one column, and for few others.

    A missing id passes.  The more ids there are, the more others pass, so use it to leave
    out rows before an exact join, never in its place.
    """
    # The functions for bitmaps count places from 1.
    place = _place(F.col(ids.columns[0])) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    flags = np.zeros(_FLAGS >> 3, np.uint8)
    for row in parts:
        bits = np.frombuffer(row["bits"], np.uint8)
        at = (row["part"] - 1) * len(bits)
        flags[at:at + len(bits)] = bits

    @F.pandas_udf("boolean")
    def flagged(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((flags[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)
    return lambda doc_id: doc_id.isNull() | flagged(_place(doc_id))
