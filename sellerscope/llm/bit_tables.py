"""Sets of 64-bit keys as bit tables of one fixed size, small enough for every task.

A table never misses a key that is in its set.  It also knows some that are not, and more of them the larger the set is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a table, as a power of two: 8 MB.
TABLE_BITS = 26


def share_bits(keys: DataFrame) -> Broadcast:
    """The table of all keys in the only column of ``keys``, as bytes."""
    slot = F.shiftrightunsigned(keys.columns[0], 64 - TABLE_BITS) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    table = np.zeros((1 << TABLE_BITS) // 8, "uint8")
    for part, found in keys.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(bits).collect():  # a row for 32768 bits
        table[(part - 1) * 4096 : part * 4096] = np.frombuffer(found, "uint8")
    return keys.sparkSession.sparkContext.broadcast(table)


def in_bits(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the table knows each key (uint64)."""
    slot = keys >> np.uint64(64 - TABLE_BITS)
    return table[(slot >> np.uint64(3)).astype("int64")] >> (slot & np.uint64(7)).astype("uint8") & 1 > 0


def may_be_in(bits: Broadcast, key: Column) -> Column:
    """``in_bits`` for a column of longs."""
    return F.arrow_udf(lambda keys: pa.array(in_bits(bits.value, keys.to_numpy().view("uint64"))), "boolean")(key)
