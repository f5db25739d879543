"""A table of bits that tells tasks which 64-bit keys may belong to a set: always yes for members, seldom for others.

Its size has a fixed bound, so it can be sent to every task however large the set is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def empty_table(keys: int, most_bits: int) -> np.ndarray:
    """Room for about so many keys: a power of two of bits, up to 2**``most_bits``."""
    return np.zeros(1 << max(2, min(int(keys).bit_length(), most_bits) - 3), dtype=np.uint8)


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the table has each key's bit set."""
    at = keys & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


def with_bits(bits: np.ndarray, keys: DataFrame) -> np.ndarray:
    """A copy of the table with the bits of further keys, from column ``key``.

    Tasks put the bits together; what reaches the driver is at most the table itself.
    """
    slot = F.col("key").bitwiseAND(8 * len(bits) - 1)
    cells = keys.groupBy(F.shiftright(slot, 5).cast("int").alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(31).cast("int"))).alias("bits")).toArrow()
    bits = bits.copy()
    bits.view("<u4")[cells["cell"].to_numpy()] |= cells["bits"].to_numpy().astype(np.uint32)
    return bits
