"""Binary bitmaps of small integers, in the ``bitmap_construct_agg`` layout (least significant bit first)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of the bitmaps produced by Spark's bitmap_construct_agg.
PAGE_BITS = 1 << 15
PAGE_BYTES = PAGE_BITS // 8


def has_bit(bitmap: Column, position: Column) -> Column:
    """Return whether the bit at ``position`` is set; null or false beyond the end of the bitmap."""
    byte = F.conv(
        F.hex(F.substring(bitmap, F.shiftright(position, 3).cast("int") + 1, 1)), 16, 10
    )
    return F.getbit(byte.cast("int"), position.bitwiseAND(7).cast("int")) == 1
