"""A filter of fixed size that spares most rows without a partner the shuffle of a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 8 MB. More members than this only let more rows pass.
FILTER_BITS = 1 << 26


def may_be_in(rows: DataFrame, key: Column, members: DataFrame, member_key: Column) -> DataFrame:
    """`rows` with a column `listed`: false only where no member has the same key.

    Members set the bit of their key's hash in a bitmap, which every task gets. Its size is
    fixed, so it may be broadcast whatever the number of members.
    """

    def bit(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(FILTER_BITS))

    bitmap = members.groupBy(F.bitmap_bucket_number(bit(member_key)).alias("bitmap_bucket"))
    bitmap = bitmap.agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit(member_key))).alias("bitmap_bits"))
    place = F.bitmap_bit_position(bit(key)).cast("int")
    byte = F.conv(F.hex(F.substring("bitmap_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    power = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), place % 8 + 1)
    listed = F.coalesce(byte.bitwiseAND(power) > 0, F.lit(False))
    placed = rows.withColumn("bitmap_bucket", F.bitmap_bucket_number(bit(key)))
    joined = placed.join(F.broadcast(bitmap), "bitmap_bucket", "left")
    return joined.withColumn("listed", listed).drop("bitmap_bucket", "bitmap_bits")
