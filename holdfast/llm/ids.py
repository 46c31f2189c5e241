"""Finding a few rows of a large table by their ids, without moving the others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the filter: 8 MB, however many ids there are.
BITS = 1 << 26


def rows_near_ids(rows: DataFrame, ids: DataFrame, id: str) -> DataFrame:
    """The rows whose `id` is in the table `ids`, and a few others whose ids hash
    alike; a join can tell them apart.  A null counts as 0."""
    place = F.pmod(F.xxhash64(F.coalesce(F.col(id), F.lit(0)).cast("long")), F.lit(BITS)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    asked = ids.select(part.alias("_part"), bit.alias("_bit")).repartition("_part")
    bits = asked.groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    found = rows.withColumns({"_part": part, "_bit": bit.cast("int")}).join(F.broadcast(bits), "_part")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return found.where(F.getbit(byte, F.col("_bit") % 8) == 1).select(rows.columns)
