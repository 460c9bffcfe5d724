"""Integer bitsets stored as 64-bit words: group by `word_index` and aggregate with `bit_or(bit_mask(...))`."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(value: Column) -> Column:
    """Return the index of the 64-bit word containing the bit for `value`, aliased as `word`."""
    return F.shiftright(value, 6).alias("word")


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only the bit for `value` set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
