"""A fixed fifth of all ids is held out from training, whatever the table's size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """Whether crc32 of the id, as text, is divisible by 5; a null id is held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(True))
