"""Bounded training samples, and the fixed split into learning and held-out documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: Column) -> Column:
    """One document in five, by a checksum of its id."""
    return F.crc32(id_col.cast("string")) % 5 == 0


def balanced_sample(rows: DataFrame, class_col: str, key_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, picked by a hash of the key; all rows of a smaller class.

    Only the class counts reach the driver, so there should be few classes.
    Rows without a class or key are left out.
    """
    rows = rows.where(F.col(class_col).isNotNull() & F.col(key_col).isNotNull())
    counts = rows.groupBy(class_col).count().collect()
    draw = F.pmod(F.xxhash64(F.col(key_col), F.lit("sample")), F.lit(1 << 30))
    picked = [(F.col(class_col) == name) & (draw < min(1 << 30, (per_class << 30) // n)) for name, n in counts]
    return rows.where(reduce(Column.__or__, picked, F.lit(False)))
