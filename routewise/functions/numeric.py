"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cases(x: Column) -> Column:
    """Round to two decimals, half to even, by scaling by 100 first.

    Scaling first means 2.125 gives 2.12 and 0.375 gives 0.38. Adding 0.0 turns a
    negative zero into zero.
    """
    return F.rint(x * 100.0) / 100.0 + 0.0
