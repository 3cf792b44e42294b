"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over rows matching ``condition``, returning 0 rather than null if none match."""
    return F.sum(
        when(condition, col(amount) if isinstance(amount, str) else amount).otherwise(0)
    )
