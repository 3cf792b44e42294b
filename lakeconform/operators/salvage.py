"""Recover rejected rows whose values are known but in a format that the loader does not accept.

Only lossless repairs are applied. Rounded values such as ``2.1e5`` and missing values are never inferred.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    timestamp_millis,
    translate,
    trim,
    try_to_timestamp,
    when,
)

from lakeconform.declarations import REJECT_REASON, Field, Table
from lakeconform.operators.validation import get_valid_rows

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_EPOCH_MILLIS_PATTERN = r"^\d{13}\z"


def recover_rejected_rows(
    rejected_df: DataFrame, table: Table, time_patterns: Sequence[str] = ()
) -> DataFrame:
    """Return quarantined rows that pass all rules after normalisation, typed and with their original ``reject_reason``.

    Integers may have full-width digits, an all-zero fractional part or their declared unit as a suffix. ISO timestamp
    fields may contain epoch milliseconds or match one of ``time_patterns``. The caller supplies these patterns because
    day/month order depends on the source.
    """
    normalised_columns = {}
    for field in table.fields:
        if field.type in ("int", "bigint"):
            normalised_columns[field.name] = _normalise_integer(field)
        elif field.type == "timestamp" and not field.pattern:
            normalised_columns[field.name] = _normalise_timestamp(field, time_patterns)
    return get_valid_rows(
        rejected_df.withColumns(normalised_columns), table, REJECT_REASON
    )


def _normalise_integer(field: Field) -> Column:
    digits = translate(field.name, _FULL_WIDTH_DIGITS, string.digits)
    return regexp_replace(
        digits, rf"^\s*([+-]?\d+)(?:\.0+)? ?(?:{re.escape(field.unit)})?\s*\z", "$1"
    )


def _normalise_timestamp(field: Field, patterns: Sequence[str]) -> Column:
    text = trim(field.name)
    from_epoch = when(
        text.rlike(_EPOCH_MILLIS_PATTERN), timestamp_millis(text.try_cast("bigint"))
    )
    timestamp = coalesce(
        from_epoch, *(try_to_timestamp(text, lit(pattern)) for pattern in patterns)
    )
    return coalesce(timestamp.cast("string"), field.name)
