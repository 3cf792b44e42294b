"""Cast raw records to their declared types and split them into valid and rejected rows, without shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull

from lakeconform.declarations import REJECT_REASON, SNAPSHOT_DATE, Rule, Table
from lakeconform.functions.parsing import quote_sql_string, parse_field
from lakeconform.runtime import require_utc

RAW = "_raw"


def violates_rule(rule: Rule) -> Column:
    """Return a predicate that is true if a typed record fails ``rule``, and false or null if it passes."""
    return expr(f"NOT ({rule.condition})")


def satisfies_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate for typed records that pass all ``rules``. This form lets Spark infer non-null fields."""
    return expr(
        " AND ".join(f"coalesce({rule.condition}, true)" for rule in rules) or "true"
    )


def first_reject_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason for the first rule that a typed record fails, or null if it passes them all."""
    branches = " ".join(
        f"WHEN NOT ({rule.condition}) THEN {quote_sql_string(rule.reason)}"
        for rule in rules
    )
    return expr(f"CASE {branches} END" if rules else "string(NULL)")


def cast_fields(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast the declared fields of every row, keeping their original values in the ``RAW`` struct.

    Other columns pass through. The casts are wrapped in a single-row generator because the optimizer would inline a
    plain projection into each downstream filter, parsing every value twice.
    """
    require_utc(raw_df.sparkSession)
    casts = (
        f"{parse_field(field, raw_df.schema[field.name].dataType)} AS `{field.name}`"
        for field in table.fields
    )
    return raw_df.selectExpr(
        f"inline(array(struct({', '.join(casts)})))",
        *(f"`{name}`" for name in raw_df.columns if name not in table.field_names),
        f"struct({', '.join(f'`{name}`' for name in table.field_names)}) AS {RAW}",
    )


def validate(
    raw_df: DataFrame, table: Table, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Apply ``cast_fields`` and add ``reject_reason`` (null for valid rows). ``rules`` overrides the table's rules."""
    return cast_fields(raw_df, table).withColumn(
        REJECT_REASON, first_reject_reason(table.rules if rules is None else rules)
    )


def with_reject_reason(
    raw_df: DataFrame, table: Table, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Add ``reject_reason`` to every row, leaving the raw values unchanged."""
    original_cols = [
        f"{RAW}.{name}" if name in table.field_names else name
        for name in raw_df.columns
    ]
    return validate(raw_df, table, rules).select(*original_cols, REJECT_REASON)


def get_rejected_rows(
    raw_df: DataFrame, table: Table, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Return the invalid rows, including duplicates, with their raw values and ``reject_reason``."""
    return with_reject_reason(raw_df, table, rules).filter(isnotnull(REJECT_REASON))


def get_valid_rows(raw_df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Return the valid rows with their typed fields, ``snapshot_date`` and any ``extra_cols``."""
    return (
        cast_fields(raw_df, table)
        .filter(satisfies_rules(table.rules))
        .select(*table.field_names, SNAPSHOT_DATE, *extra_cols)
    )
