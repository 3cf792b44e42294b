"""Table declarations: the single source of truth for each table's schema and validation rules.

The read schema, casts, validation order, deduplication order and schema of every stored layer are all derived from
the declaration, so they cannot drift apart. Declarations are plain values and do not require a SparkSession.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Self

SNAPSHOT_DATE = "snapshot_date"
REJECT_REASON = "reject_reason"
EVENT_DATE = "event_date"
EFFECTIVE_AT = "effective_at"

# The pipeline adds these columns, so their names cannot be used for declared fields.
RESERVED_NAMES = frozenset(
    {
        "ingested_at",
        "source_file",
        "broken_line",
        SNAPSHOT_DATE,
        REJECT_REASON,
        EVENT_DATE,
        EFFECTIVE_AT,
    }
    | {"valid_from", "valid_to", "is_current"}
)


@dataclass(frozen=True)
class Rule:
    """A validation rule: a Spark SQL condition on typed fields, and the reject reason to report when it is false.

    Like a SQL check constraint, a condition that evaluates to null passes.
    """

    reason: str
    condition: str


@dataclass(frozen=True)
class Field:
    """A source field and its target Spark SQL type.

    ``pattern`` is a Spark datetime pattern for sources with non-ISO dates or timestamps. ``unit`` is the unit of
    measurement of a numeric field, such as ``ms``.
    """

    name: str
    type: str
    required: bool = True
    pattern: str | None = None
    unit: str = ""

    @property
    def rules(self) -> tuple[Rule, ...]:
        if not self.required:
            return ()
        return (
            Rule(f"invalid required field: {self.name}", f"`{self.name}` IS NOT NULL"),
        )


@dataclass(frozen=True)
class Measure(Field):
    """A numeric field that must be a finite number within inclusive bounds."""

    minimum: float | None = None
    maximum: float | None = None

    @property
    def parse_rule(self) -> Rule:
        conditions = [f"`{self.name}` IS NOT NULL"] if self.required else []
        if self.type in ("float", "double"):
            conditions.append(f"abs(`{self.name}`) < double('Infinity')")
        return Rule(f"unparseable {self.name}", " AND ".join(conditions) or "true")

    @property
    def range_rule(self) -> Rule:
        bounds = ((">=", self.minimum), ("<=", self.maximum))
        conditions = [
            f"`{self.name}` {comparison} {bound}"
            for comparison, bound in bounds
            if bound is not None
        ]
        return Rule(f"{self.name} out of range", " AND ".join(conditions) or "true")

    @property
    def rules(self) -> tuple[Rule, ...]:
        return self.parse_rule, self.range_rule


@dataclass(frozen=True)
class SortKey:
    """A sort column and direction for ranking duplicates. Null sorts lower than any other value."""

    column: str
    descending: bool


def largest(column: str) -> SortKey:
    return SortKey(column, descending=True)


def smallest(column: str) -> SortKey:
    return SortKey(column, descending=False)


@dataclass(frozen=True, kw_only=True)
class Table:
    """Base class for event feed and dimension declarations.

    ``extra_rules`` are checked after the field-level rules. ``prefer`` ranks rows with the same key for
    deduplication. ``account`` names the field that identifies a person's rows for erasure.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    extra_rules: tuple[Rule, ...] = ()
    prefer: tuple[SortKey, ...] = ()
    account: str | None = None

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"table name {self.name!r} becomes a folder name, and so must be an identifier"
            )
        lowercase_names = [name.lower() for name in self.field_names]
        for name in lowercase_names:
            if (
                not name.isidentifier()
                or name.startswith("_")
                or name in RESERVED_NAMES
                or lowercase_names.count(name) > 1
            ):
                raise ValueError(
                    f"{self.name}: field name {name!r} is reserved, repeated or not an identifier"
                )
        if not self.key or not all(self.field(name).required for name in self.key):
            raise ValueError(f"{self.name}: the key must consist of required fields")
        self._require_declared(
            *(sort_key.column for sort_key in self.prefer),
            *filter(None, [self.account]),
        )

    def _require_declared(self, *names: str) -> None:
        if unknown_fields := [name for name in names if name not in self.field_names]:
            raise ValueError(f"{self.name}: no such field: {', '.join(unknown_fields)}")

    def field(self, name: str) -> Field:
        self._require_declared(name)
        return self.fields[self.field_names.index(name)]

    def with_rule(self, rule: Rule) -> Self:
        """Return a copy with ``rule`` appended. It is checked last, so existing reject reasons do not change."""
        return replace(self, extra_rules=(*self.extra_rules, rule))

    def with_field(self, field: Field) -> Self:
        """Return a copy with ``field`` appended. It must be optional because existing partitions do not have it."""
        if field.required:
            raise ValueError(
                f"{self.name}: a field that is added later must be optional"
            )
        return replace(self, fields=(*self.fields, field))

    @property
    def field_names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def value_names(self) -> tuple[str, ...]:
        """Names of the non-key fields."""
        return tuple(name for name in self.field_names if name not in self.key)

    @property
    def rules(self) -> tuple[Rule, ...]:
        """All validation rules, in evaluation order."""
        return (
            *(rule for field in self.fields for rule in field.rules),
            *self.extra_rules,
        )

    @property
    def winner_order(self) -> tuple[SortKey, ...]:
        """Deduplication order: ``prefer``, then the remaining non-key fields as tie-breakers.

        Only exact duplicates tie, so the result does not depend on input row order.
        """
        preferred_columns = {sort_key.column for sort_key in self.prefer}
        return (
            *self.prefer,
            *(
                smallest(name)
                for name in self.value_names
                if name not in preferred_columns
            ),
        )

    def typed_schema(self, *names: str) -> str:
        """Return the DDL schema for the given fields, or for all fields by default."""
        return ", ".join(
            f"`{name}` {self.field(name).type}" for name in names or self.field_names
        )

    @property
    def source_schema(self) -> str:
        """DDL schema with every field as a string, so malformed values cannot fail the read."""
        return ", ".join(f"`{name}` string" for name in self.field_names)

    @property
    def bronze_schema(self) -> str:
        return f"{self.source_schema}, ingested_at timestamp, source_file string, {SNAPSHOT_DATE} date"


@dataclass(frozen=True, kw_only=True)
class EventFeed(Table):
    """A table whose drops contain new events. ``event_time`` names the event timestamp field."""

    event_time: str

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_declared(self.event_time)

    @property
    def silver_schema(self) -> str:
        return f"{self.typed_schema()}, {EVENT_DATE} date, {SNAPSHOT_DATE} date"


@dataclass(frozen=True, kw_only=True)
class Dimension(Table):
    """A slowly changing dimension with SCD Type 2 history.

    Attributes:
        tracked: fields whose changes create a new version.
        effective_time: fields coalesced, in order, to get a record's effective timestamp.
        carried: fields stored with each version whose changes do not create a new one.
        version_order: carried fields that order and distinguish versions with the same start timestamp.
        full_extract: whether each drop is a full snapshot, in which only the latest record per key is used.
            Otherwise it is a change log, which may contain multiple versions per key.
    """

    tracked: tuple[str, ...]
    effective_time: tuple[str, ...]
    carried: tuple[str, ...] = ()
    version_order: tuple[str, ...] = ()
    full_extract: bool = True

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require_declared(*self.tracked, *self.effective_time, *self.carried)
        if not self.tracked or len(set(self.version_fields)) < len(self.version_fields):
            raise ValueError(
                f"{self.name}: track at least one field, and keep key, tracked and carried apart"
            )
        if not any(self.field(name).required for name in self.effective_time):
            raise ValueError(
                f"{self.name}: the effective time needs a required field to fall back on"
            )
        if not set(self.version_order) <= set(self.carried):
            raise ValueError(f"{self.name}: fields that order versions must be carried")

    @property
    def version_fields(self) -> tuple[str, ...]:
        return (*self.key, *self.tracked, *self.carried)

    @property
    def version_position(self) -> tuple[str, ...]:
        """Columns that identify and order the versions of a key."""
        return ("valid_from", *self.version_order)

    @property
    def winner_order(self) -> tuple[SortKey, ...]:
        return (largest(EFFECTIVE_AT), *super().winner_order)

    @property
    def history_schema(self) -> str:
        validity_ddl = "valid_from timestamp, valid_to timestamp, is_current boolean"
        return f"{self.typed_schema(*self.version_fields)}, {validity_ddl}"
