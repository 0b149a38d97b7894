"""Mapping specs: the declarative definition of a model.

Specs are maintained by hand, so the classes accept unvalidated input and :meth:`ModelSpec.faults` reports all
validation errors at once. All expressions, filters and conditions are Spark SQL.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import StringType, StructField, StructType

from zonewright.errors import SchemaError, SpecError
from zonewright.functions.casts import parse_spark_type
from zonewright.functions.merge_rules import PrecedenceTier
from zonewright.functions.names import clean_name, find_duplicate_names
from zonewright.operators.audit import Audit
from zonewright.operators.changes import CHANGE_TYPE
from zonewright.operators.mapping import SOURCE_RECORD_KEY, TargetColumn

SANITIZED, CONFORMED = "sanitized", "conformed"
TABLE = "table"
INCREMENTAL = "incremental"
VIEW = "view"
GROUP_BY, MAX, MIN = "group by", "max", "min"
THIS = "this"

# Supported join keywords, mapped to Spark join types.
JOIN_TYPES = {
    "join": "inner",
    "inner join": "inner",
    "left join": "left",
    "left outer join": "left",
}

_COMMENT_OR_STRING_PATTERN = re.compile(
    r"--[^\n]*|/\*.*?\*/|'(?:\\.|[^'\\])*'", re.DOTALL
)
_INNERMOST_PARENS_PATTERN = re.compile(r"\([^()]*\)")


def _normalize_keyword(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def extract_cte_names(definition: str) -> list[str]:
    """Return the lowercase top-level CTE names in a comma-separated list of ``name AS (SELECT ...)``."""
    sql = _COMMENT_OR_STRING_PATTERN.sub(" ", definition)
    while (stripped_sql := _INNERMOST_PARENS_PATTERN.sub(" ", sql)) != sql:
        sql = stripped_sql
    return [part.split()[0].lower() for part in sql.split(",") if part.strip()]


@dataclass(frozen=True)
class Input:
    """An aliased source table or model. Its filter is applied before any join, in every branch that uses it.

    The table name ``this`` refers to the model's own stored rows and is empty on the first run.
    """

    alias: str
    table: str
    filter: str | None = None


@dataclass(frozen=True)
class HighWaterMark:
    """A high-water mark that limits a branch to driving rows whose ``column`` is strictly greater than the mark.

    The mark is the maximum ``stored_as`` value among the model's stored rows that match ``filter``. Filter on the
    branch's own source system, or a system with newer data will advance the mark and cause rows to be skipped.
    """

    column: str
    stored_as: str
    filter: str | None = None


@dataclass(frozen=True)
class Join:
    """A join to an input or derived relation, referenced as ``alias``.

    Disable ``hot_keys`` when the join key cannot be skewed on any value, including null, such as when joining on
    the driving table's own ID. This avoids the shuffles needed to split hot keys.
    """

    relation: str
    alias: str
    condition: str | None
    type: str | None = "LEFT JOIN"
    hot_keys: bool = True

    @property
    def how(self) -> str | None:
        """The Spark join type, or None if the type is unsupported."""
        return JOIN_TYPES.get(_normalize_keyword(self.type))


@dataclass(frozen=True)
class Branch:
    """One source of a model's rows: a driving relation, its joins, and the source system whose mappings apply.

    In a conformed model, rows from the ``existing`` relation are overlaid on driving rows with the same key before
    precedence rules are applied. For a driving relation ``x``, it defaults to ``x_existing`` if that is defined.
    """

    name: str
    system: str
    relation: str
    joins: Sequence[Join] = ()
    mark: HighWaterMark | None = None
    existing: str | None = None

    @property
    def driving(self) -> str:
        """The lookup key for this branch's driving rows in the model's relations."""
        return (
            f"{self.relation} above {self.mark}" if self.mark else self.relation.lower()
        )


@dataclass(frozen=True)
class ColumnMapping:
    """A target column and its expression for each source system that populates it.

    ``merge_rule`` applies only in the conformed zone. It is ``group by``, ``max``, ``min``, or a JSON list of
    tiers with ``precedence``, ``comparison_column``, ``comparison_value`` and optionally ``operator``. In a
    merged model, a column without a rule must use a constant or an aggregate expression.
    """

    target: str
    ordinal: int
    data_type: str
    expressions: Mapping[str, str] = field(default_factory=dict)
    merge_rule: str | None = None

    @property
    def name(self) -> str:
        """The normalized column name used in storage."""
        return clean_name(self.target)

    def rule(self) -> str | list[PrecedenceTier] | None:
        """Parse the merge rule into a keyword or precedence tiers, or None if blank. Raise ValueError if invalid.

        Tier values are kept as strings, which Spark casts to the type of the comparison column.
        """
        keyword = _normalize_keyword(self.merge_rule)
        if keyword in ("", GROUP_BY, MAX, MIN):
            return keyword or None
        if not keyword.startswith("["):
            raise ValueError(f"unknown merge rule {self.merge_rule!r}")
        try:
            tiers = [
                PrecedenceTier(
                    item["comparison_column"].strip(),
                    str(item["comparison_value"]),
                    (item.get("operator") or MAX).strip(),
                    float(item["precedence"]),
                )
                for item in json.loads(self.merge_rule)
            ]
        except (ValueError, KeyError, TypeError, AttributeError) as error:
            raise ValueError(
                f"unparsable merge rule ({type(error).__name__}: {error})"
            ) from error
        if not tiers:
            raise ValueError("the merge rule has no tiers")
        return tiers


@dataclass(frozen=True)
class ModelSpec:
    """A model definition. Branches are mapped to the target columns, unioned, audited and stored by ``primary_key``.

    The ``sanitized`` zone generates a surrogate key, the ``conformed`` zone applies merge rules to each branch, and
    other zones do neither. ``derived`` contains CTEs over the inputs, written as ``name AS (SELECT ...)``.
    A ``view`` has no audit columns. ``unreadable`` holds the error message if the spec file could not be read.
    """

    name: str
    zone: str
    primary_key: str
    inputs: Sequence[Input]
    branches: Sequence[Branch]
    columns: Sequence[ColumnMapping]
    derived: Sequence[str] = ()
    materialization: str = TABLE
    unreadable: str | None = None

    @classmethod
    def from_dict(cls, spec: Mapping[str, Any]) -> ModelSpec:
        """Build a spec from a dictionary with matching field names, such as parsed JSON or YAML."""

        def parse_column(ordinal: int, item: Mapping[str, Any]) -> ColumnMapping:
            rule = item.get("merge_rule")
            rule_text = json.dumps(rule) if isinstance(rule, list) else rule
            return ColumnMapping(
                **{"ordinal": ordinal, **item, "merge_rule": rule_text}
            )

        def parse_branch(item: Mapping[str, Any]) -> Branch:
            joins = [
                Join(**{"alias": join.get("relation"), **join})
                for join in item.get("joins", ())
            ]
            return Branch(
                **{
                    **item,
                    "joins": joins,
                    "mark": HighWaterMark(**item["mark"]) if item.get("mark") else None,
                }
            )

        try:
            parsed_fields = {
                "inputs": [Input(**item) for item in spec["inputs"]],
                "branches": [parse_branch(item) for item in spec["branches"]],
                "columns": [
                    parse_column(ordinal, item)
                    for ordinal, item in enumerate(spec["columns"], start=1)
                ],
            }
            return cls(**{**spec, **parsed_fields})
        except (KeyError, TypeError) as error:
            raise SpecError(
                spec.get("name", "without a name"),
                [f"missing or unknown field: {error}"],
            ) from error

    @property
    def key(self) -> str:
        """The normalized name of the primary key column."""
        return clean_name(self.primary_key)

    @property
    def generates_key(self) -> bool:
        """Whether the model generates a surrogate key."""
        return _normalize_keyword(self.zone) == SANITIZED

    @property
    def merges(self) -> bool:
        """Whether the branches are aggregated using merge rules."""
        return _normalize_keyword(self.zone) == CONFORMED and any(
            _normalize_keyword(column.merge_rule) for column in self.columns
        )

    @property
    def stored_as(self) -> str:
        """The normalized materialization: ``table``, ``incremental`` or ``view``."""
        return _normalize_keyword(self.materialization)

    @property
    def audit(self) -> Audit:
        """The audit columns for the model's zone."""
        return Audit(clean_name(self.zone.strip()))

    @property
    def contract(self) -> list[TargetColumn]:
        """The target columns with their normalized names, types and ordinals."""
        return [
            TargetColumn(column.name, column.data_type, column.ordinal)
            for column in self.columns
        ]

    @property
    def table_names(self) -> list[str]:
        """The names of the upstream tables and models, excluding ``this``."""
        return [
            name
            for name in dict.fromkeys(source.table for source in self.inputs)
            if name != THIS
        ]

    @property
    def derived_names(self) -> list[str]:
        """The lowercase CTE names defined in ``derived``."""
        return [
            name
            for definition in self.derived
            for name in extract_cte_names(definition)
        ]

    def declared_schema(self) -> StructType:
        """Return the model's declared output schema, on a best-effort basis if the spec is invalid."""
        fields = {self.key: StringType()} if self.generates_key else {}
        audit_columns = [] if self.stored_as == VIEW else self.audit.contract
        for column in sorted(
            self.contract + audit_columns, key=lambda column: column.ordinal
        ):
            try:
                fields.setdefault(column.name, parse_spark_type(column.data_type))
            except SchemaError:
                fields.setdefault(column.name, StringType())
        return StructType(
            [StructField(name, data_type) for name, data_type in fields.items()]
        )

    def faults(self) -> list[str]:
        """Return all validation errors that can be detected without reading a table."""
        if self.unreadable:
            return [self.unreadable]
        return [
            *self._source_faults(),
            *self._branch_faults(),
            *self._column_faults(),
            *self._rule_faults(),
        ]

    def validate(self) -> None:
        """Raise :class:`SpecError` if the spec has validation errors."""
        if errors := self.faults():
            raise SpecError(self.name, errors)

    def _source_faults(self) -> Iterator[str]:
        if self.stored_as not in (TABLE, INCREMENTAL, VIEW):
            yield f"unknown materialization {self.materialization!r}"
        if not self.branches or not self.table_names:
            yield "there is no source branch that reads a table"
        aliases = [source.alias.lower() for source in dict.fromkeys(self.inputs)]
        for alias in find_duplicate_names(aliases + self.derived_names):
            yield f"alias {alias} has conflicting definitions"

    def _branch_faults(self) -> Iterator[str]:
        defined_relations = {source.alias.lower() for source in self.inputs} | set(
            self.derived_names
        )
        for branch in self.branches:
            if not any(
                column.expressions.get(branch.system) for column in self.columns
            ):
                yield f"branch {branch.name}: no column is mapped for system {branch.system}"
            if branch.mark and not (branch.mark.column and branch.mark.stored_as):
                yield f"branch {branch.name}: a mark needs both a source and a target column"
            references = [
                branch.relation,
                branch.existing or branch.relation,
                *[join.relation for join in branch.joins],
            ]
            for relation in dict.fromkeys(references):
                if relation.lower() not in defined_relations:
                    yield f"branch {branch.name}: {relation!r} is neither an input nor a derived relation"
            for join in branch.joins:
                if not join.how:
                    yield f"branch {branch.name}: unknown join type {join.type!r} for {join.alias}"
                if not _normalize_keyword(join.condition):
                    yield f"branch {branch.name}: the join to {join.alias} has no condition"

    def _column_faults(self) -> Iterator[str]:
        mapped_names = [column.name for column in self.columns]
        reserved_names = [
            CHANGE_TYPE,
            *[column.name for column in self.audit.contract],
            *[self.key] * self.generates_key,
        ]
        for name in find_duplicate_names(mapped_names + reserved_names):
            yield f"several columns are called {name} once their names are cleaned"
        for name in SOURCE_RECORD_KEY if self.generates_key else [self.key]:
            if name not in mapped_names:
                yield f"the key needs a column {name}"
        for column in self.columns:
            try:
                parse_spark_type(column.data_type)
            except SchemaError as error:
                yield f"column {column.name}: {error}"

    def _rule_faults(self) -> Iterator[str]:
        if not self.merges:
            return
        if GROUP_BY not in [
            _normalize_keyword(column.merge_rule) for column in self.columns
        ]:
            yield "merge rules need at least one 'group by' column"
        for column in self.columns:
            try:
                column.rule()
            except ValueError as error:
                yield f"column {column.name}: {error}"
