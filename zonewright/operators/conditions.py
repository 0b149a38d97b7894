"""Detect equality and range predicates in join conditions to avoid nested loop joins.

Detection only affects the join strategy. Spark always applies the full original condition, so an
unrecognised condition returns the same rows, just more slowly.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

_STRING_OR_COMMENT = re.compile(
    r"""('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*")|--[^\n]*|/\*.*?\*/""", re.DOTALL
)
_NESTED = re.compile(
    r"`[^`]*`|\([^()]*\)|\bCASE\b(?:(?!\bCASE\b).)*?\bEND\b", re.IGNORECASE | re.DOTALL
)
_BETWEEN = re.compile(
    r"([\w.]+)\s+BETWEEN\s+([\w.]+)\s+AND\s+([\w.]+)(?=\s*(?:$|\)|AND\b))",
    re.IGNORECASE,
)
_OPEN_ENDED = re.compile(
    r"\(\s*([\w.]+)\s+IS\s+NULL\s+OR\s+([\w.]+\s*<=?\s*\1|\1\s*>=?\s*[\w.]+)\s*\)",
    re.IGNORECASE,
)
_COMPARISON = re.compile(
    r"(?!.*\b(?:NOT|IS|BETWEEN)\b)[^<>=!]+(<=>|==?|[<>]=?)[^<>=!]+",
    re.IGNORECASE | re.DOTALL,
)


class RangePredicate(NamedTuple):
    """SQL expressions for a row's value and the lookup's range bounds. A null upper bound may mean unbounded."""

    value: str
    lower: str
    upper: str


def _parse_comparisons(condition: str) -> Iterator[tuple[str, str, str]]:
    """Yield each AND-ed comparison as ``(left, op, right)``, with ``op`` normalised to ``=``, ``<=>``, ``<`` or ``>``."""
    masked = _STRING_OR_COMMENT.sub(lambda match: "#" * len(match[0]), condition)
    while (
        next_masked := _NESTED.sub(lambda match: "#" * len(match[0]), masked)
    ) != masked:
        masked = next_masked
    if re.search(r"\bOR\b", masked, re.IGNORECASE):
        return
    for conjunct in re.finditer(
        r"(?:^|\bAND\b)((?:(?!\bAND\b).)*)", masked, re.IGNORECASE | re.DOTALL
    ):
        predicate = condition[conjunct.start(1) : conjunct.end(1)].strip()
        if predicate.startswith("(") and not conjunct[1].strip().strip("#"):
            yield from _parse_comparisons(predicate[1:-1])
        elif match := _COMPARISON.fullmatch(masked, *conjunct.span(1)):
            left = condition[match.start() : match.start(1)]
            right = condition[match.end(1) : match.end()]
            yield left.strip(), (
                match[1] if match[1] == "<=>" else match[1][0]
            ), right.strip()


@dataclass(frozen=True)
class JoinCondition:
    """A SQL join condition between a table with ``row_columns`` and a lookup ``alias`` with ``lookup_columns``."""

    sql: str
    alias: str
    row_columns: Collection[str] = ()
    lookup_columns: Collection[str] = ()

    def has_equality(self) -> bool:
        """Return whether the condition includes an equi-join predicate."""
        return any(op in ("=", "<=>") for _, op, _ in self._between_sides())

    def references(self) -> list[tuple[str, str]]:
        """Return the row and lookup join key expressions of each equality, excluding null-safe ones."""
        return [
            (row_key, lookup_key)
            for row_key, op, lookup_key in self._between_sides()
            if op == "="
        ]

    def range(self) -> RangePredicate | None:
        """Return the first predicate that constrains a row value between two lookup bounds, if any."""
        bounds = {(value, op): bound for value, op, bound in self._between_sides()}
        values = [value for value, op in bounds if op == ">" and (value, "<") in bounds]
        return (
            RangePredicate(values[0], bounds[values[0], ">"], bounds[values[0], "<"])
            if values
            else None
        )

    def _between_sides(self) -> Iterator[tuple[str, str, str]]:
        """Yield comparisons between the row and the lookup, normalised to put the row on the left."""
        normalised = _OPEN_ENDED.sub(
            self._closed,
            _STRING_OR_COMMENT.sub(lambda match: match[1] or " ", self.sql),
        )
        for left, op, right in _parse_comparisons(
            _BETWEEN.sub(r"(\1 >= \2 AND \1 <= \3)", normalised)
        ):
            reads_lookup = self._reads_lookup(left), self._reads_lookup(right)
            if reads_lookup == ({False}, {True}):
                yield left, op, right
            elif reads_lookup == ({True}, {False}):
                yield right, {"<": ">", ">": "<"}.get(op, op), left

    def _closed(self, match: re.Match[str]) -> str:
        """Strip the null check from an open-ended lookup bound. Row-side checks stay, as null values have no bin."""
        return f"({match[2]})" if self._reads_lookup(match[1]) == {True} else match[0]

    def _reads_lookup(self, sql: str) -> set[bool]:
        """Return the set of join sides an expression references: True for the lookup, False for the row."""
        column_sides = {
            name.lower(): name in self.lookup_columns
            for name in [*self.row_columns, *self.lookup_columns]
        }
        stripped_sql = _STRING_OR_COMMENT.sub(" ", sql).lower()
        names = re.findall(
            r"(?<![\w.])(`[^`]*`|[a-z_]\w*\b)(\.?)(?!\s*\()", stripped_sql
        )
        sides = {
            (
                name.strip("`") == self.alias.lower()
                if dot
                else column_sides.get(name.strip("`"))
            )
            for name, dot in names
        }
        return sides - {None}
