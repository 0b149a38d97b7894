"""Merge (survivorship) rules: aggregates that select one value per group.

Every rule is a plain aggregate, so any number of rules share one shuffle, and large groups are partially
aggregated in each task before that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonewright.functions.names import as_column


@dataclass(frozen=True)
class PrecedenceTier:
    """A tier that applies ``operator`` to the rows where ``comparison_column`` equals ``comparison_value``."""

    comparison_column: str
    comparison_value: str | int | float | bool
    operator: str = "max"
    precedence: float = 0


def build_tiers(
    column: str, values: Sequence[str], operator: str = "max"
) -> list[PrecedenceTier]:
    """Build one tier per column value. ``values`` is ordered from highest to lowest priority."""
    return [
        PrecedenceTier(column, value, operator, rank)
        for rank, value in enumerate(values, start=1)
    ]


def merge_max(value: Column | str) -> Column:
    """Return the maximum non-null value in the group."""
    return F.max(value)


def merge_min(value: Column | str) -> Column:
    """Return the minimum non-null value in the group."""
    return F.min(value)


def merge_precedence(value: Column | str, tiers: Sequence[PrecedenceTier]) -> Column:
    """Return the first non-null tier aggregate, by ascending precedence and then list order.

    An empty or all-null tier falls through to the next, except for a ``count`` tier, which returns 0.
    Rows that match no tier are ignored.
    """

    def aggregate_tier(tier: PrecedenceTier) -> Column:
        in_tier = F.col(tier.comparison_column) == F.lit(tier.comparison_value)
        return F.call_function(tier.operator, F.when(in_tier, as_column(value)))

    return F.coalesce(
        *[
            aggregate_tier(tier)
            for tier in sorted(tiers, key=lambda tier: tier.precedence)
        ]
    )


def merge_latest(
    value: Column | str,
    order_by: Sequence[Column | str],
    condition: Column | None = None,
) -> Column:
    """Return the value from the latest row by ``order_by`` (nulls lowest), optionally filtered by ``condition``."""
    sort_key = F.struct(*order_by)
    return F.max_by(
        value, sort_key if condition is None else F.when(condition, sort_key)
    )
