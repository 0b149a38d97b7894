"""Estimate source system reliability using only the agreement between duplicate records."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewright.functions.merge_rules import build_tiers
from zonewright.operators.merging import SYSTEM, collect_values_by_system
from zonewright.session import create_small_dataframe

_EM_ITERATIONS = 200
# Probability that two systems report the same value, given that both are incorrect.
_SHARED_ERROR_PROBABILITY = 0.01
_REPORT_SCHEMA = f"""
    attribute string, {SYSTEM} string, precedence int, reliability double, compared long, confirmed long,
    merge_rule string"""

# One entry per system: the 1-based index of the first system with the same value, or 0 if its value is null.
AgreementPattern = tuple[int, ...]


def _count_agreement_patterns(
    records: DataFrame, key: str, attributes: Sequence[str], systems: Sequence[str]
) -> dict[str, dict[AgreementPattern, int]]:
    """Count agreement patterns per attribute, over keys where at least two systems have a value.

    The number of possible patterns depends only on the number of systems.
    """
    values = collect_values_by_system(records, key, attributes, systems).unpivot(
        [], list(attributes), "attribute", "values"
    )
    pattern_col = F.transform(
        "values", lambda value: F.coalesce(F.array_position("values", value), F.lit(0))
    )
    counts = (
        values.filter(F.size(F.array_compact("values")) > 1)
        .groupBy("attribute", pattern_col)
        .count()
    )
    pattern_counts: dict[str, dict[AgreementPattern, int]] = {
        attribute: {} for attribute in attributes
    }
    for attribute, pattern, count in sorted(counts.collect()):
        pattern_counts[attribute][tuple(pattern)] = count
    return pattern_counts


def _estimate_reliabilities(
    pattern_counts: Mapping[AgreementPattern, int], num_systems: int
) -> np.ndarray:
    """Fit reliabilities by expectation maximization, assuming at most one group of agreeing systems is correct."""
    reliability = np.full(num_systems, 0.8)
    for _ in range(_EM_ITERATIONS):
        correct_counts = np.ones(num_systems)
        total_counts = np.full(num_systems, 2.0)
        for pattern, count in pattern_counts.items():
            groups = np.array(pattern)
            has_value = groups > 0
            is_correct = np.array(
                [groups == group for group in [-1, *np.unique(groups[has_value])]]
            )
            odds = np.where(is_correct, reliability / (1 - reliability), 1).prod(axis=1)
            odds /= _SHARED_ERROR_PROBABILITY ** np.maximum(
                is_correct.sum(axis=1) - 1, 0
            )
            correct_counts += count * (odds / odds.sum()) @ is_correct
            total_counts += count * has_value
        reliability = correct_counts / total_counts
    return reliability


def propose_precedence(
    records: DataFrame, key: str, attributes: Sequence[str], systems: Sequence[str]
) -> DataFrame:
    """Report ``reliability`` and ``precedence`` per attribute and system, with a proposed ``merge_rule`` per attribute.

    ``compared`` counts the keys where this system and at least one other have a value, and ``confirmed`` counts
    those where another system has the same value. The rule can be pasted into a mapping spec. At least three
    systems are needed to identify which is incorrect; with only two, both get the same reliability.
    """
    report = []
    for attribute, pattern_counts in _count_agreement_patterns(
        records, key, attributes, systems
    ).items():
        reliability = _estimate_reliabilities(pattern_counts, len(systems)).tolist()
        ranked = sorted(range(len(systems)), key=reliability.__getitem__, reverse=True)
        rule = json.dumps(
            [
                asdict(tier)
                for tier in build_tiers(SYSTEM, [systems[index] for index in ranked])
            ]
        )
        for rank, index in enumerate(ranked, start=1):
            observed = {
                pattern: count
                for pattern, count in pattern_counts.items()
                if pattern[index]
            }
            confirmed = sum(
                count
                for pattern, count in observed.items()
                if pattern.count(pattern[index]) > 1
            )
            report.append(
                (
                    attribute,
                    systems[index],
                    rank,
                    reliability[index],
                    sum(observed.values()),
                    confirmed,
                    rule,
                )
            )
    return create_small_dataframe(records.sparkSession, report, _REPORT_SCHEMA)
