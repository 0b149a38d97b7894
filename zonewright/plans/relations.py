"""Build the relations that a model's branches read: filtered inputs and the CTEs derived from them."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.operators.changes import (
    Source,
    above_mark,
    read_full_source,
    get_high_water_mark,
)
from zonewright.operators.mapping import run_source_query, filter_source
from zonewright.operators.timeline import number_rows
from zonewright.plans.spec import (
    THIS,
    Input,
    HighWaterMark,
    ModelSpec,
    extract_cte_names,
)
from zonewright.session import create_small_dataframe

log = logging.getLogger(__name__)

_SORT_TERM = r"([\w.]+)(?:\s+(ASC|DESC))?(?:\s+NULLS\s+(FIRST|LAST))?"
# Matches a CTE that only adds a row number per key. Run as SQL, it would sort a hot key in a single task.
_ROW_NUMBER_CTE_PATTERN = re.compile(
    rf"""\w+ \s+ AS \s* \( \s* SELECT \s+ (?:\w+\.)?\* \s* , \s* row_number \s* \( \s* \) \s* OVER \s*
    \( \s* PARTITION \s+ BY \s+ (?P<key>[\w.]+(?:\s*,\s*[\w.]+)*)
    \s+ ORDER \s+ BY \s+ (?P<order>{_SORT_TERM}(?:\s*,\s*{_SORT_TERM})*) \s* \)
    \s* (?:AS\s+)? (?P<number>\w+) \s+ FROM \s+ (?P<source>\w+) (?:\s+(?:AS\s+)?(?P<alias>\w+))? \s* \)""",
    re.IGNORECASE | re.VERBOSE,
)


def build_model_relations(
    spec: ModelSpec,
    tables: Mapping[str, Source],
    target: DataFrame | None,
    environment: str,
) -> dict[str, DataFrame]:
    """Return the filtered inputs and derived relations, keyed by lowercase alias.

    ``tables`` maps each table name, spelled as in the spec, to its source. Filters and derived relations can
    reference earlier relations, and the model's own stored rows as ``this``. A branch with a watermark gets a
    separate relation for its incremental rows, named by :attr:`Branch.driving`.
    """
    spark = read_full_source(next(iter(tables.values()))).sparkSession
    relations = {
        THIS: (
            create_small_dataframe(spark, [], spec.declared_schema())
            if target is None
            else target
        )
    }
    sources = {**tables, **relations}
    inputs = {source.alias.lower(): source for source in spec.inputs}

    def apply_input_filter(source: Input, df: DataFrame) -> DataFrame:
        return filter_source(
            df, source.filter, environment, source.alias.lower(), relations
        )

    def read_incremental_rows(
        relation: str, watermark_spec: HighWaterMark
    ) -> DataFrame:
        stored = (
            None
            if target is None
            else filter_source(target, watermark_spec.filter, environment)
        )
        watermark = get_high_water_mark(stored, watermark_spec.stored_as)
        if source := inputs.get(relation):
            return apply_input_filter(
                source,
                above_mark(sources[source.table], watermark_spec.column, watermark),
            )
        return above_mark(relations[relation], watermark_spec.column, watermark)

    for alias, source in inputs.items():
        relations[alias] = apply_input_filter(
            source, read_full_source(sources[source.table])
        )
    for definition in spec.derived:
        relations |= build_derived_relations(definition, relations, environment)
    incremental_branches = [branch for branch in spec.branches if branch.mark]
    return relations | {
        branch.driving: read_incremental_rows(branch.relation.lower(), branch.mark)
        for branch in incremental_branches
    }


def build_derived_relations(
    definition: str, relations: Mapping[str, DataFrame], environment: str
) -> dict[str, DataFrame]:
    """Build a relation for each CTE in a comma-separated list of ``name AS (SELECT ...)`` definitions."""
    definition = definition.strip().strip(",").strip()
    derived = {
        name: run_source_query(
            relations, f"WITH {definition}\nSELECT * FROM {name}", environment
        )
        for name in extract_cte_names(definition)
    }
    cte_match = _ROW_NUMBER_CTE_PATTERN.fullmatch(definition)
    if not cte_match or cte_match["source"].lower() not in relations:
        if re.search(r"\)\s*(?:\w+\s+NULLS\s+)?OVER\b", definition, re.IGNORECASE):
            log.warning(
                "%s has a window that runs as written, with each key in one task",
                ", ".join(derived),
            )
        return derived
    # Spark has already validated the SQL. Use an equivalent plan that splits hot keys across tasks.
    source = relations[cte_match["source"].lower()].alias(
        cte_match["alias"] or cte_match["source"]
    )
    order = [
        _sort_column(*term)
        for term in re.findall(_SORT_TERM, cte_match["order"], re.IGNORECASE)
    ]
    partition_columns = re.split(r"\s*,\s*", cte_match["key"])
    return dict.fromkeys(
        derived, number_rows(source, partition_columns, order, cte_match["number"])
    )


def _sort_column(column: str, direction: str, null_order: str) -> Column:
    sort_method = (
        f"{direction or 'asc'}{f'_nulls_{null_order}' if null_order else ''}".lower()
    )
    return getattr(F.col(column), sort_method)()
