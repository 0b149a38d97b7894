"""Build model DataFrames from a spec and its inputs, without writing them to a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.functions.merge_rules import merge_max, merge_min, merge_precedence
from zonewright.functions.names import quoted
from zonewright.operators.changes import CHANGE_TYPE, Source, join_stored_rows
from zonewright.operators.joins import overlay_existing, allow_skew_split, theta_join
from zonewright.operators.mapping import (
    cast_to_contract,
    fill_unmapped,
    map_columns,
    select_by_ordinal,
    add_surrogate_key,
    union_sources,
)
from zonewright.operators.merging import merge_group_by
from zonewright.operators.staging import (
    get_latest_per_key,
    select_staging_columns,
    add_lineage_columns,
)
from zonewright.plans.relations import build_model_relations
from zonewright.plans.spec import GROUP_BY, MAX, MIN, TABLE, Branch, ModelSpec
from zonewright.run import Run

_PLAIN_RULES = {MAX: merge_max, MIN: merge_min}


@dataclass(frozen=True)
class StagingSpec:
    """Staging configuration for a landing table. ``order`` ranks record versions, starting with the update time."""

    system: str
    table: str
    key: str
    order: Sequence[str]
    columns: Sequence[str] | None = None


def staging_model(landing: DataFrame, spec: StagingSpec) -> DataFrame:
    """Return the latest version of each record with lineage columns. Rows with a null key are dropped."""
    df = landing.filter(F.col(spec.key).isNotNull())
    if spec.columns is not None:
        df = select_staging_columns(df, [spec.key, *spec.columns, *spec.order])
    return add_lineage_columns(
        get_latest_per_key(df, spec.key, spec.order),
        spec.system,
        spec.table,
        spec.key,
        spec.order[0],
    )


def join_branch(branch: Branch, relations: Mapping[str, DataFrame]) -> DataFrame:
    """Apply a branch's joins to its driving relation, preserving table aliases.

    To avoid skew, rows with a null join key are distributed across tasks by the driving relation's first column,
    which is the key of most tables.
    """
    df = relations[branch.driving].alias(branch.relation)
    names = [name.lower() for name in df.columns]
    first_column = next(
        (
            f"{quoted(branch.relation)}.{quoted(name)}"
            for name in names
            if names.count(name) == 1
        ),
        None,
    )
    for join in branch.joins:
        lookup = relations[join.relation.lower()]
        df = theta_join(
            df,
            lookup,
            join.alias,
            join.condition,
            join.how,
            spread_by=first_column,
            hot_keys=join.hot_keys,
        )
    return df


def map_branch(
    spec: ModelSpec, branch: Branch, relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Map a branch to the model's columns without casting its expressions to the declared types."""
    joined = join_branch(branch, relations)
    if spec.merges:
        existing_alias = branch.existing or f"{branch.relation}_existing"
        df = _merge_branch(spec, branch, joined, relations.get(existing_alias.lower()))
    else:
        df = map_columns(
            joined,
            {column.name: column.expressions for column in spec.columns},
            branch.system,
        )
    return fill_unmapped(df, spec.contract)


def _merge_branch(
    spec: ModelSpec, branch: Branch, joined: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Aggregate a branch using its merge rules. The ``existing`` overlay applies only to precedence rules."""
    keys: list[Column] = []
    rules: dict[str, Column] = {}
    overlay_aliases: dict[str, str] = {}

    def assign_alias(sql: str) -> str:
        return overlay_aliases.setdefault(sql, f"_overlaid_{len(overlay_aliases)}")

    for column in spec.columns:
        rule, sql = column.rule(), column.expressions.get(branch.system)
        if rule == GROUP_BY:
            keys.append(F.expr(sql or "NULL").alias(column.name))
        elif sql and isinstance(rule, list):
            tiers = [
                replace(tier, comparison_column=assign_alias(tier.comparison_column))
                for tier in rule
            ]
            rules[column.name] = merge_precedence(assign_alias(sql), tiers)
        elif sql:
            rules[column.name] = (
                _PLAIN_RULES[rule](F.expr(sql)) if rule else F.expr(sql)
            )

    overlay_columns = [F.expr(sql).alias(name) for sql, name in overlay_aliases.items()]
    if existing is None or not overlay_aliases:
        return merge_group_by(joined.select("*", *overlay_columns), keys, rules)
    entity_key = F.col(f"{branch.relation}.{spec.key}").alias("_entity")
    existing_values = existing.alias(branch.relation).select(
        entity_key, *overlay_columns
    )
    df = overlay_existing(
        joined.select("*", entity_key, *overlay_columns),
        existing_values,
        "_entity",
        list(overlay_aliases.values()),
    )
    return merge_group_by(df, keys, rules)


def build_model_rows(spec: ModelSpec, relations: Mapping[str, DataFrame]) -> DataFrame:
    """Map, cast and union a model's branches, order the columns and add any surrogate key.

    For a view, this is the complete result. Casting happens after the merge because strings and numbers sort
    differently, and before the union, which would otherwise have to coerce the source types to a common type.
    """
    branches = [map_branch(spec, branch, relations) for branch in spec.branches]
    df = select_by_ordinal(
        union_sources(cast_to_contract(df, spec.contract) for df in branches),
        spec.contract,
    )
    return add_surrogate_key(df, spec.key) if spec.generates_key else df


def build_audited_batch(
    spec: ModelSpec, df: DataFrame, target: DataFrame | None, run: Run
) -> DataFrame:
    """Add audit columns and a change type to a model's rows by joining them to ``target``.

    A ``table`` model may have duplicate keys. All new rows for such a key inherit their audit values from the
    stored row with the longest history.
    """
    audit = spec.audit
    if target is not None and spec.stored_as == TABLE:
        carried_columns = [
            name for name in reversed(audit.carried) if name in target.columns
        ]
        target = allow_skew_split(
            get_latest_per_key(
                select_staging_columns(target, [spec.key, *carried_columns]),
                spec.key,
                carried_columns or spec.key,
            )
        )
    audited = join_stored_rows(df, target, spec.key, audit.carried).withColumns(
        audit.columns(run)
    )
    ordered = select_by_ordinal(
        audited,
        spec.contract + audit.contract,
        spec.key if spec.generates_key else None,
    )
    return select_staging_columns(audited, [*ordered.columns, CHANGE_TYPE])


def build_model(
    spec: ModelSpec,
    tables: Mapping[str, Source],
    target: DataFrame | None,
    run: Run,
    environment: str = "dev",
) -> DataFrame:
    """Build the batch for a sanitized, conformed or plain model, given a source for each table it references."""
    spec.validate()
    return build_audited_batch(
        spec,
        build_model_rows(
            spec, build_model_relations(spec, tables, target, environment)
        ),
        target,
        run,
    )
