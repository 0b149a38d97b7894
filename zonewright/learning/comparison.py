"""Pairwise comparison of person records: field normalization, agreement levels, and blocking."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import chain, combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewright.functions.text import lower_trim, null_if_empty, phone_key, words_only
from zonewright.operators.joins import lookup_join
from zonewright.operators.mapping import union_sources
from zonewright.operators.similarity import assign_tiles
from zonewright.sources.scratch import materialize

FIELDS = ("firstname", "lastname", "company", "email", "phone", "country")

# Possible results of comparing two values. The level is null if either value is null.
AGREEMENT_LEVELS = ("equal", "close", "different")

# Legal suffixes, stripped from company names because they do not distinguish companies.
LEGAL_FORMS = ("co", "corp", "gmbh", "group", "inc", "limited", "llc", "ltd", "plc")

_MAX_TYPOS = 2
_CHARACTERS_PER_TYPO = 5
_MAX_SPELLING_LENGTH = 40

# Blocks with more distinct records than this are split into sub-blocks before comparison.
BLOCK_SIZE = 16
# Sub-blocks that are still oversized are compared in tiles of about this many records per side.
TILE_RECORDS = 1000
# Target records per task. Each record expands to about 100 spelling variants, which the task must sort.
_RECORDS_PER_TASK = 20_000

# Fields that can identify a person, and the field combinations used as blocking keys.
_IDENTIFYING_FIELDS = ("firstname", "lastname", "company", "email", "phone")
_BLOCKING_RULES = [
    ("email",),
    ("phone",),
    ("soundex(lastname)", "soundex(company)"),
    FIELDS,
    *[
        subset
        for size in range(2, len(_IDENTIFYING_FIELDS) + 1)
        for subset in combinations(_IDENTIFYING_FIELDS, size)
    ],
]


def _get_implied_rules(kind: int) -> set[int]:
    """Return the IDs of the blocking rules that match whenever rule ``kind`` matches, including ``kind`` itself."""
    exprs = {
        *_BLOCKING_RULES[kind],
        *[f"soundex({expr})" for expr in _BLOCKING_RULES[kind]],
    }
    return {
        rule_id
        for rule_id, rule in enumerate(_BLOCKING_RULES)
        if exprs.issuperset(rule)
    }


_RULE_IDS = range(len(_BLOCKING_RULES))
# The least restrictive rules. Every other block is contained in a block from one of these.
_BROAD_RULE_IDS = {
    rule_id for rule_id in _RULE_IDS if _get_implied_rules(rule_id) == {rule_id}
}


def normalize_fields(records: DataFrame, placeholders: Sequence[str] = ()) -> DataFrame:
    """Normalize the ``FIELDS`` columns, replacing blanks and ``placeholders`` (given in lowercase) with null."""

    def null_if_placeholder(field: str) -> Column:
        return F.when(~lower_trim(field).isin(list(placeholders)), F.col(field))

    normalized = {field: words_only(null_if_placeholder(field)) for field in FIELDS}
    normalized["company"] = F.regexp_replace(
        normalized["company"], rf"( ({'|'.join(LEGAL_FORMS)})\b)++$", ""
    )
    normalized["email"] = F.regexp_replace(
        lower_trim(null_if_placeholder("email")), " at ", "@"
    )
    normalized["phone"] = phone_key("phone")
    return records.withColumns(
        {field: null_if_empty(expr) for field, expr in normalized.items()}
    )


def agreement(field: str) -> Column:
    """Return the agreement level of structs ``a`` and ``b`` on a field. Typos and initials count as close."""
    value_a = F.col("a")[field]
    value_b = F.col("b")[field]
    min_length = F.least(F.length(value_a), F.length(value_b))
    is_typo = F.levenshtein(value_a, value_b, _MAX_TYPOS).between(
        1, min_length / _CHARACTERS_PER_TYPO
    )
    is_initial = (min_length == 1) & (
        value_a.startswith(value_b) | value_b.startswith(value_a)
    )
    level = (
        F.when(value_a == value_b, "equal")
        .when(is_typo | is_initial, "close")
        .when(value_a != value_b, "different")
    )
    return level.alias(field)


def profile_hash() -> Column:
    """Hash a record's profile (its ``FIELDS`` values). Records with the same profile compare identically."""
    return F.xxhash64(F.to_json(F.struct(*FIELDS)))


def generate_blocking_keys(
    profiles: DataFrame,
    rule_ids: Collection[int] = _RULE_IDS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per profile and applicable blocking rule, with the rule ID (``kind``) and blocking ``key``.

    ``rule_ids`` selects the rules to apply, and ``carried`` lists additional columns to pass through.
    """
    aliases = {
        expr: f"_part_{i}"
        for i, expr in enumerate(dict.fromkeys(chain(*_BLOCKING_RULES)))
    }
    hash_exprs = [
        f"nvl2({expr}, xxhash64({expr}), NULL) AS {alias}"
        for expr, alias in aliases.items()
    ]

    def build_key_expr(kind: int, columns: Sequence[str]) -> str:
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return (
            f"if({all_not_null}, xxhash64({kind}, {', '.join(columns)}), NULL)"
            if kind in rule_ids
            else "NULL"
        )

    key_exprs = [
        build_key_expr(rule_id, [aliases[expr] for expr in rule])
        for rule_id, rule in enumerate(_BLOCKING_RULES)
    ]
    hashed = profiles.selectExpr("*", *hash_exprs)
    explode_expr = f"posexplode(array({', '.join(key_exprs)})) AS (kind, key)"
    return hashed.selectExpr("number", explode_expr, *carried).filter("key IS NOT NULL")


def _flag_oversized_broad_blocks(
    profiles: DataFrame, keys: DataFrame, oversized_keys: DataFrame
) -> DataFrame:
    """Return the profiles in oversized blocks, with a bitmask of those blocks' rule IDs in ``crowds``."""
    bitmask = F.expr("bit_or(shiftleft(1L, kind)) AS crowds")
    profile_masks = (
        lookup_join(keys, oversized_keys, "key", "left_semi")
        .groupBy("number")
        .agg(bitmask)
    )
    return materialize(profiles.join(materialize(profile_masks), "number"))


def _get_uncovered_keys(flagged_profiles: DataFrame) -> DataFrame:
    """Return the keys whose enclosing broad blocks are all oversized. A broad block already covers any other key."""
    broad_masks = [
        f"{sum(1 << broad_id for broad_id in _get_implied_rules(rule_id) & _BROAD_RULE_IDS)}L"
        for rule_id in _RULE_IDS
    ]
    keys = generate_blocking_keys(flagged_profiles, carried=[*FIELDS, "crowds"])
    return keys.filter(f"(array({', '.join(broad_masks)})[kind] & ~crowds) = 0").drop(
        "crowds"
    )


def _spelling_variant_hashes(field: str) -> Column:
    """Hash a value's variants so it shares a hash with its initial and any value one edit or transposition away."""
    prefix = F.left(field, F.lit(_MAX_SPELLING_LENGTH + 1))
    max_length = F.lit(_MAX_SPELLING_LENGTH)
    positions = F.sequence(F.lit(1), F.length(prefix))
    deletions = F.transform(positions, lambda pos: F.overlay(prefix, F.lit(""), pos, 1))
    base_variants = F.array(F.left(prefix, max_length), F.left(prefix, F.lit(1)))
    variants = F.when(
        F.length(prefix) >= _CHARACTERS_PER_TYPO, F.concat(base_variants, deletions)
    ).otherwise(base_variants)
    return F.transform(
        F.array_distinct(F.array_compact(variants)),
        lambda variant: F.xxhash64(F.lit(field), variant),
    )


def _fuzzy_field_hashes(field: str) -> Column:
    """Return a struct of hashes for a field: ``value``, ``spellings``, and ``initial`` (multi-character values only)."""
    initial_hash = F.when(
        F.length(field) > 1, F.xxhash64(F.lit(field), F.left(field, F.lit(1)))
    )
    value_hash = F.xxhash64(F.lit(field), field)
    return F.struct(
        value_hash.alias("value"),
        _spelling_variant_hashes(field).alias("spellings"),
        initial_hash.alias("initial"),
    ).alias(field)


def _split_blocks(keys: DataFrame, *carried: str) -> DataFrame:
    """Split each ``block`` into sub-blocks, one per spelling variant of each identifying field outside its rule.

    ``value`` hashes the block key with the field value, and ``is_abridged`` is true when the variant is just the
    initial. ``is_third`` marks one canonical (rule, field) pair for each combination of three fields.
    """
    triples = set(combinations(_IDENTIFYING_FIELDS, 3))
    split_fields = []
    for field in _IDENTIFYING_FIELDS:
        rule_ids = [
            rule_id for rule_id, rule in enumerate(_BLOCKING_RULES) if field not in rule
        ]
        is_third = F.col("kind").isin(
            [
                rule_id
                for rule_id in rule_ids
                if (*_BLOCKING_RULES[rule_id], field) in triples
            ]
        )
        split_fields.append(
            F.when(
                F.col("kind").isin(rule_ids),
                F.col(field).withField("is_third", is_third),
            )
        )
    hashed = keys.select(
        "number",
        "kind",
        "key",
        *carried,
        *map(_fuzzy_field_hashes, _IDENTIFYING_FIELDS),
    )
    field_hashes = hashed.select(
        "number", "key", *carried, F.inline(F.array(*split_fields))
    )
    return field_hashes.withColumn("spelling", F.explode("spellings")).selectExpr(
        "number",
        "key AS block",
        "xxhash64(key, spelling) AS key",
        "xxhash64(key, value) AS value",
        "spelling <=> initial AS is_abridged",
        "is_third",
        *carried,
    )


def _find_oversized_keys(keys: DataFrame, block_size: int) -> DataFrame:
    return materialize(
        keys.groupBy("key").count().filter(F.col("count") > block_size).select("key")
    )


def _pairs_within_blocks(
    left: DataFrame, right: DataFrame, oversized_keys: DataFrame
) -> DataFrame:
    filtered_right = lookup_join(right, oversized_keys, "key", "left_anti").select(
        "key", F.col("number").alias("number_b")
    )
    # Force a sort-merge join. Spark estimates the exploded keys at the size of their source profiles,
    # so it would broadcast far more data than it expects.
    return lookup_join(left, filtered_right.hint("merge"), "key", "inner").select(
        F.col("number").alias("number_a"), "number_b"
    )


def _pairs_in_oversized_subblocks(
    left: DataFrame, right: DataFrame, oversized_keys: DataFrame, tile_records: int
) -> DataFrame:
    """Return the pairs in oversized sub-blocks that match by typo or initial, or exactly on a third field.

    Distinct values are joined before their records, so values that only share an initial produce no record pairs.
    Records that match exactly on a second field have their own block, which is split again on the remaining fields.
    """
    left, right = (
        materialize(lookup_join(side, oversized_keys, "key", "left_semi"))
        for side in (left, right)
    )
    compatible_flags = (
        "explode(if(is_abridged, array(false), array(false, true))) AS is_abridged"
    )
    right_values = (
        right.drop("number")
        .distinct()
        .selectExpr("key", "value AS signature", compatible_flags)
    )
    value_pairs = lookup_join(
        left.drop("number").distinct(), right_values, ["key", "is_abridged"], "inner"
    )
    similar_values = (
        value_pairs.filter("value <> signature OR is_third")
        .select("value", "signature")
        .distinct()
    )
    left_signatures = lookup_join(
        left.select("value", "number").distinct(), similar_values, "value", "inner"
    ).drop("value")
    right_signatures = right.selectExpr("value AS signature", "number").distinct()
    left_signatures, right_signatures = assign_tiles(
        materialize(left_signatures), right_signatures, tile_records
    )
    return (
        left_signatures.alias("a")
        .join(right_signatures.alias("b"), ["signature", "tile"])
        .select("a.number", "b.number")
    )


def _pairs_in_large_blocks(
    sides: Sequence[DataFrame], block_size: int, tile_records: int
) -> DataFrame:
    """Generate sub-block pairs for blocks of any size, distributing the sub-block keys across all tasks."""
    left = _split_blocks(sides[0]).drop("block")
    right = _split_blocks(sides[-1]).drop("block")
    oversized_keys = _find_oversized_keys(right, block_size)
    return _pairs_within_blocks(left, right, oversized_keys).union(
        _pairs_in_oversized_subblocks(left, right, oversized_keys, tile_records)
    )


def _pairs_in_small_blocks(
    sides: Sequence[DataFrame], block_size: int, num_partitions: int
) -> DataFrame:
    """Generate the same pairs as :func:`_pairs_in_large_blocks` for blocks that fit in one tile.

    Each block is split within a single partition, which avoids shuffling the sub-block keys.
    """
    flagged = [
        side.selectExpr(
            "*", f"{i == 0} AS is_left", f"{i == len(sides) - 1} AS is_right"
        )
        for i, side in enumerate(sides)
    ]
    subblocks = _split_blocks(
        union_sources(flagged).repartition(num_partitions, "key"), "is_left", "is_right"
    )
    right_rows_expr = "collect_list(if(is_right, struct(number, value, is_abridged), NULL)) OVER (PARTITION BY block, key)"
    candidates = (
        subblocks.selectExpr("*", f"{right_rows_expr} AS rights")
        .filter("is_left")
        .withColumn("size", F.size("rights"))
    )
    is_similar = (
        "NOT (is_abridged AND b.is_abridged) AND (value <> b.value OR is_third)"
    )
    pairs = candidates.withColumn("b", F.explode("rights")).filter(
        f"size <= {block_size} OR ({is_similar})"
    )
    return pairs.selectExpr("number AS number_a", "b.number AS number_b")


def _pairs_by_subblocking(
    oversized_blocks: Sequence[DataFrame], block_size: int, tile_records: int
) -> DataFrame:
    """Generate candidate pairs by splitting oversized blocks into sub-blocks."""
    all_keys = union_sources(oversized_blocks)
    large_keys = _find_oversized_keys(all_keys, tile_records)
    num_partitions = max(
        all_keys.sparkSession.sparkContext.defaultParallelism,
        ceil(all_keys.count() / _RECORDS_PER_TASK),
    )
    small_blocks, large_blocks = (
        [lookup_join(side, large_keys, "key", how) for side in oversized_blocks]
        for how in ("anti", "semi")
    )
    pairs = _pairs_in_small_blocks(small_blocks, block_size, num_partitions)
    return (
        pairs
        if large_keys.isEmpty()
        else pairs.union(_pairs_in_large_blocks(large_blocks, block_size, tile_records))
    )


def _pairs_with_representatives(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair each left record with one representative right record per null pattern.

    The representative has the lowest profile hash, and is chosen both per block and per (block, country).
    """
    group_keys = F.explode(F.array("key", F.xxhash64("key", "country"))).alias("key")
    null_pattern = F.hash(*[F.isnull(field) for field in FIELDS]).alias("missing")
    left, right = (
        side.select("number", group_keys, null_pattern) for side in (left, right)
    )
    representatives = (
        right.groupBy("key", "missing")
        .agg(F.min("number").alias("first"))
        .drop("missing")
    )
    return lookup_join(left, representatives, "key", "inner").select("number", "first")


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    block_size: int = BLOCK_SIZE,
    tile_records: int = TILE_RECORDS,
) -> DataFrame:
    """Return the distinct candidate pairs ``(number_a, number_b)`` of :func:`profile_hash` values.

    A left record is paired with every right record that shares a blocking key, provided at most ``block_size``
    distinct right records have that key. Larger blocks are not selective enough, so they are split into sub-blocks
    by the spelling variants of the remaining fields. Small sub-blocks yield all their pairs, and oversized ones are
    joined in tiles. Regardless of block size, two records that share a key are therefore paired if they match
    exactly on three identifying fields, or differ by one typo or an initial in any of them. ``tile_records`` only
    affects how the work is partitioned.

    The remaining records in an oversized block share only its one or two key values with the left record. Their
    comparison depends only on country and null pattern, so the left record is paired with one representative of
    each group.

    If ``left`` and ``right`` are the same object, the blocking keys are computed only once.
    """
    hash_col = profile_hash().alias("number")
    sides = [left] if left is right else [left, right]
    profiles = [
        materialize(side.select(hash_col, *FIELDS).distinct()) for side in sides
    ]
    broad_keys = [generate_blocking_keys(side, _BROAD_RULE_IDS) for side in profiles]
    oversized_broad_keys = _find_oversized_keys(broad_keys[-1], block_size)
    keys = [
        _get_uncovered_keys(_flag_oversized_broad_blocks(*side, oversized_broad_keys))
        for side in zip(profiles, broad_keys)
    ]
    oversized_keys = _find_oversized_keys(keys[-1], block_size)
    oversized_blocks = [
        materialize(lookup_join(side, oversized_keys, "key", "left_semi"))
        for side in keys
    ]
    pairs = _pairs_within_blocks(
        broad_keys[0], broad_keys[-1], oversized_broad_keys
    ).union(_pairs_within_blocks(keys[0], keys[-1], oversized_keys))
    pairs = pairs.union(
        _pairs_by_subblocking(oversized_blocks, block_size, tile_records)
    )
    return pairs.union(
        _pairs_with_representatives(oversized_blocks[0], oversized_blocks[-1])
    ).distinct()


def compare_pairs(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    label: str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return ``label_a``, ``label_b``, per-field agreement levels and ``carried`` for pairs of profile hashes.

    Right records are deduplicated on ``FIELDS``, keeping the smallest label.
    """
    hash_col = profile_hash()
    fields_struct = F.struct(*FIELDS)
    deduped_right = right.groupBy(*FIELDS).agg(F.min(label).alias(label))
    for side, records in (("b", deduped_right), ("a", left)):
        profiles = records.select(hash_col, label, fields_struct).toDF(
            f"number_{side}", f"label_{side}", side
        )
        pairs = lookup_join(pairs, profiles, f"number_{side}", "inner")
    return pairs.select("label_a", "label_b", *map(agreement, FIELDS), *carried)
