"""Trigram similarity join that finds all pairs of similar names without a cross join.

Two names that share at least t trigrams also share two among their rarest ``size - t + 2``. Each name is
therefore indexed by signatures built from pairs of its rarest trigrams, and only names that share a
signature are compared (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Common trigrams, such
as those of "Ltd", are rarely indexed. The join condition prunes candidates further using a 64-bit trigram
bitmap (Sandes, Teodoro and Melo, "Bitmap Filter", 2017). Neither filter produces false negatives.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewright.functions.text import trigrams
from zonewright.operators.joins import broadcast_if_small, lookup_join
from zonewright.sources.scratch import materialize

# Names with more trigrams than this would generate too many pairs, so they use single-trigram signatures.
MAX_PAIRED_SIZE = 100
# Names that share a signature are joined in tiles of roughly this many names per side.
NAMES_PER_TILE = 1000

_MAX_BROADCAST_SIGNATURES = 1_000_000


def _build_trigram_profiles(names: DataFrame) -> DataFrame:
    """Return each name's hashed trigrams, rarest first, and a ``bits`` bitmap in which each trigram flips one bit.

    The Hamming distance between two bitmaps is therefore a lower bound on the number of differing trigrams.
    """
    grams = names.select(
        "side", "number", F.explode("trigrams").alias("gram")
    ).withColumn("gram", F.xxhash64("gram"))
    grams_with_counts = lookup_join(
        grams, grams.groupBy("gram").count(), "gram", "inner"
    )
    return grams_with_counts.groupBy("side", "number").agg(
        F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"].alias("grams"),
        F.expr("bit_xor(shiftleft(1L, int(gram & 63))) AS bits"),
    )


def _build_signatures(
    profiles: DataFrame, threshold: str, in_pairs: str, singly: str
) -> DataFrame:
    """Build each name's prefix signatures. ``reach`` is the maximum overlap if the signature is the first match."""
    slack_expr = f"int(size(grams) - ceil({threshold} * size(grams))) AS spare"
    sized = profiles.selectExpr("*", "size(grams) AS size", slack_expr)
    profile_columns = ("number", "size", "bits")
    pair_signatures = (
        sized.filter(f"size > 1 AND ({in_pairs})")
        .selectExpr("*", "explode(sequence(1, least(spare + 1, size - 1))) AS j")
        .selectExpr("*", "explode(sequence(0, j - 1)) AS i")
        .selectExpr(
            *profile_columns,
            "xxhash64(grams[i], grams[j]) AS signature",
            "size - j + 1 AS reach",
        )
    )
    single_signatures = (
        sized.filter(singly)
        .selectExpr("*", "explode(sequence(0, spare)) AS i")
        .selectExpr(*profile_columns, "grams[i] AS signature", "size - i AS reach")
    )
    return pair_signatures.unionByName(single_signatures)


def assign_tiles(
    left: DataFrame, right: DataFrame, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` join key to both sides. Two names share exactly one tile per common signature.

    Each side of a skewed signature is salted into buckets, and each name is replicated across the other side's buckets.
    """
    signatures = left.selectExpr("signature", "true AS is_left").union(
        right.selectExpr("signature", "false")
    )
    counts = {"left": F.count_if("is_left"), "right": F.count_if(~F.col("is_left"))}
    buckets = signatures.groupBy("signature").agg(
        *[F.ceil(n / tile_size).alias(side) for side, n in counts.items()]
    )
    skewed_signatures = broadcast_if_small(
        materialize(buckets.filter("left * right > 1")), _MAX_BROADCAST_SIGNATURES
    )

    def salt_and_replicate(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        with_bucket_counts = lookup_join(df, skewed_signatures, "signature").fillna(
            1, [this_side, other_side]
        )
        salted = with_bucket_counts.withColumn(
            this_side, F.pmod(F.xxhash64("number"), this_side)
        )
        salted = salted.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
        )
        return salted.select(
            *df.columns, (F.shiftleft("left", 32) + F.col("right")).alias("tile")
        )

    return salt_and_replicate(left, "left", "right"), salt_and_replicate(
        right, "right", "left"
    )


def _candidates(profiles: DataFrame, threshold: str, tile_size: int) -> DataFrame:
    """Return the ``left_number`` and ``right_number`` of the pairs that pass the prefix and bitmap filters."""
    # The right name's size determines the signature type. A left name is indexed for every size it could match.
    use_pairs = f"{threshold} * size > 1 AND size <= {MAX_PAIRED_SIZE}"
    right = _build_signatures(
        profiles.filter("side = 'right'"),
        threshold,
        in_pairs=use_pairs,
        singly=f"NOT ({use_pairs})",
    )
    left = _build_signatures(
        profiles.filter("side = 'left'"),
        threshold,
        in_pairs=f"{threshold} * size <= {MAX_PAIRED_SIZE}",
        singly=f"{threshold} * {threshold} * size <= 1 OR size > {threshold} * {MAX_PAIRED_SIZE}",
    )
    max_overlap = (
        "least(l.reach, r.reach, (l.size + r.size - bit_count(l.bits ^ r.bits)) / 2)"
    )
    required_overlap = f"{threshold}D / (1 + {threshold}D) * (l.size + r.size) - 1e-9"
    join_condition = F.expr(
        f"l.signature = r.signature AND l.tile = r.tile AND {max_overlap} >= {required_overlap}"
    )
    left, right = assign_tiles(left, right, tile_size)
    joined = left.alias("l").join(right.alias("r"), join_condition)
    return joined.selectExpr(
        "l.number AS left_number", "r.number AS right_number"
    ).distinct()


def find_similar_names(
    left: DataFrame, right: DataFrame, threshold: float, tile_size: int = NAMES_PER_TILE
) -> DataFrame:
    """Return all ``left_name``, ``right_name`` pairs whose trigram Jaccard ``similarity`` is at least ``threshold``.

    Each input must have a single column of distinct names. Names shorter than three characters never match.
    ``tile_size`` only affects how the work is partitioned.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    threshold_literal = f"{Decimal(str(threshold)):f}"
    names = (
        left.selectExpr("'left'", "*")
        .union(right.selectExpr("'right'", "*"))
        .toDF("side", "name")
    )
    names = materialize(
        names.withColumns(
            {"number": F.monotonically_increasing_id(), "trigrams": trigrams("name")}
        )
    )
    pairs = _candidates(
        materialize(_build_trigram_profiles(names)), threshold_literal, tile_size
    )
    for side in ("left", "right"):
        side_df = names.filter(F.col("side") == side).select(
            "number", "name", "trigrams"
        )
        pairs = lookup_join(
            pairs,
            side_df.toDF(f"{side}_number", f"{side}_name", f"{side}s"),
            f"{side}_number",
            "inner",
        )
    return (
        pairs.withColumn("shared", F.size(F.array_intersect("lefts", "rights")))
        .withColumn("either", F.size("lefts") + F.size("rights") - F.col("shared"))
        .filter(f"shared >= {threshold_literal} * either")
        .selectExpr("left_name", "right_name", "shared / either AS similarity")
    )
