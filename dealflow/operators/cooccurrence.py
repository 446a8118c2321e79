"""Find member pairs that co-occur in two or more groups, without a full self-join of large groups."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.joins import enrich, join_required
from dealflow.operators.rows import conform
from dealflow.operators.skew import group_limit
from dealflow.sources.scratch import materialize


def find_cooccurring_pairs(memberships: DataFrame) -> DataFrame:
    """Return all pairs ``first`` < ``second`` with at least two groups in common, and that count as ``shared``.

    ``memberships`` has the columns ``group`` and ``member``; nulls and duplicates are ignored.

    This is an overlap join with prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Groups are
    ordered by size, and each member's largest group is excluded from candidate generation. Two members that
    share two groups still co-occur in the smaller one, so no pair is lost. The largest group generates no
    candidates, and the others only generate them among members that also belong to a larger group. Only the
    smaller of a pair's two excluded groups can be shared, which is checked with a single lookup.
    """
    members_df, encoded_df = _encode_memberships(memberships)
    cooccurrences_df = _generate_candidate_pairs(
        encoded_df.filter(F.col("group") != F.col("largest.group"))
    )
    candidates_df = cooccurrences_df.groupBy("first", "second", "group", "member").agg(
        F.count("*").alias("met")
    )
    checked_df = enrich(
        candidates_df,
        conform(encoded_df, "group", "member", also=F.lit(1)),
        "group",
        "member",
    )
    shared_count = F.col("met") + F.coalesce("also", F.lit(0))
    pairs_df = conform(
        checked_df.filter(shared_count >= 2), "first", "second", shared=shared_count
    )
    for side in ("first", "second"):
        pairs_df = enrich(
            pairs_df,
            members_df.select("member", "name").toDF(side, f"{side}_name"),
            side,
        )
    name_cols = ("first_name", "second_name")
    return conform(
        pairs_df,
        first=F.least(*name_cols),
        second=F.greatest(*name_cols),
        shared="shared",
    )


def _encode_memberships(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members of multiple shared groups, and their encoded memberships with each one's ``largest`` group.

    Co-occurrences far outnumber memberships, so they are counted on integer surrogate keys instead of names.
    The keys are non-deterministic, so they are materialized before use to stop task retries from changing them.
    """
    distinct_df = materialize(
        memberships.select("group", "member")
        .dropna()
        .distinct()
        .toDF("group_name", "name")
    )
    group_sizes_df = (
        distinct_df.groupBy("group_name")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    groups_df = materialize(
        group_sizes_df.withColumn("group", F.monotonically_increasing_id())
    )
    with_sizes_df = materialize(
        join_required(distinct_df, groups_df, "group_name").drop("group_name")
    )
    multi_group_members_df = (
        with_sizes_df.groupBy("name")
        .agg(
            F.max(F.struct("size", "group")).alias("largest"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    members_df = materialize(
        multi_group_members_df.withColumn("member", F.monotonically_increasing_id())
    )
    return members_df, materialize(
        join_required(with_sizes_df, members_df, "name").select(
            "group", "member", "largest"
        )
    )


def _generate_candidate_pairs(encoded_df: DataFrame) -> DataFrame:
    """Return one row per co-occurrence of two members, with the (``group``, ``member``) key still to be looked up.

    To avoid skew, large groups are hashed into tiles of members, and each pair of tiles gets its own join key.
    """
    tile_size = isqrt(group_limit(encoded_df.sparkSession))
    skewed_groups_df = (
        encoded_df.groupBy("group")
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    tiled_df = enrich(encoded_df, skewed_groups_df, "group").fillna({"tiles": 1})
    member_tile = F.pmod(F.xxhash64("member"), F.col("tiles"))
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    left_df = conform(
        tiled_df,
        "group",
        first="member",
        first_largest="largest",
        x=member_tile,
        y=all_tiles,
    )
    right_df = conform(
        tiled_df,
        "group",
        second="member",
        second_largest="largest",
        x=all_tiles,
        y=member_tile,
    )
    pairs_df = left_df.join(right_df, ["group", "x", "y"]).filter(
        F.col("first") < F.col("second")
    )
    first_is_smaller = F.col("first_largest") <= F.col("second_largest")
    return conform(
        pairs_df,
        "first",
        "second",
        group=F.least("first_largest", "second_largest")["group"],
        member=F.when(first_is_smaller, F.col("second")).otherwise(F.col("first")),
    )
