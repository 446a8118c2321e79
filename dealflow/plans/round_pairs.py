"""One-to-one matching of venture rounds between the two vendors, which have no shared round identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.config import StudyConfig
from dealflow.operators.joins import enrich
from dealflow.operators.matching import match_closest
from dealflow.operators.rows import conform, filter_years, union_tables
from dealflow.plans.deals import venture_stage_rounds
from dealflow.plans.revisions import current_rounds
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import Tables


def pair_rounds(tables: Tables, config: StudyConfig) -> DataFrame:
    """Return every round from both sources once, as a matched pair (``both``), ``a_only`` or ``b_only``.

    Rounds can match if their companies are linked, their years are equal, and either their amounts are within
    tolerance or one is undisclosed.
    """
    rounds = filter_years(
        union_tables(_rounds_a(tables, config), _rounds_b(tables, config)),
        config.first_deal_year,
    )
    rounds = rounds.withColumn("id", F.struct("round_uuid", "deal_no", "round_num"))
    rounds = materialize(rounds.withColumnRenamed("deal_year", "period"))
    links = conform(
        tables["crosswalk"],
        left_owner="profile_url",
        right_owner=F.col("company_id").cast("string"),
    )
    matches = match_closest(
        rounds, links, config.gap_tolerance_millions * config.a_units_per_million
    )

    a_side = conform(
        rounds.filter("is_left"),
        "round_uuid",
        "org_uuid",
        a_usd="amount",
        a_year="period",
    )
    b_side = conform(
        rounds.filter("NOT is_left"),
        "deal_no",
        "round_num",
        "company_id",
        b_usd="amount",
        b_year="period",
    )
    matched_ids = matches.select(
        "left_id.round_uuid", "right_id.deal_no", "right_id.round_num"
    )
    b_side = materialize(enrich(b_side, matched_ids, "deal_no", "round_num"))
    aligned = union_tables(
        enrich(a_side, b_side, "round_uuid"), b_side.filter(F.isnull("round_uuid"))
    )
    match_kind = (
        F.when(F.isnull("b_year"), "a_only")
        .when(F.isnull("a_year"), "b_only")
        .otherwise("both")
    )
    return aligned.select(
        match_kind.alias("match_kind"),
        F.coalesce("a_year", "b_year").alias("deal_year"),
        *("round_uuid", "org_uuid", "a_usd"),
        *("deal_no", "round_num", "company_id", "b_usd"),
    )


def _rounds_a(tables: Tables, config: StudyConfig) -> DataFrame:
    """Return the current version of each source A equity round, with the company's URL as ``owner``."""
    rounds = venture_stage_rounds(current_rounds(tables["funding_rounds"]), config)
    urls = tables["organizations"].select("org_uuid", "profile_url")
    return conform(
        enrich(rounds, urls, "org_uuid"),
        *("round_uuid", "org_uuid", "deal_year"),
        is_left=F.lit(True),
        owner="profile_url",
        amount="raised_amount_usd",
    )


def _rounds_b(tables: Tables, config: StudyConfig) -> DataFrame:
    """Return one row per source B round in whole dollars, taking the maximum company ID, year and total on conflict."""
    rounds = (
        tables["b_round_details"]
        .groupBy("deal_no", "round_num")
        .agg(
            F.max("company_id").alias("company_id"),
            F.max("disb_year").alias("deal_year"),
            F.round(
                F.max("round_total")
                * (config.a_units_per_million / config.b_units_per_million)
            ).alias("amount"),
        )
    )
    return rounds.withColumns(
        {"is_left": F.lit(False), "owner": F.col("company_id").cast("string")}
    )
