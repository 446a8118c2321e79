"""Investor ownership hierarchies and co-investment pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.config import UNKNOWN_REGION, StudyConfig
from dealflow.functions.geography import investor_region
from dealflow.functions.measures import to_millions, total
from dealflow.operators.cooccurrence import find_cooccurring_pairs
from dealflow.operators.graphs import find_roots
from dealflow.operators.joins import enrich
from dealflow.operators.rows import conform, count_copies
from dealflow.operators.salting import aggregate_groups, join_groups, materialize_salted
from dealflow.plans.parties import investor_profiles


def _resolve_ownership_roots(organizations: DataFrame) -> DataFrame:
    return find_roots(
        conform(
            organizations, node="org_uuid", parent="parent_uuid", label="country_code"
        )
    )


def ultimate_parents(organizations: DataFrame) -> DataFrame:
    """Resolve each organization's ultimate parent and hop count, or set ``in_loop`` if its chain reaches a cycle."""
    parents = conform(
        organizations,
        root="org_uuid",
        ultimate_name="org_name",
        ultimate_country="country_code",
    )
    return enrich(_resolve_ownership_roots(organizations), parents, "root").select(
        F.col("node").alias("org_uuid"),
        F.col("root").alias("ultimate_uuid"),
        "ultimate_name",
        "ultimate_country",
        F.col("hops").cast("int"),
        F.isnull("root").alias("in_loop"),
    )


def ultimate_owner_flows(
    organizations: DataFrame,
    funding_rounds: DataFrame,
    investments: DataFrame,
    config: StudyConfig,
) -> DataFrame:
    """Aggregate investments by the regions of the investor, its direct parent and its ultimate parent.

    A parent's missing country falls back to the nearest one down the chain. Cycles use the investor's own country.
    """
    roots = conform(
        _resolve_ownership_roots(organizations),
        investor_uuid="node",
        ultimate_country="top_label",
    )
    countries = enrich(
        investor_profiles(organizations), roots, "investor_uuid"
    ).withColumns(
        {
            name: F.coalesce(name, "investor_country")
            for name in ("parent_country", "ultimate_country")
        }
    )
    region_columns = {
        "own_region": investor_region("investor_country", config),
        "parent_region": investor_region("parent_country", config),
        "ultimate_region": investor_region("ultimate_country", config),
    }
    regions = conform(countries, "investor_uuid", **region_columns)
    return (
        enrich(
            _aggregate_by_investor(funding_rounds, investments),
            regions,
            "investor_uuid",
        )
        .fillna(UNKNOWN_REGION, subset=list(region_columns))
        .groupBy(*region_columns)
        .agg(
            F.sum("entries").alias("entries"),
            F.count("investor_uuid").alias("investors"),
            to_millions(total("invested"), config.a_units_per_million).alias(
                "disclosed_sum"
            ),
        )
    )


def _aggregate_by_investor(
    funding_rounds: DataFrame, investments: DataFrame
) -> DataFrame:
    amounts = funding_rounds.groupBy("round_uuid").agg(
        F.max("raised_amount_usd").alias("amount")
    )
    salted_investments = materialize_salted(
        count_copies(investments.select("round_uuid", "investor_uuid"))
    )
    rounds = aggregate_groups(
        salted_investments, "round_uuid", size=F.sum("copies")
    ).join(amounts, "round_uuid")
    invested_amount = F.col("amount") / F.col("size") * F.col("copies")
    return (
        join_groups(salted_investments, rounds, "round_uuid", "inner")
        .groupBy("investor_uuid")
        .agg(F.sum("copies").alias("entries"), F.sum(invested_amount).alias("invested"))
    )


def co_investor_pairs(
    investments: DataFrame, organizations: DataFrame, config: StudyConfig
) -> DataFrame:
    """Find investor pairs that share at least two rounds, flagging those that span the home and focus regions."""
    cooccurrences = find_cooccurring_pairs(
        conform(investments, group="round_uuid", member="investor_uuid")
    )
    pairs = enriched = cooccurrences.toDF(
        "first_investor", "second_investor", "shared_rounds"
    )
    for side in ("first", "second"):
        countries = organizations.select("org_uuid", "country_code").toDF(
            f"{side}_investor", f"{side}_country"
        )
        enriched = enrich(enriched, countries, f"{side}_investor")
    pair_countries = F.array("first_country", "second_country")
    spans_regions = F.arrays_overlap(
        pair_countries, F.lit(list(config.home_countries))
    ) & F.arrays_overlap(pair_countries, F.lit(list(config.focus_countries)))
    return conform(
        enriched,
        *pairs.columns,
        "first_country",
        "second_country",
        china_us_pair=spans_regions.eqNullSafe(True),
    )
