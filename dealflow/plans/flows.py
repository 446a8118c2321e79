"""Reports on regional investment flows, growth and market concentration.

Window functions here run over aggregated rows, whose count is bounded by the regions, years and codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.config import StudyConfig
from dealflow.functions.geography import target_region
from dealflow.functions.measures import (
    count_distinct_if,
    distinct_sketch,
    estimate_distinct_count,
    to_millions,
    round_to_dollar,
    total,
)
from dealflow.operators.joins import keep_members
from dealflow.operators.pivots import tabulate
from dealflow.operators.ranking import top_per_group
from dealflow.operators.rows import union_tables
from dealflow.plans.companies import filter_eligible_topic_companies
from dealflow.plans.deals import since_year, venture_stage_rounds


def regional_totals(fact: DataFrame) -> DataFrame:
    """Aggregate deal counts and disclosed and estimated value, in millions, by target region and year."""
    return tabulate(
        fact,
        ["target_region"],
        "deal_year",
        deals=F.count_distinct("deal_id"),
        disclosed_sum=total("disclosed_value"),
        estimated_sum=total("estimated_value"),
    )


def topic_venture_flows(
    organizations: DataFrame,
    ipos: DataFrame,
    funding_rounds: DataFrame,
    config: StudyConfig,
) -> DataFrame:
    """Aggregate rounds, companies and disclosed value in millions by region and year for source A's topic companies."""
    period_rounds = funding_rounds.filter(
        since_year("announced_on", config.first_report_year)
        & ~since_year("announced_on", config.last_report_year + 1)
    )
    companies = filter_eligible_topic_companies(organizations, ipos, config)
    rounds = keep_members(
        venture_stage_rounds(period_rounds, config), companies, "org_uuid"
    ).distinct()
    return tabulate(
        rounds.withColumn("target_region", target_region("country_code", config)),
        ["target_region"],
        "deal_year",
        rounds=F.count_distinct("round_uuid"),
        companies=F.count_distinct("org_uuid"),
        disclosed_sum=to_millions(
            total("raised_amount_usd"), config.a_units_per_million
        ),
    )


def focus_investor_share(fact: DataFrame, config: StudyConfig) -> DataFrame:
    """Compute the value of deals involving focus investors, and their own contribution, by region and year."""
    amount = F.col("estimated_value")
    is_focus_deal = F.col("focus_flag") == 1
    is_focus_investor = is_focus_deal & F.col("investor_country").isin(
        *config.focus_countries
    )
    totals = fact.groupBy("target_region", "deal_year").agg(
        total(amount).alias("total_sum"),
        total(F.when(is_focus_deal, amount)).alias("involved_sum"),
        total(F.when(is_focus_investor, amount)).alias("own_sum"),
        count_distinct_if(is_focus_deal, "deal_id").alias("involved_deals"),
    )
    return totals.withColumns(
        {
            "involved_ratio": F.try_divide("involved_sum", "total_sum"),
            "own_ratio": F.try_divide("own_sum", "total_sum"),
        }
    )


def cross_border_flows(fact: DataFrame) -> DataFrame:
    """Aggregate value, deals and investors by region pair and year. A null year marks the total over all years."""
    region_keys = ["investor_region", "target_region"]
    totals = fact.groupingSets(
        [[*region_keys, "deal_year"], region_keys], *region_keys, "deal_year"
    ).agg(
        total("disclosed_value").alias("disclosed_sum"),
        total("estimated_value").alias("estimated_sum"),
        F.count_distinct("deal_id").alias("deals"),
        F.count_distinct("investor_id").alias("investors"),
    )
    inflow = F.sum("estimated_sum").over(
        Window.partitionBy("target_region", "deal_year")
    )
    return totals.withColumn("inflow_share", F.try_divide("estimated_sum", inflow))


def flow_growth(fact: DataFrame) -> DataFrame:
    """Compute annual value, year-over-year growth, running total and world share by region and application code."""
    series_keys = ["target_region", "application_code"]
    totals = tabulate(
        fact, series_keys, "deal_year", estimated_sum=total("estimated_value")
    )
    value_sum = F.sum("estimated_sum")
    year_window = Window.partitionBy(*series_keys).orderBy("deal_year")
    world_window = Window.partitionBy("application_code", "deal_year")
    return totals.withColumns(
        {
            "growth_factor": F.try_divide(
                "estimated_sum", value_sum.over(year_window.rangeBetween(-1, -1))
            ),
            "running_sum": value_sum.over(year_window),
            "world_share": F.try_divide("estimated_sum", value_sum.over(world_window)),
        }
    )


def top_investors(fact: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` investors by estimated value per target region, deduplicating across application codes."""
    investor_keys = ["target_region", "investor_id"]
    investments = (
        fact.dropna(subset=["investor_id"])
        .groupBy(*investor_keys, "deal_id", "company_url", "estimated_value")
        .agg(
            F.min("deal_year").alias("first_year"),
            F.max("deal_year").alias("last_year"),
        )
    )
    investor_totals = investments.groupBy(*investor_keys).agg(
        total("estimated_value").alias("estimated_sum"),
        F.count_distinct("deal_id").alias("deals"),
        F.count_distinct("company_url").alias("companies"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    )
    sort_order = [round_to_dollar("estimated_sum").desc(), F.asc("investor_id")]
    top_k = top_per_group(investor_totals, ["target_region"], sort_order, k)
    return top_k.select("target_region", "place", *investor_totals.columns[1:])


def top_companies(fact: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` companies by disclosed value per region and year, with their share of the total."""
    market_keys = ["target_region", "deal_year"]
    disclosed = fact.filter(F.col("disclosed_value") > 0)
    investments = disclosed.select(
        *market_keys, "company_url", "deal_id", "investor_id", "disclosed_value"
    ).distinct()
    companies = investments.groupBy(*market_keys, "company_url").agg(
        F.sum("disclosed_value").alias("disclosed_sum"),
        F.count_distinct("deal_id").alias("deals"),
    )
    market_totals = investments.groupBy(*market_keys).agg(
        F.sum("disclosed_value").alias("market_sum")
    )
    top_k = top_per_group(
        companies,
        market_keys,
        [round_to_dollar("disclosed_sum").desc(), F.asc("company_url")],
        k,
    )
    share = F.col("disclosed_sum") / F.col("market_sum")
    return top_k.join(market_totals, market_keys).select(
        *market_keys,
        "place",
        "company_url",
        "disclosed_sum",
        "deals",
        share.alias("region_share"),
        F.sum(share)
        .over(Window.partitionBy(*market_keys).orderBy("place"))
        .alias("running_share"),
    )


def approx_market_counts(fact: DataFrame) -> DataFrame:
    """Estimate distinct deal, company and investor counts by region and year. Null keys mark subtotals.

    Each row is added to one sketch per measure. Subtotals merge those sketches instead of rescanning the rows.
    """
    measures = {
        "approx_deals": "deal_id",
        "approx_companies": "company_url",
        "approx_investors": "investor_id",
    }
    market_keys = ["target_region", "deal_year"]
    sketches = fact.groupBy(*market_keys).agg(
        F.count("*").alias("row_count"),
        *(distinct_sketch(column).alias(name) for name, column in measures.items()),
    )
    aggregations = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(estimate_distinct_count(name).alias(name) for name in measures),
    ]
    subtotals = sketches.groupingSets(
        [market_keys, market_keys[:1], market_keys[1:]], *market_keys
    ).agg(*aggregations)
    return union_tables(subtotals, sketches.agg(*aggregations))
