"""Supplementary tables for the headline metrics: disclosure coverage and investor activity in the home market.

All functions take the deal fact table, masked or unmasked. An investor is "unknown" here only if its country is
missing entirely.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.config import ACQUISITION, VENTURE, StudyConfig
from dealflow.functions.flags import flag, flag_missing
from dealflow.functions.geography import recode
from dealflow.functions.measures import count_distinct_if, total
from dealflow.operators.pivots import tabulate
from dealflow.operators.rows import create_literal_df, explode_slices, union_tables, tag

# Drill-downs for analysts. Maps each slice name to the column values that its rows must match.
DEAL_SLICES = {
    "China_2016_3": {
        "target_region": "China",
        "deal_year": 2016,
        "application_code": 3,
    },
    "China_2017_3": {
        "target_region": "China",
        "deal_year": 2017,
        "application_code": 3,
    },
    "China_2017_17": {
        "target_region": "China",
        "deal_year": 2017,
        "application_code": 17,
    },
    "US_2014_17": {"target_region": "USA", "deal_year": 2014, "application_code": 17},
    "US_2014_all_MA": {
        "target_region": "USA",
        "deal_year": 2014,
        "deal_kind": ACQUISITION,
    },
    "CH_2016_all_MA": {
        "target_region": "China",
        "deal_year": 2016,
        "deal_kind": ACQUISITION,
    },
    "from_CH_to_US_all_MA": {
        "target_region": "USA",
        "deal_year": 2016,
        "focus_flag": 1,
        "application_code": 10,
    },
    "China_buyer_MA": {"deal_kind": ACQUISITION, "focus_flag": 1},
    "All_deals_8_2018": {"deal_year": 2018, "application_code": 8},
    "US_all_MAs": {"target_region": "USA", "deal_kind": ACQUISITION},
    "ROW_target_2020": {"target_region": "ROW", "deal_year": 2020},
    "CHE_Target": {"target_country": "CHE"},
}

_REGION_AND_KIND = ["target_region", "deal_kind"]


def matches_slice(filters: Mapping[str, object]) -> Column:
    """Return a predicate that is true for rows matching every column value in ``filters``."""
    return reduce(
        and_, (F.col(column) == value for column, value in filters.items()), F.lit(True)
    )


def deal_slices(
    fact: DataFrame, slices: Mapping[str, Mapping[str, object]]
) -> DataFrame:
    """Return each deal row once per matching slice, labeled with ``slice_name``."""
    return explode_slices(
        fact,
        {name: matches_slice(filters) for name, filters in slices.items()},
        "slice_name",
    )


def round_values(fact: DataFrame) -> DataFrame:
    """Return the distinct per-investor amounts of each venture round. Null means undisclosed."""
    return (
        fact.filter(F.col("deal_kind") == VENTURE)
        .select("deal_id", "disclosed_value")
        .distinct()
    )


def average_deal_size(fact: DataFrame) -> DataFrame:
    """Compute the mean disclosed value per deal (not per investor) by region, deal kind and year."""
    totals_df = tabulate(
        fact.filter(F.isnotnull("disclosed_value")),
        _REGION_AND_KIND,
        "deal_year",
        disclosed_sum=total("disclosed_value"),
        deals=F.count_distinct("deal_id"),
    )
    return totals_df.withColumn(
        "average_size", F.coalesce(F.try_divide("disclosed_sum", "deals"), F.lit(0.0))
    )


def _disclosure_by_deal(fact: DataFrame, *group_cols: str) -> DataFrame:
    return fact.groupBy("deal_id", *group_cols).agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull("disclosed_value")).alias("undisclosed"),
    )


def undisclosed_share(fact: DataFrame) -> DataFrame:
    """Compute the count and share of deals with an undisclosed row. The share is null only if there are no deals."""
    counts_df = tabulate(
        _disclosure_by_deal(fact, *_REGION_AND_KIND, "deal_year"),
        _REGION_AND_KIND,
        "deal_year",
        deals=F.count("*"),
        undisclosed_deals=F.count_if(F.col("undisclosed") > 0),
    )
    return counts_df.withColumn(
        "undisclosed_ratio", F.try_divide("undisclosed_deals", "deals")
    )


def disclosure_coverage(fact: DataFrame) -> DataFrame:
    """Count total and undisclosed rows and deals per deal kind, with a grand total labeled ``ALL``."""
    deals_df = _disclosure_by_deal(fact, "deal_kind")
    aggs = [
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum("undisclosed"), F.lit(0)).alias("undisclosed_rows"),
        F.count_distinct("deal_id").alias("deals"),
        count_distinct_if(F.col("undisclosed") > 0, "deal_id").alias(
            "undisclosed_deals"
        ),
    ]
    coverage_df = union_tables(
        deals_df.groupBy("deal_kind").agg(*aggs),
        tag(deals_df.agg(*aggs), deal_kind="ALL"),
    )
    return coverage_df.withColumn(
        "undisclosed_ratio", F.try_divide("undisclosed_rows", "row_count")
    )


def mean_imputed_value(fact: DataFrame, config: StudyConfig) -> DataFrame:
    """Compute the mean estimate per undisclosed investor row, for both deal kinds in the home and focus regions."""
    regions = [config.home_region, config.focus_region]
    means_df = (
        fact.filter(F.isnull("disclosed_value") & F.col("target_region").isin(regions))
        .groupBy(*_REGION_AND_KIND)
        .agg(
            F.count("*").alias("undisclosed_rows"),
            F.avg("estimated_value").alias("mean_estimate"),
        )
    )
    group_keys = [
        (region, kind) for region in regions for kind in (VENTURE, ACQUISITION)
    ]
    keys_df = create_literal_df(
        fact.sparkSession, group_keys, "target_region string, deal_kind string"
    )
    return keys_df.join(means_df, _REGION_AND_KIND, "left").fillna(
        {"undisclosed_rows": 0}
    )


def _flow_measures() -> dict[str, Column]:
    return {
        "deals": F.count_distinct("deal_id"),
        "estimated_sum": total("estimated_value"),
        "disclosed_sum": total("disclosed_value"),
    }


def _filter_home_market(fact: DataFrame, config: StudyConfig) -> DataFrame:
    home_df = fact.filter(F.col("target_region") == config.home_region)
    return home_df.withColumn("unknown_investor", flag_missing("investor_country"))


def stage_flows(fact: DataFrame, config: StudyConfig) -> DataFrame:
    """Aggregate home-market venture deals by stage and year, split separately by focus and unknown-investor flag.

    The unknown-investor flag is set per row, not per round, so a round can be counted under both of its values.
    """
    rounds_df = _filter_home_market(fact, config).filter(F.col("deal_kind") == VENTURE)
    flags = F.create_map(
        F.lit("focus"), "focus_flag", F.lit("unknown_investor"), "unknown_investor"
    )
    flagged_df = rounds_df.select(
        "*", F.explode(flags).alias("flag_name", "flag_value")
    )
    return tabulate(
        flagged_df,
        ["flag_name", "stage", "flag_value"],
        "deal_year",
        **_flow_measures(),
    )


def country_flows(fact: DataFrame, config: StudyConfig) -> DataFrame:
    """Aggregate deal counts and values by secondary country, deal kind and year, normalizing both sources' codes."""
    recoded_df = fact.withColumn(
        "target_country", recode("target_country", config.secondary_country_codes)
    )
    secondary_df = recoded_df.filter(
        F.col("target_country").isin(*config.secondary_countries)
    )
    return tabulate(
        secondary_df, ["target_country", "deal_kind"], "deal_year", **_flow_measures()
    )


def company_flags(fact: DataFrame, config: StudyConfig) -> DataFrame:
    """Return each home-market company's total disclosed value and flags for any focus or unknown investor."""
    return (
        _filter_home_market(fact, config)
        .groupBy("company_url")
        .agg(
            F.max(flag(F.col("focus_flag") == 1)).alias("has_focus"),
            F.max("unknown_investor").alias("has_unknown"),
            total("disclosed_value").alias("disclosed_sum"),
        )
    )


def _exposure_keys() -> tuple[Column, Column]:
    """Return predicates for companies with both focus and unknown investors, and for companies with neither."""
    flag_count = F.col("has_focus") + F.col("has_unknown")
    return flag_count == 2, flag_count == 0


def company_exposure(fact: DataFrame, config: StudyConfig) -> DataFrame:
    """Return one row counting home-market companies with a focus investor, an unknown investor, both and neither."""
    has_both, has_neither = _exposure_keys()
    return company_flags(fact, config).agg(
        F.count("*").alias("companies"),
        F.count_if(F.col("has_focus") == 1).alias("with_focus"),
        F.count_if(F.col("has_unknown") == 1).alias("with_unknown"),
        F.count_if(has_both).alias("with_both"),
        F.count_if(has_neither).alias("with_neither"),
    )


def exposure_crosstab(fact: DataFrame, config: StudyConfig) -> DataFrame:
    """Sum home-market companies' disclosed value by exposure, pivoted on the "both" and "neither" flags.

    Only the inner pivot key ("neither") is zero-filled. Columns for the non-matching "both" value are null.
    """
    sums = (
        company_flags(fact, config)
        .groupBy("has_focus", "has_unknown")
        .agg(total("disclosed_sum").alias("money"))
    )
    has_both, has_neither = map(flag, _exposure_keys())

    def pivot_col(outer: int, inner: int) -> Column:
        value = F.when(has_neither == inner, F.col("money")).otherwise(0.0)
        return F.when(has_both == outer, value).alias(f"both{outer}_neither{inner}")

    return sums.select(
        "has_focus",
        "has_unknown",
        *(pivot_col(outer, inner) for outer in (0, 1) for inner in (0, 1)),
    )


def participation_counts(fact: DataFrame, config: StudyConfig) -> DataFrame:
    """Count home-market companies and deals by deal kind, focus flag and unknown-investor flag."""
    return tabulate(
        _filter_home_market(fact, config),
        ["deal_kind", "focus_flag"],
        "unknown_investor",
        companies=F.count_distinct("company_url"),
        deals=F.count_distinct("deal_id"),
    )


def market_reach(fact: DataFrame, config: StudyConfig) -> DataFrame:
    """Return one row counting home-market deals, companies, and companies with focus or unknown investors."""
    return _filter_home_market(fact, config).agg(
        F.count_distinct("deal_id").alias("deals"),
        F.count_distinct("company_url").alias("companies"),
        count_distinct_if(F.col("focus_flag") == 1, "company_url").alias(
            "focus_companies"
        ),
        count_distinct_if(F.col("unknown_investor") == 1, "company_url").alias(
            "unknown_investor_companies"
        ),
    )
