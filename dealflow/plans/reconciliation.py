"""Reconcile the two vendors' data for the same companies, using only disclosed amounts and no censoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.config import ACQUISITION, VENTURE, StudyConfig
from dealflow.functions.geography import recode, target_region
from dealflow.functions.keys import composite_key
from dealflow.functions.measures import (
    DOLLARS_PER_MILLION,
    amount_difference,
    exact_sum,
    bucket_difference,
    to_millions,
    total,
)
from dealflow.operators.joins import join_required, keep_members
from dealflow.operators.medians import exact_medians
from dealflow.operators.pivots import tabulate
from dealflow.operators.products import align_sources
from dealflow.operators.rows import (
    conform,
    count_copies,
    create_literal_df,
    combine_summaries,
    union_tables,
    tag,
)
from dealflow.operators.skew import join_may_exceed_limit
from dealflow.sources.scratch import materialize

OVERLAP_COLUMNS = (
    "source_name",
    "deal_kind",
    "round_key",
    "deal_year",
    "profile_url",
    "company_id",
    "registry_id",
    "target_name",
    "target_country",
    "target_region",
    "investor_name",
    "investor_country",
    "round_total",
    "disclosed_value",
)


def comparable_deals_b(
    venture_b: DataFrame,
    acquisitions_b: DataFrame,
    companies_b: DataFrame,
    matched: DataFrame,
    config: StudyConfig,
) -> DataFrame:
    """Conform the rounds and acquisitions of source B's topic companies to source A's schema, in millions.

    Rounds are keyed by company, year and total. Acquisitions are joined to their company through the master list;
    duplicate acquisition rows are collapsed into one, with the row count in ``copies``.
    """
    total_usd = F.round(
        F.col("round_total") * (DOLLARS_PER_MILLION / config.b_units_per_million)
    )
    rounds = keep_members(venture_b, companies_b, "company_id").withColumns(
        {
            "round_key": composite_key(
                "company_id", "deal_year", total_usd.try_cast("decimal(38, 0)")
            ),
            "investor_name": F.col("firm_name"),
        }
    )
    targets = conform(
        matched,
        "company_name",
        "nation_code",
        registry_id="b_registry_id",
        company_id="b_company_id",
        profile_url="a_url",
    )
    acquisition_rows = conform(
        acquisitions_b,
        "deal_year",
        "registry_id",
        round_key=F.col("master_deal_no").cast("string"),
        round_total="deal_value",
        firm_share="deal_value",
    )
    acquisitions = join_required(
        count_copies(acquisition_rows),
        targets.groupBy(*targets.columns).count(),
        "registry_id",
    )
    acquisitions = acquisitions.withColumn(
        "copies", F.col("copies") * F.col("count")
    ).drop("count")
    deals = union_tables(
        tag(rounds, deal_kind=VENTURE), tag(acquisitions, deal_kind=ACQUISITION)
    ).withColumns(
        {
            "target_name": F.col("company_name"),
            "target_country": recode("nation_code", config.b_country_codes),
            "round_total": to_millions("round_total", config.b_units_per_million),
            "disclosed_value": to_millions("firm_share", config.b_units_per_million),
        }
    )
    return deals.withColumn("target_region", target_region("target_country", config))


def stack_sources(deals_a: DataFrame, comparable_b: DataFrame) -> DataFrame:
    """Union both sources' deal rows under common column names, tagged with ``source_name``."""
    renamed = deals_a.withColumnsRenamed(
        {"deal_uuid": "round_key", "org_name": "target_name"}
    ).drop("registry_id")
    return union_tables(
        tag(renamed, source_name="A"), tag(comparable_b, source_name="B")
    )


def overlap_deals(combined_deals: DataFrame) -> DataFrame:
    """Select the comparable columns from the output of ``stack_sources`` and deduplicate."""
    return combined_deals.select(*OVERLAP_COLUMNS).distinct()


def overlap_coverage(combined_deals: DataFrame) -> DataFrame:
    """Count the rows and companies from ``stack_sources`` by target region, by source A investor region and overall."""
    is_source_a = F.col("source_name") == "A"
    group_cols = ["breakdown", "region_name"]
    regions = {
        "target": F.col("target_region"),
        "investor": F.col("investor_region"),
        "all": F.lit("ALL"),
    }
    region_map = F.create_map(
        *(expr for name, region in regions.items() for expr in (F.lit(name), region))
    )
    row_weight = F.coalesce("copies", F.lit(1)).alias("copies")
    exploded = combined_deals.select(
        "source_name",
        "company_id",
        row_weight,
        F.explode(region_map).alias(*group_cols),
    )
    # A placeholder row with no source ensures the overall total is present even when the input is empty.
    placeholder = create_literal_df(
        combined_deals.sparkSession,
        [("all", "ALL")],
        "breakdown string, region_name string",
    )
    counts = (
        union_tables(exploded.dropna(subset=group_cols), placeholder)
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.when(is_source_a, F.col("copies"))).alias("a_rows"),
            F.sum(F.when(~is_source_a, F.col("copies"))).alias("b_rows"),
            F.count_distinct("company_id").alias("companies"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("breakdown").orderBy(F.desc("row_count"), "region_name")
    )
    return counts.fillna(0).select(
        *group_cols, rank.alias("place"), *counts.columns[2:]
    )


def overlap_reports(overlap: DataFrame) -> DataFrame:
    """Aggregate amounts, companies and rounds by region, source and year.

    Companies are identified by URL, falling back to registry ID.
    """
    company_key = F.coalesce(F.col("profile_url"), F.col("registry_id").cast("string"))
    return tabulate(
        overlap,
        ["target_region", "source_name"],
        "deal_year",
        disclosed_sum=total("disclosed_value"),
        companies=F.count_distinct(company_key),
        rounds=F.count_distinct("round_key"),
    )


def reconcile_totals(overlap: DataFrame) -> DataFrame:
    """Return each company's yearly totals from both sources side by side, where at least one is positive.

    A round's total is repeated on each of its rows, so only distinct totals are summed per year. Two rounds
    with the same amount in the same year are therefore counted once.
    """
    join_keys = ["profile_url", "deal_year"]
    group_cols = ["source_name", *join_keys, "company_id"]
    amounts = (
        overlap.dropna(subset=["profile_url", "company_id"])
        .select(*group_cols, "round_total")
        .distinct()
    )
    totals = materialize(
        amounts.groupBy(*group_cols).agg(exact_sum("round_total").alias("total"))
    )

    def get_totals(source: str) -> DataFrame:
        source_totals = totals.filter(F.col("source_name") == source).drop(
            "source_name"
        )
        return source_totals.withColumnsRenamed(
            {name: f"{source.lower()}_{name}" for name in ("company_id", "total")}
        )

    return (
        align_sources(
            get_totals("A"),
            get_totals("B"),
            *join_keys,
            crowded=join_may_exceed_limit(*[(totals, "profile_url")] * 2),
        )
        .filter(F.greatest("a_total", "b_total") > 0)
        .select(*join_keys, "a_company_id", "b_company_id", "a_total", "b_total")
    )


def match_summary(reconciled: DataFrame) -> DataFrame:
    """Return a single-row summary of how many source A company-years and companies also appear in source B."""
    in_a = F.col("a_company_id").isNotNull()
    in_b = F.col("b_company_id").isNotNull()
    companies = reconciled.groupBy("profile_url").agg(
        F.count_if(in_a).alias("rows_a"),
        F.count_if(in_a & in_b).alias("matched_rows"),
        F.count_if(in_a & ~in_b).alias("unmatched_rows"),
        F.bool_or(in_a).alias("in_a"),
        F.bool_or(in_b).alias("in_b"),
    )
    return companies.agg(
        *(
            F.sum(name).alias(name)
            for name in ("rows_a", "matched_rows", "unmatched_rows")
        ),
        F.count_if("in_a").alias("companies_a"),
        F.count_if("in_b").alias("companies_b"),
        F.count_if(F.col("in_a") & ~F.col("in_b")).alias("companies_a_only"),
    ).fillna(0)


def with_gaps(reconciled: DataFrame, config: StudyConfig) -> DataFrame:
    """Add ``gap`` (source A's total minus source B's) and its bucket, ``gap_band``."""
    diff = amount_difference("a_total", "b_total")
    return reconciled.withColumns(
        {
            "gap": diff,
            "gap_band": bucket_difference(diff, config.gap_tolerance_millions),
        }
    )


def discrepancy_summary(reconciled: DataFrame, config: StudyConfig) -> DataFrame:
    """Return a single-row summary of the differences between the sources' totals.

    Includes the mean and median difference, the row count per bucket, and how often each source is higher
    when both have a total and the difference is large.
    """
    differences = with_gaps(reconciled, config)
    diff, bucket = F.col("gap"), F.col("gap_band")
    is_large_mismatch = (
        (bucket == "large")
        & F.col("a_total").isNotNull()
        & F.col("b_total").isNotNull()
    )
    stats = differences.agg(
        F.avg(diff).alias("mean_gap"),
        F.count_if(bucket == "equal").alias("equal_rows"),
        F.count_if(bucket == "small").alias("small_gap_rows"),
        F.count_if(bucket == "large").alias("large_gap_rows"),
        F.count_if(is_large_mismatch & (diff > 0)).alias("a_higher"),
        F.count_if(is_large_mismatch & (diff < 0)).alias("b_higher"),
    )
    median = conform(
        exact_medians(
            count_copies(differences.select(diff)), [], "gap", F.col("copies")
        ),
        median_gap="median",
    )
    return combine_summaries(stats, median).select(
        "mean_gap", "median_gap", *stats.columns[1:]
    )
