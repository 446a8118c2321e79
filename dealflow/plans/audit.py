"""Audit metrics on matched, dropped and imputed records, used to assess the study's coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.config import ACQUISITION, VENTURE, StudyConfig
from dealflow.functions.geography import resolve_target_country, recode
from dealflow.functions.measures import count_distinct_if
from dealflow.operators.joins import flag_matches
from dealflow.operators.ranking import top_values
from dealflow.operators.rows import conform, union_tables, tag
from dealflow.plans.exits import mark_independent_a, mark_independent_b

# Allowed rounding difference, in dollars, between a round's amount and the sum of its shares.
CONSERVATION_TOLERANCE_USD = 1.0


def stage_audit(
    imputed_df: DataFrame,
    acquisitions_a_df: DataFrame,
    companies_a_df: DataFrame,
    venture_b_df: DataFrame,
    acquisitions_b_df: DataFrame,
    fact_df: DataFrame,
) -> DataFrame:
    """Count rows that are loaded, undisclosed, censored or missing a country, as ``metric`` and ``row_count``."""
    is_venture = F.col("deal_kind") == VENTURE
    is_acquisition = F.col("deal_kind") == ACQUISITION
    is_undisclosed = F.isnull("disclosed_value")
    is_independent = F.col("independent")
    all_rows = F.lit(True)
    return union_tables(
        _count_rows(
            mark_independent_a(imputed_df, acquisitions_a_df),
            venture_rows=is_venture,
            venture_undisclosed=is_venture & is_undisclosed,
            venture_unestimated=is_venture & F.isnull("estimated_value"),
            censored_a=is_venture & ~is_independent,
            kept_undisclosed=is_venture & is_independent & is_undisclosed,
            purchase_rows=is_acquisition,
            purchase_undisclosed=is_acquisition & is_undisclosed,
        ),
        _count_rows(companies_a_df, company_rows=all_rows),
        _count_rows(
            mark_independent_b(venture_b_df, acquisitions_b_df),
            censored_b=~is_independent,
        ),
        _count_rows(
            fact_df,
            fact_rows=all_rows,
            no_investor_country=F.isnull("investor_country"),
            no_target_country=F.isnull("target_country"),
            no_focus_flag=F.isnull("focus_flag"),
        ),
    )


def _count_rows(df: DataFrame, **metrics: Column) -> DataFrame:
    counts_df = df.agg(
        *(F.count_if(condition).alias(name) for name, condition in metrics.items())
    )
    return counts_df.unpivot([], list(metrics), "metric", "row_count")


def company_provenance(
    universe_df: DataFrame,
    reported_df: DataFrame,
    funded_df: DataFrame,
    acquired_df: DataFrame,
) -> DataFrame:
    """Return a single row of company counts by source list and deal activity.

    ``reported_df``, ``funded_df`` and ``acquired_df`` hold the ``profile_url`` of companies with a row in the
    deal table, an uncensored round in any year, and an acquisition, respectively.
    """
    companies_df = universe_df.groupBy("profile_url").agg(
        F.bool_or("in_b").alias("in_b"),
        F.bool_or(F.isnull("application_code")).alias("unlabelled"),
    )
    for flag_col, urls_df in {
        "reported": reported_df,
        "funded": funded_df,
        "acquired": acquired_df,
    }.items():
        companies_df = flag_matches(companies_df, urls_df, "profile_url", name=flag_col)
    in_fact = F.col("reported")
    return companies_df.agg(
        F.count_if(in_fact).alias("fact_companies"),
        F.count_if(in_fact & F.col("in_b")).alias("on_list_b"),
        F.count_if(in_fact & ~F.col("in_b")).alias("only_list_a"),
        F.count_if(in_fact & F.col("unlabelled")).alias("unlabelled_companies"),
        F.count("*").alias("universe_companies"),
        F.count_if("funded").alias("funded_companies"),
        F.count_if("acquired").alias("acquired_companies"),
        F.count_if(F.col("funded") | F.col("acquired")).alias("deal_companies"),
    )


def expert_list_recall(expert_lists_df: DataFrame, universe_df: DataFrame) -> DataFrame:
    """Compute the topic search's recall against each expert list. Duplicate and null entries are counted."""
    entries_df = flag_matches(expert_lists_df, universe_df, "profile_url", name="found")
    counts_df = entries_df.groupBy("list_name").agg(
        F.count("*").alias("listed_rows"), F.count_if("found").alias("found_rows")
    )
    return counts_df.withColumn("recall", F.col("found_rows") / F.col("listed_rows"))


def link_coverage(companies_a_df: DataFrame, companies_b_df: DataFrame) -> DataFrame:
    """Count topic rows and companies per source, both in total and where the other source's ID is missing."""

    def compute_coverage(
        companies_df: DataFrame, id_col: str, linked_id_col: str
    ) -> DataFrame:
        return companies_df.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(id_col).alias("companies"),
            F.count_if(F.isnull(linked_id_col)).alias("unlinked_rows"),
            count_distinct_if(F.isnull(linked_id_col), id_col).alias(
                "unlinked_companies"
            ),
        )

    return union_tables(
        tag(
            compute_coverage(companies_a_df, "profile_url", "company_id"),
            source_name="A",
        ),
        tag(
            compute_coverage(companies_b_df, "company_id", "profile_url"),
            source_name="B",
        ),
    )


def top_target_countries(
    venture_a_df: DataFrame, venture_b_df: DataFrame, k: int, config: StudyConfig
) -> DataFrame:
    """Return each source's top ``k`` target countries by deal row count, after normalizing countries."""
    countries_df = union_tables(
        tag(
            conform(venture_a_df, target_country=resolve_target_country(config)),
            source_name="A",
        ),
        tag(
            conform(
                venture_b_df,
                target_country=recode("nation_code", config.b_country_codes),
            ),
            source_name="B",
        ),
    )
    return top_values(countries_df, ["source_name"], "target_country", k)


def find_share_mismatches(venture_a_df: DataFrame) -> DataFrame:
    """Return rounds whose shares do not reconcile with the amount raised, along with diagnostic counts."""
    allocations_df = (
        venture_a_df.dropna(subset=["raised_amount_usd"])
        .groupBy("round_uuid", "raised_amount_usd", "company_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("investor_uuid").alias("investors"),
            F.sum("share_usd").alias("allocated_usd"),
        )
    )
    # Each version and company link of a round is joined to all its investors, so every group has the full count.
    rounds_df = allocations_df.groupBy("round_uuid").agg(
        F.sum("row_count").alias("row_count"),
        F.max("investors").alias("investors"),
        F.count_distinct("raised_amount_usd").alias("amounts"),
        F.count_distinct("company_id").alias("linked_companies"),
        F.max("raised_amount_usd").alias("round_usd"),
        F.sum("allocated_usd").alias("allocated_usd"),
    )
    diff_usd = F.col("allocated_usd") - F.col("round_usd")
    mismatch_type = F.when(diff_usd > 0, "over").otherwise("under")
    return rounds_df.filter(F.abs(diff_usd) > CONSERVATION_TOLERANCE_USD).withColumn(
        "verdict", mismatch_type
    )
