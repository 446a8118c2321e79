"""Identify private companies that match the study topic, per source and across both sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.config import StudyConfig
from dealflow.functions.flags import flag
from dealflow.functions.keys import null_salt
from dealflow.functions.text import full_description, matches_topic
from dealflow.operators.joins import enrich, anti_join, keep_members, flag_matches
from dealflow.operators.products import align_sources, attach_product
from dealflow.operators.rows import conform, union_tables, tag
from dealflow.operators.skew import join_may_exceed_limit
from dealflow.plans.linking import resolve_ids, resolve_urls, with_b_identifiers
from dealflow.sources.scratch import materialize_all
from dealflow.sources.tables import Tables

A_DETAILS = ("org_uuid", "org_name", "homepage_url", "country_code", "description")
B_DETAILS = ("company_name", "website", "nation_code", "b_description")


def is_company() -> Column:
    """Return a predicate for companies, since source A's organizations also include funds and schools."""
    return F.col("primary_role") == "company"


def is_private() -> Column:
    """Return a predicate for private source B companies. A null status is not treated as private."""
    return F.col("pubstatus") != "P"


def exclude_ever_listed(df: DataFrame, ipos_df: DataFrame) -> DataFrame:
    """Drop the rows of every ``org_uuid`` that went public at any time, even after the row's own date."""
    return anti_join(df, ipos_df, "org_uuid")


def with_description_a(orgs_df: DataFrame) -> DataFrame:
    """Add ``description``, the text used to classify a source A organization."""
    return orgs_df.withColumn(
        "description", full_description("short_description", "long_description")
    )


def with_description_b(b_companies_df: DataFrame) -> DataFrame:
    """Add ``b_description``, the text used to classify a source B company."""
    return b_companies_df.withColumn(
        "b_description", full_description("busdesc_short", "business_desc")
    )


def filter_eligible_topic_companies(
    orgs_df: DataFrame, ipos_df: DataFrame, config: StudyConfig
) -> DataFrame:
    """Return source A's never-listed companies that were funded or acquired and whose description matches the topic."""
    has_deal = F.col("last_funding_on").isNotNull() | (
        F.col("org_status") == "acquired"
    )
    is_on_topic = matches_topic(F.col("description"), config.topic_patterns)
    return exclude_ever_listed(
        with_description_a(orgs_df).filter(is_company() & has_deal & is_on_topic),
        ipos_df,
    )


def attach_labels(
    companies_df: DataFrame,
    applications_df: DataFrame,
    salt_nulls_by: str | None = None,
) -> DataFrame:
    """Return one row per company and distinct ``application_code``, with a null code for unlabelled companies."""
    labels_df = applications_df.select("org_uuid", "application_code").distinct()
    return enrich(companies_df, labels_df, "org_uuid", salt_nulls_by=salt_nulls_by)


def topic_companies_a(tables: Tables, config: StudyConfig) -> DataFrame:
    """Return source A's topic companies, with one row per source B identifier pair and application code."""
    companies_df = filter_eligible_topic_companies(
        tables["organizations"], tables["ipos"], config
    )
    labelled_df = attach_labels(companies_df, tables["applications"])
    linked_df = with_b_identifiers(
        labelled_df, tables["crosswalk"], drawn_from=tables["organizations"]
    )
    b_details_df = with_description_b(tables["b_companies"]).select(
        "company_id", "legal_name", *B_DETAILS
    )
    return enrich(
        linked_df, b_details_df, "company_id", salt_nulls_by="org_uuid"
    ).select(
        "org_uuid",
        "profile_url",
        "org_name",
        "homepage_url",
        "description",
        "company_id",
        "registry_id",
        "company_name",
        "legal_name",
        "website",
        "nation_code",
        "b_description",
        "application_code",
    )


def topic_companies_b(tables: Tables, config: StudyConfig) -> DataFrame:
    """Return source B's private topic companies, with one row per source A match and application code."""
    b_columns = [
        "company_id",
        "registry_id",
        "company_name",
        "website",
        "b_description",
    ]
    topic_df = _filter_topic_b(
        tables["b_companies"].filter(is_private()), config
    ).select(*b_columns)
    resolved_df = resolve_ids(
        topic_df,
        tables["crosswalk"],
        tables["organizations"],
        drawn_from=tables["b_companies"],
    )
    labelled_df = attach_labels(
        resolved_df, tables["applications"], salt_nulls_by="company_id"
    )
    return labelled_df.select(*resolved_df.columns, "application_code")


def _filter_topic_b(b_companies_df: DataFrame, config: StudyConfig) -> DataFrame:
    return with_description_b(b_companies_df).filter(
        matches_topic(F.col("b_description"), config.topic_patterns)
    )


def matched_companies(tables: Tables, config: StudyConfig) -> DataFrame:
    """Build a master list of both sources' topic companies, public or private, joined on URL.

    A company that matches the topic in only one source is enriched from the other source's full table.
    """
    orgs_df = tables["organizations"]
    b_companies_df = tables["b_companies"]
    # The crosswalk fans out each URL twice on source A's side (by company and by registry entry) and once on B's.
    crosswalk_keys = [(tables["crosswalk"], "profile_url")] * 3
    skewed = join_may_exceed_limit(
        (orgs_df, "profile_url"), *crosswalk_keys, (b_companies_df, "registry_id")
    )
    dfs = _build_master_side_a(tables, config), _build_master_side_b(tables, config)
    joined_df = align_sources(*dfs, "profile_url", "salt", crowded=skewed).withColumns(
        {
            "pair": F.hash("org_uuid", "b_company_id"),
            "unpaired_url": F.when(F.isnull("in_a"), F.col("profile_url")),
        }
    )

    b_lookup_df = conform(
        with_description_b(b_companies_df),
        a_company_id="company_id",
        linked=F.struct(*B_DETAILS),
    )
    described_orgs_df = with_description_a(orgs_df.dropna(subset=["long_description"]))
    a_lookup_df = conform(
        described_orgs_df, unpaired_url="profile_url", profile=F.struct(*A_DETAILS)
    )
    with_b_df = enrich(joined_df, b_lookup_df, "a_company_id", salt_nulls_by="pair")
    full_df = attach_product(
        with_b_df, a_lookup_df, "unpaired_url", crowded=skewed, salt_nulls_by="pair"
    ).withColumns(
        {name: F.coalesce(name, f"profile.{name}") for name in A_DETAILS}
        | {name: F.coalesce(f"linked.{name}", name) for name in B_DETAILS}
    )
    return full_df.select(
        "org_uuid",
        F.when(F.col("in_a") == 1, F.col("profile_url")).alias("a_url"),
        "a_company_id",
        "a_registry_id",
        "in_a",
        F.when(F.col("in_b") == 1, F.col("profile_url")).alias("b_url"),
        "b_company_id",
        "b_registry_id",
        "in_b",
        *A_DETAILS[1:],
        *B_DETAILS,
    )


def _build_master_side_a(tables: Tables, config: StudyConfig) -> DataFrame:
    orgs_df = with_description_a(tables["organizations"]).filter(
        is_company() & F.col("total_funding_usd").isNotNull()
    )
    companies_df = orgs_df.filter(
        matches_topic(F.col("description"), config.topic_patterns)
    )
    return conform(
        with_b_identifiers(
            companies_df, tables["crosswalk"], drawn_from=tables["organizations"]
        ),
        "profile_url",
        *A_DETAILS,
        a_company_id="company_id",
        a_registry_id="registry_id",
        in_a=F.lit(1),
        salt=null_salt(["profile_url"], "org_uuid"),
    )


def _build_master_side_b(tables: Tables, config: StudyConfig) -> DataFrame:
    companies_df = _filter_topic_b(tables["b_companies"], config).select(
        "company_id", "registry_id", *B_DETAILS
    )
    return conform(
        resolve_urls(
            companies_df, tables["crosswalk"], drawn_from=tables["b_companies"]
        ),
        "profile_url",
        *B_DETAILS,
        b_company_id="company_id",
        b_registry_id="registry_id",
        in_b=F.lit(1),
        salt=null_salt(["profile_url"], "company_id"),
    )


def company_universe(companies_a_df: DataFrame, companies_b_df: DataFrame) -> DataFrame:
    """Return distinct (URL, application code) pairs from either list, flagging which lists contain the URL."""
    # Deduplicating early lets the optimizer eliminate the joins that add source B's details to source A's list.
    url_codes_df = union_tables(
        tag(
            companies_a_df.select("profile_url", "application_code").distinct(),
            from_a=True,
        ),
        tag(companies_b_df.select("profile_url", "application_code"), from_a=False),
    )
    # The set is bounded by the number of codes. Wrapping each code in a struct stops collect_set from dropping nulls.
    urls_df = (
        url_codes_df.dropna(subset=["profile_url"])
        .groupBy("profile_url")
        .agg(
            F.collect_set(F.struct("application_code")).alias("codes"),
            F.bool_or("from_a").alias("in_a"),
            F.bool_or(~F.col("from_a")).alias("in_b"),
        )
    )
    return urls_df.select("profile_url", F.inline("codes"), "in_a", "in_b")


def label_backlog(
    unlabelled_df: DataFrame, companies_a_df: DataFrame, companies_b_df: DataFrame
) -> DataFrame:
    """Return the descriptions from both lists for each ``profile_url`` in ``unlabelled_df``.

    Source B's own description takes precedence over the copy in source A's list.
    """
    description_dfs = (
        conform(companies_a_df, "profile_url", "description", copied="b_description"),
        companies_b_df.select("profile_url", "b_description"),
    )
    dfs = materialize_all(
        *(
            keep_members(df, unlabelled_df, "profile_url").distinct()
            for df in description_dfs
        )
    )
    return conform(
        align_sources(
            *dfs,
            "profile_url",
            crowded=join_may_exceed_limit(*((df, "profile_url") for df in dfs)),
        ),
        company_url="profile_url",
        description="description",
        b_description=F.coalesce("b_description", "copied"),
    ).distinct()


def keyword_yield(
    orgs_df: DataFrame, expert_lists_df: DataFrame, keywords: Mapping[str, str]
) -> DataFrame:
    """Count each keyword's total and exclusive company matches, both overall and within the expert lists."""
    match_flags = [
        flag(matches_topic(F.col("description"), [pattern]))
        for pattern in keywords.values()
    ]
    companies_df = conform(
        with_description_a(orgs_df.filter(is_company())),
        "profile_url",
        hits=F.array(*match_flags),
    )
    flagged_df = flag_matches(
        companies_df, expert_lists_df, "profile_url", name="listed"
    )
    hits = [F.col("hits")[index] for index in range(len(keywords))]
    is_exclusive = sum(hits) == 1
    in_expert_list = F.col("listed")
    count_exprs = [
        F.struct(
            F.lit(keyword).alias("keyword"),
            F.count_if(hit == 1).alias("companies"),
            F.count_if((hit == 1) & is_exclusive).alias("sole_companies"),
            F.count_if((hit == 1) & in_expert_list).alias("expert_companies"),
            F.count_if((hit == 1) & is_exclusive & in_expert_list).alias(
                "sole_expert_companies"
            ),
        )
        for keyword, hit in zip(keywords, hits)
    ]
    return flagged_df.agg(F.array(*count_exprs).alias("keywords")).select(
        F.inline("keywords")
    )
