"""Entity resolution across the two sources, and quality checks for the manually curated crosswalk.

Source A identifies a company by ``org_uuid`` and ``profile_url``, source B by ``company_id`` and ``registry_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.config import StudyConfig
from dealflow.functions.geography import recode, target_region
from dealflow.functions.text import web_host
from dealflow.operators.graphs import connected_components
from dealflow.operators.joins import (
    enrich,
    anti_join,
    join_required,
    keep_members,
    flag_matches,
)
from dealflow.operators.products import attach_product
from dealflow.operators.rows import conform, union_tables
from dealflow.operators.skew import join_may_exceed_limit
from dealflow.sources.scratch import materialize

IDENTIFIER_PREFIXES = {
    "profile_url": "url",
    "registry_id": "registry",
    "company_id": "company",
}


def valid_links(
    crosswalk: DataFrame, *keys: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct links whose ``keys`` are all non-null, passing the ``carried`` columns through."""
    return crosswalk.dropna(subset=list(keys)).select(*keys, *carried).distinct()


def company_links(crosswalk: DataFrame) -> DataFrame:
    """Return the distinct links from a URL to a source B company. ``registry_id`` may be null."""
    return valid_links(crosswalk, "profile_url", "company_id", carried=["registry_id"])


def with_org_uuid(
    links: DataFrame, organizations: DataFrame, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Left join links to organizations on the exact URL to add ``org_uuid``, producing one row per match.

    Throughout this module, ``drawn_from`` is used for skew detection. It is a stored table that contains every
    join key of the first argument and is cheaper to count.
    """
    is_skewed = join_may_exceed_limit(
        (drawn_from or links, "profile_url"), (organizations, "profile_url")
    )
    linked = attach_product(
        links,
        organizations.select("profile_url", "org_uuid"),
        "profile_url",
        crowded=is_skewed,
    )
    return linked.select(*links.columns, "org_uuid")


def with_b_identifiers(
    companies: DataFrame, crosswalk: DataFrame, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Join source A companies to each distinct (``company_id``, ``registry_id``) pair for their URL.

    A URL is linked only if it has a registry ID. A company link without one is paired with each of the URL's
    registry IDs, and a URL with no company link gets its registry IDs with a null ``company_id``.
    """
    is_skewed = join_may_exceed_limit(
        *(
            (table, "profile_url")
            for table in (drawn_from or companies, crosswalk, crosswalk)
        )
    )
    if is_skewed:
        # A hot URL fans out into many pairs, so first restrict the crosswalk to the URLs of these companies.
        companies = materialize(companies)
        crosswalk = materialize(keep_members(crosswalk, companies, "profile_url"))
    registry_links = valid_links(crosswalk, "profile_url", "registry_id")
    links = crosswalk.select("profile_url", "company_id", "registry_id").dropna(
        subset=["company_id"]
    )
    missing_registry = valid_links(
        links.filter(F.isnull("registry_id")), "profile_url", "company_id"
    )
    identifiers = union_tables(
        links.dropna(),
        attach_product(
            missing_registry, registry_links, "profile_url", crowded=is_skewed
        ).filter(F.isnotnull("registry_id")),
        anti_join(registry_links, links, "profile_url"),
    )
    return attach_product(
        companies, identifiers.distinct(), "profile_url", crowded=is_skewed
    )


def resolve_ids(
    companies: DataFrame,
    crosswalk: DataFrame,
    organizations: DataFrame,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Add source A identifiers to source B companies, looked up by registry ID and by company ID.

    The company link takes precedence for ``profile_url``, and the registry link for ``org_uuid``. Each company
    gets one row per distinct match, or one row with nulls if neither lookup matches.

    Precedence is resolved on URLs before organizations are joined. Joining them first would produce, for each
    company, the Cartesian product of the organizations from both lookups.
    """
    link_keys = ((crosswalk, key) for key in IDENTIFIER_PREFIXES)
    is_skewed = join_may_exceed_limit(
        (drawn_from or companies, "registry_id"),
        *link_keys,
        (organizations, "profile_url"),
    )
    org_links = valid_links(organizations, "profile_url", "org_uuid")
    by_company = valid_links(crosswalk, "company_id", "profile_url").toDF(
        "company_id", "company_url"
    )
    registry_links = flag_matches(
        valid_links(crosswalk, "registry_id", "profile_url"),
        org_links,
        "profile_url",
        name="is_owned",
    )
    # When a company link exists, a registry link only supplies organizations, so links with none collapse to one row.
    by_registry = conform(
        registry_links.withColumn("is_linked", F.explode(F.lit([False, True]))),
        "registry_id",
        "is_linked",
        registry_url=F.when(
            F.col("is_owned") | ~F.col("is_linked"), F.col("profile_url")
        ),
    ).distinct()

    join_lookup = partial(attach_product, crowded=is_skewed, salt_nulls_by="company_id")
    linked = attach_product(companies, by_company, "company_id", crowded=is_skewed)
    candidates = join_lookup(
        linked.withColumn("is_linked", F.isnotnull("company_url")),
        by_registry,
        "registry_id",
        "is_linked",
    )
    resolved_urls = conform(
        candidates,
        *companies.columns,
        profile_url=F.coalesce("company_url", "registry_url"),
        owned_url=F.coalesce("registry_url", "company_url"),
    ).dropDuplicates(["company_id", "profile_url", "owned_url"])
    resolved = join_lookup(
        resolved_urls, org_links.toDF("owned_url", "org_uuid"), "owned_url"
    )
    return resolved.select(*companies.columns, "profile_url", "org_uuid")


def resolve_urls(
    companies: DataFrame, crosswalk: DataFrame, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Add only ``profile_url``, as in ``resolve_ids``: use the company link and fall back to the registry link."""
    is_skewed = join_may_exceed_limit(
        (drawn_from or companies, "registry_id"),
        (crosswalk, "registry_id"),
        (crosswalk, "company_id"),
    )
    by_company = valid_links(crosswalk, "company_id", "profile_url")
    by_registry = valid_links(crosswalk, "registry_id", "profile_url").toDF(
        "fallback", "registry_url"
    )
    linked = attach_product(companies, by_company, "company_id", crowded=is_skewed)
    linked = linked.withColumn(
        "fallback", F.when(F.isnull("profile_url"), F.col("registry_id"))
    )
    resolved = attach_product(
        linked, by_registry, "fallback", crowded=is_skewed, salt_nulls_by="company_id"
    )
    return conform(
        resolved,
        *companies.columns,
        profile_url=F.coalesce("profile_url", "registry_url"),
    )


def grade_links(crosswalk: DataFrame, organizations: DataFrame) -> DataFrame:
    """Add ``org_uuid`` and a ``link_status`` (incomplete, stale, ambiguous or ok) to every link."""

    def find_duplicate_urls(df: DataFrame) -> DataFrame:
        return df.groupBy("profile_url").count().filter(F.col("count") > 1)

    ambiguous_urls = union_tables(
        find_duplicate_urls(organizations),
        find_duplicate_urls(valid_links(crosswalk, "profile_url", "company_id")),
    )
    flagged = flag_matches(crosswalk, ambiguous_urls, "profile_url", name="contested")
    links = with_org_uuid(flagged, organizations, drawn_from=crosswalk)
    status = (
        F.when(
            F.col("profile_url").isNull()
            | F.coalesce("registry_id", "company_id").isNull(),
            "incomplete",
        )
        .when(F.col("org_uuid").isNull(), "stale")
        .when(F.col("contested"), "ambiguous")
        .otherwise("ok")
    )
    return conform(links, *crosswalk.columns, "org_uuid", link_status=status)


def country_disagreements(
    organizations: DataFrame,
    b_companies: DataFrame,
    crosswalk: DataFrame,
    config: StudyConfig,
) -> DataFrame:
    """Count linked pairs by each source's country, with the region before and after source B's override."""
    a_side = conform(organizations, "profile_url", a_country="country_code")
    b_side = conform(
        b_companies,
        "company_id",
        b_country=recode("nation_code", config.b_country_codes),
    )
    linked_b = join_required(
        valid_links(crosswalk, "profile_url", "company_id"), b_side, "company_id"
    )
    # Pre-aggregate each side by URL and multiply the counts to avoid join fan-out.
    url_counts = join_required(
        a_side.groupBy("profile_url", "a_country").agg(F.count("*").alias("a_count")),
        linked_b.groupBy("profile_url", "b_country").agg(F.count("*").alias("b_count")),
        "profile_url",
    )
    pair_counts = url_counts.groupBy("a_country", "b_country").agg(
        F.sum(F.col("a_count") * F.col("b_count")).alias("pairs")
    )
    return conform(
        pair_counts.withColumn("final_country", F.coalesce("b_country", "a_country")),
        *pair_counts.columns,
        region_before=target_region("a_country", config),
        region_after=target_region("final_country", config),
    )


def website_candidates(
    organizations: DataFrame, b_companies: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return candidate matches for unlinked source B companies whose web host occurs exactly once in each source."""

    def filter_unique_hosts(df: DataFrame) -> DataFrame:
        agg_exprs = [F.any_value(name).alias(name) for name in df.drop("host").columns]
        hosts = (
            df.dropna(subset=["host"])
            .groupBy("host")
            .agg(F.count("*").alias("users"), *agg_exprs)
        )
        return hosts.filter(F.col("users") == 1).drop("users")

    a_side = conform(
        organizations,
        "org_uuid",
        "org_name",
        "profile_url",
        host=web_host("homepage_url"),
    )
    b_side = conform(
        b_companies, "company_id", "company_name", host=web_host("website")
    )
    matched = filter_unique_hosts(b_side).join(filter_unique_hosts(a_side), "host")
    return anti_join(
        matched, crosswalk.dropna(subset=["profile_url"]), "company_id"
    ).select(
        "company_id", "company_name", "org_uuid", "org_name", "profile_url", "host"
    )


def identifier_clusters(crosswalk: DataFrame) -> DataFrame:
    """Assign each identifier to a cluster, its connected component in the crosswalk graph.

    The cluster ID is the smallest identifier. A cluster is ambiguous if it contains multiple identifiers of
    the same type, because that company's deals are then counted more than once.
    """
    node_ids = [
        F.concat(F.lit(f"{prefix}:"), F.col(name).cast("string"))
        for name, prefix in IDENTIFIER_PREFIXES.items()
    ]
    # Connect the three identifiers of each link in a cycle, skipping nulls.
    cycle_edges = [
        F.struct(
            node_ids[i].alias("node"),
            F.coalesce(*node_ids[i + 1 :], *node_ids[: i + 1]).alias("neighbour"),
        )
        for i in range(len(node_ids))
    ]
    edges = crosswalk.select(F.inline(F.array(*cycle_edges))).dropna()
    components = materialize(connected_components(edges))
    type_counts = [
        F.count_if(F.col("node").startswith(f"{prefix}:"))
        for prefix in IDENTIFIER_PREFIXES.values()
    ]
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        (F.greatest(*type_counts) > 1).alias("ambiguous"),
    )
    return (
        enrich(components, clusters, "component")
        .drop("component")
        .withColumnRenamed("node", "identifier")
    )
