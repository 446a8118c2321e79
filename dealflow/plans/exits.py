"""Exit events (acquisitions and IPOs), after which a company is no longer private and independent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.config import StudyConfig
from dealflow.functions.measures import total
from dealflow.operators.joins import enrich, join_required
from dealflow.operators.ranking import first_per_key
from dealflow.operators.rows import conform, explode_slices
from dealflow.plans.attribution import attribute_deals_b


def mark_independent_a(rounds: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Add ``independent``, true if the company was not acquired before the year of the round."""
    exits = acquisitions.groupBy("org_uuid").agg(F.min("deal_year").alias("exit_year"))
    is_independent = F.col("exit_year").isNull() | (
        F.col("deal_year") <= F.col("exit_year")
    )
    return conform(
        enrich(rounds, exits, "org_uuid"),
        *rounds.columns,
        independent=is_independent.eqNullSafe(True),
    )


def mark_independent_b(rounds: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Add ``independent``, true if the company was never acquired or has an acquisition in a later year."""
    exits = acquisitions.groupBy("registry_id").agg(
        F.max("deal_year").alias("exit_year")
    )
    is_independent = F.col("exit_year").isNull() | (
        F.col("deal_year") < F.col("exit_year")
    )
    return conform(
        enrich(rounds, exits, "registry_id"),
        *rounds.columns,
        independent=is_independent.eqNullSafe(True),
    )


def censor_after_first_acquisition(
    rounds: DataFrame, acquisitions: DataFrame
) -> DataFrame:
    """Keep source A's rounds up to and including the year of the company's first acquisition, if any."""
    return (
        mark_independent_a(rounds, acquisitions)
        .filter("independent")
        .drop("independent")
    )


def censor_from_last_acquisition(
    rounds: DataFrame, acquisitions: DataFrame
) -> DataFrame:
    """Keep source B's rounds strictly before the year of the company's last acquisition, if any."""
    return (
        mark_independent_b(rounds, acquisitions)
        .filter("independent")
        .drop("independent")
    )


def censored_deals_b(
    venture_deals: DataFrame, acquisitions: DataFrame, config: StudyConfig
) -> DataFrame:
    """Return source B's rounds raised while the company was independent, with countries and regions."""
    deals = attribute_deals_b(
        censor_from_last_acquisition(venture_deals, acquisitions), config
    )
    return deals.select(
        "deal_key",
        "deal_year",
        "company_id",
        "registry_id",
        "profile_url",
        "round_total",
        "firm_share",
        "target_country",
        "target_region",
        "investor_country",
        "investor_region",
    ).distinct()


def rounds_by_listing_date(funding_rounds: DataFrame, ipos: DataFrame) -> DataFrame:
    """Return the distinct rounds matching each ``keep_rule``: after the first listing, or before the last.

    A company that never listed, or has an undated listing, matches both. Only the first and last listing
    dates matter, so listings are aggregated per company to avoid join fan-out.
    """
    listings = ipos.groupBy("org_uuid").agg(
        F.min("went_public_on").alias("first_listing"),
        F.max("went_public_on").alias("last_listing"),
        F.bool_and(F.col("went_public_on").isNotNull()).alias("all_dated"),
    )
    columns = ["round_uuid", "org_uuid", "announced_on", "raised_amount_usd"]
    rounds = enrich(funding_rounds.select(*columns), listings, "org_uuid").distinct()
    is_exempt = ~F.col("all_dated").eqNullSafe(True)
    rules = {
        "after_listing": is_exempt | (F.col("first_listing") < F.col("announced_on")),
        "before_listing": is_exempt | (F.col("last_listing") > F.col("announced_on")),
    }
    return explode_slices(rounds, rules, "keep_rule").select("keep_rule", *columns)


def first_acquisitions(acquisitions: DataFrame) -> DataFrame:
    """Return the latest version of each company's first acquisition, with its acquisition count as ``purchases``."""
    valid_acquisitions = acquisitions.dropna(subset=["acquiree_uuid"])
    sort_order = [
        F.asc_nulls_last("acquired_on"),
        F.asc_nulls_last("acquisition_uuid"),
        F.desc_nulls_last("updated_at"),
        F.desc_nulls_last("price_usd"),
        F.asc_nulls_last("acquirer_uuid"),
    ]
    counts = valid_acquisitions.groupBy("acquiree_uuid").agg(
        F.count_distinct("acquisition_uuid").alias("purchases")
    )
    earliest = first_per_key(valid_acquisitions, ["acquiree_uuid"], sort_order)
    return earliest.join(counts, "acquiree_uuid").select(
        "acquiree_uuid",
        "acquisition_uuid",
        "acquired_on",
        "price_usd",
        "acquirer_uuid",
        "purchases",
    )


def funding_before_exit(
    funding_rounds: DataFrame, acquisitions: DataFrame
) -> DataFrame:
    """Compare each company's first acquisition price with its funding through the exit year and after it."""
    exit_sort_key = F.struct(
        -F.unix_date("acquired_on"), "price_usd"
    )  # Earliest date, then highest price.
    exits = (
        acquisitions.dropna(subset=["acquiree_uuid", "acquired_on"])
        .groupBy(F.col("acquiree_uuid").alias("org_uuid"))
        .agg(
            F.year(F.min("acquired_on")).alias("exit_year"),
            F.max(exit_sort_key)["price_usd"].alias("price_usd"),
        )
    )
    rounds = (
        join_required(funding_rounds.dropna(subset=["announced_on"]), exits, "org_uuid")
        .groupBy("org_uuid", "exit_year", "round_uuid")
        .agg(
            F.year(F.min("announced_on")).alias("deal_year"),
            F.max("raised_amount_usd").alias("amount"),
        )
    )
    is_pre_exit = F.col("deal_year") <= F.col("exit_year")
    funding_totals = rounds.groupBy("org_uuid").agg(
        F.count_if(is_pre_exit).alias("rounds_before"),
        total(F.when(is_pre_exit, F.col("amount"))).alias("raised_before_usd"),
        F.count_if(~is_pre_exit).alias("rounds_after"),
        total(F.when(~is_pre_exit, F.col("amount"))).alias("raised_after_usd"),
    )
    return (
        exits.join(funding_totals, "org_uuid", "left")
        .fillna(0, subset=funding_totals.columns[1:])
        .withColumn("price_multiple", F.try_divide("price_usd", "raised_before_usd"))
    )
