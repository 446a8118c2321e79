"""Monte Carlo intervals for estimated totals, assuming undisclosed amounts are distributed like similar disclosed ones.

The study imputes each undisclosed amount with a median. Each trial instead samples one of the distinct amounts used for
that median, independently per deal. Amounts are right-skewed, so simulated totals tend to exceed the point estimates.
Sampling hashes the deal and trial number, so it is deterministic across reruns and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from dealflow.config import StudyConfig
from dealflow.functions.measures import total
from dealflow.operators.joins import join_required
from dealflow.operators.medians import group_at_level, level_columns
from dealflow.operators.ranking import with_positions
from dealflow.operators.rows import conform, union_tables
from dealflow.plans.imputation import deal_levels
from dealflow.session import shuffle_partitions
from dealflow.sources.scratch import materialize, materialize_all

# This trial count gives a standard error of 0.004 for a quantile's level and at most 0.01 for a probability.
TRIALS = 3_000
QUANTILES = {"low_sum": 0.05, "high_sum": 0.95}

_CELL_KEYS = ("target_region", "deal_kind", "deal_year")

# Each simulation row holds a batch of about this many deals and a page of at most this many amounts (2 MB).
_BUNDLE_DEALS = 1_000
_PAGE_AMOUNTS = 1 << 18

# Round totals (in millions) to the cent so that ties do not depend on floating-point summation order.
_TIE_DIGITS = 8


def estimate_intervals(
    df: DataFrame, amounts: DataFrame, config: StudyConfig, trials: int = TRIALS
) -> DataFrame:
    """Compute the study's sums, the exact expected total, its ``QUANTILES`` and the probability that it exceeds
    every other region's, by region, deal kind and year. A null kind or year marks a subtotal.

    ``df`` holds the deal rows with their ``imputation_level``, and ``amounts`` the values used for each median.
    """
    levels = deal_levels(config)
    is_imputed = F.col("imputation_level") > 0
    deals = df.groupBy(
        *_CELL_KEYS,
        F.when(is_imputed, F.col("deal_uuid")).alias("deal_uuid"),
        F.when(
            is_imputed, F.to_json(group_at_level(F.col("imputation_level"), levels))
        ).alias("group"),
    ).agg(
        total("disclosed_value").alias("disclosed"),
        total(F.when(is_imputed, F.col("estimated_value"))).alias("imputed"),
        F.sum(F.when(is_imputed, 1 / F.col("investor_count"))).alias("weight"),
    )
    amounts = conform(
        amounts,
        group=F.to_json(F.struct("level", *level_columns(levels))),
        amount="round_total",
    )
    indexed_amounts = with_positions(
        amounts, [], [F.col("group"), F.col("amount")], F.lit(1)
    )
    deals, amounts = materialize_all(
        deals, conform(indexed_amounts, "group", "amount", slot="preceding")
    )

    group_stats = amounts.groupBy("group").agg(
        F.min("slot").alias("first_slot"),
        F.count("*").alias("slots"),
        F.avg("amount").alias("mean"),
    )
    imputed_deals = materialize(join_required(deals, group_stats, "group"))
    contributions = union_tables(
        deals,
        conform(imputed_deals, *_CELL_KEYS, expected=F.col("weight") * F.col("mean")),
    )
    aggregations = (
        total(name).alias(name) for name in ("disclosed", "imputed", "expected")
    )
    cells = materialize(_group_with_subtotals(contributions).agg(*aggregations))
    return _summarize(cells, _simulate_totals(imputed_deals, amounts, trials), trials)


def _simulate_totals(
    imputed_deals: DataFrame, amounts: DataFrame, trials: int
) -> DataFrame:
    """Sum the sampled amounts per cell and trial as ``drawn``. Rows of the same deal and group share a sample.

    Samples outnumber deals by thousands to one, so they are never exploded into rows. Each batch of deals is joined
    to every page of its group's amounts and sums the samples whose index falls within that page.
    """
    groups = imputed_deals.groupBy("group", "first_slot").agg(
        F.ceil(F.count("*") / _BUNDLE_DEALS).alias("bundles")
    )
    seed = F.xxhash64("deal_uuid", "group")
    batches = (
        join_required(imputed_deals, groups.drop("first_slot"), "group")
        .groupBy(
            *_CELL_KEYS,
            "group",
            "slots",
            F.pmod(seed, F.col("bundles")).alias("bundle"),
        )
        .agg(F.collect_list(F.struct(seed.alias("seed"), "weight")).alias("deals"))
    )
    page_start = (
        F.floor((F.col("slot") - F.col("first_slot")) / _PAGE_AMOUNTS) * _PAGE_AMOUNTS
    )
    pages = (
        join_required(amounts, groups.drop("bundles"), "group")
        .groupBy("group", page_start.alias("page_start"))
        .agg(F.sort_array(F.collect_list("amount")).alias("page"))
    )

    def simulate_trial(trial: Column) -> Column:
        def add_sample(acc: Column, deal: Column) -> Column:
            offset = F.pmod(F.xxhash64(deal["seed"], trial), F.col("slots")) - F.col(
                "page_start"
            )
            return acc + F.coalesce(
                deal["weight"] * F.get("page", offset.cast("int")), F.lit(0.0)
            )

        return F.struct(
            trial.alias("trial"),
            F.aggregate("deals", F.lit(0.0), add_sample).alias("drawn"),
        )

    # There are few rows until the trials are exploded. An explicit partition count prevents AQE coalescing.
    joined = batches.join(pages.hint("merge"), "group")
    repartitioned = joined.repartition(
        shuffle_partitions(imputed_deals.sparkSession),
        *_CELL_KEYS,
        "group",
        "bundle",
        "page_start",
    )
    partial_sums = repartitioned.select(
        *_CELL_KEYS,
        F.inline(F.transform(F.sequence(F.lit(1), F.lit(trials)), simulate_trial)),
    )
    trial_totals = partial_sums.groupBy(*_CELL_KEYS, "trial").agg(
        F.sum("drawn").alias("drawn")
    )
    return _group_with_subtotals(trial_totals, "trial").agg(
        F.sum("drawn").alias("drawn")
    )


def _summarize(cells: DataFrame, trial_totals: DataFrame, trials: int) -> DataFrame:
    measures = cells.drop(*_CELL_KEYS).columns
    grouped = union_tables(
        cells.withColumn("trial", _explode_trials(trials)), trial_totals
    ).groupBy(*_CELL_KEYS, "trial")
    outcomes = grouped.agg(
        *(F.max(name).alias(name) for name in measures), total("drawn").alias("drawn")
    )
    rounded_total = F.round(F.col("disclosed") + F.col("drawn"), _TIE_DIGITS)
    max_rank = F.count("*").over(
        Window.partitionBy("deal_kind", "deal_year", "trial").orderBy(
            rounded_total.desc()
        )
    )
    quantiles = (
        F.expr(f"percentile_disc({level}) WITHIN GROUP (ORDER BY drawn)").alias(name)
        for name, level in QUANTILES.items()
    )
    ranked = outcomes.withColumn("leads", (max_rank == 1).cast("int"))
    summary = ranked.groupBy(*_CELL_KEYS, *measures).agg(
        *quantiles, F.avg("leads").alias("lead_probability")
    )
    undisclosed_columns = {"estimated_sum": "imputed", "expected_sum": "expected"} | {
        name: name for name in QUANTILES
    }
    return conform(
        summary,
        *_CELL_KEYS,
        disclosed_sum="disclosed",
        **{
            name: F.col("disclosed") + F.col(column)
            for name, column in undisclosed_columns.items()
        },
        lead_probability="lead_probability",
    )


def _group_with_subtotals(df: DataFrame, *keys: str) -> GroupedData:
    region, kind, year = _CELL_KEYS
    return df.groupingSets(
        [[region, *dims, *keys] for dims in ((kind, year), (kind,), (year,), ())],
        *_CELL_KEYS,
        *keys,
    )


def _explode_trials(trials: int) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(trials)))
