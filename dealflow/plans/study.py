"""The pipeline from extracts to the deal fact table and source reconciliation, in the order the methodology requires.

Step order affects the results. Country overrides are applied before medians are computed. Medians use all
companies and years, before any round is filtered out. The sources are reconciled before imputation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealflow.config import StudyConfig
from dealflow.operators.joins import keep_members
from dealflow.operators.rows import filter_years, union_tables
from dealflow.operators.sifting import bloom_prefilter
from dealflow.plans import audit, intervals, reconciliation
from dealflow.plans.attribution import attribute_deals, normalize_deals
from dealflow.plans.companies import company_universe, label_backlog
from dealflow.plans.exits import censor_after_first_acquisition
from dealflow.plans.extracts import ComputedExtracts, Extracts
from dealflow.plans.fact import build_fact, filter_in_scope, with_application_codes
from dealflow.plans.imputation import deal_amounts, deal_medians, impute
from dealflow.session import run_concurrently, locked_cached_property
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import Tables


class Study:
    """A single run of the study. Shared intermediate results are computed on first use and cached."""

    def __init__(
        self, spark: SparkSession, extracts: Extracts, config: StudyConfig
    ) -> None:
        self.spark = spark
        self.extracts = extracts
        self.config = config

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, config: StudyConfig
    ) -> Study:
        """Create a study that reads directly from the raw tables in ``data_dir``."""
        return cls(spark, ComputedExtracts(Tables(spark, data_dir), config), config)

    @locked_cached_property
    def universe(self) -> DataFrame:
        """The company URLs and application codes in scope for the study."""
        return materialize(company_universe(*self.topic_lists))

    @locked_cached_property
    def topic_lists(self) -> list[DataFrame]:
        """Source A's and source B's topic companies."""
        return self._extracts("topic_companies_a", "topic_companies_b")

    @locked_cached_property
    def purchases(self) -> DataFrame:
        """Source A's acquisitions, used both as deals and to censor their targets' later rounds."""
        return self.extracts.reusable("acquisitions_a")

    @locked_cached_property
    def medians(self) -> DataFrame:
        """The medians used to impute undisclosed amounts."""
        return materialize(
            deal_medians(self.extracts.venture_rounds, self.purchases, self.config)
        )

    def attributed_deals(self) -> DataFrame:
        """Return all source A deals, attributed to countries, parent companies and regions."""
        load_venture_deals = partial(self.extracts.get, "venture_deals_a")
        venture_deals, acquisitions = run_concurrently(
            self.spark, [load_venture_deals, lambda: self.purchases]
        )
        return attribute_deals(
            venture_deals, acquisitions, self.config, self.extracts.has_hot_round
        )

    def imputed_deals(self) -> DataFrame:
        """Return all attributed deals with undisclosed amounts imputed."""
        return self._with_estimates(self.attributed_deals)

    def fact(self) -> DataFrame:
        """Build the deal fact table."""
        return build_fact(self._with_estimates(self.reported_rows), self.universe)

    def facts_by_labels(self, relabelled: Study) -> list[DataFrame]:
        """Build fact tables for this study and one that differs only in application codes, sharing the imputed rows."""
        tasks = [
            lambda: materialize(self._with_estimates(self.reported_rows)),
            lambda: relabelled.universe,
        ]
        deals, relabelled_universe = run_concurrently(self.spark, tasks)
        return [
            build_fact(deals, universe)
            for universe in (self.universe, relabelled_universe)
        ]

    def estimate_intervals(self, trials: int = intervals.TRIALS) -> DataFrame:
        """Compute uncertainty intervals for the fact table's estimated totals."""
        deals = with_application_codes(
            self._with_estimates(self.reported_rows), self.universe
        )
        amounts = deal_amounts(
            self.extracts.venture_rounds, self.purchases, self.config
        )
        return intervals.estimate_intervals(deals, amounts, self.config, trials)

    def reported_rows(self) -> DataFrame:
        """Return the attributed deals in scope for the fact table, without imputed amounts or application codes.

        Scope filters and censoring apply at the round level, so they run before the investor join.
        """
        return self._attribute(*self._reported_deals())

    def overlap(self) -> DataFrame:
        """Return both sources' disclosed, uncensored deals for source B's topic companies."""
        return reconciliation.overlap_deals(self.compared_rows())

    def compared_rows(self) -> DataFrame:
        """Return the rows of ``overlap`` before deduplication, with all columns."""
        tasks = [
            lambda: self._attribute(
                *self._comparable_a(self.extracts.get("acquisitions_a"))
            ),
            self._comparable_b,
        ]
        return reconciliation.stack_sources(*run_concurrently(self.spark, tasks))

    def reconciled_totals(self) -> DataFrame:
        """Return both sources' yearly totals per company. These use deal-level amounts and need no investor data."""

        def build_deals_a() -> DataFrame:
            return normalize_deals(
                *self._comparable_a(self.extracts.whole_purchases), self.config
            )

        source_dfs = run_concurrently(self.spark, [build_deals_a, self._comparable_b])
        return reconciliation.reconcile_totals(
            reconciliation.stack_sources(*source_dfs)
        )

    def label_backlog(self) -> DataFrame:
        """Return the companies in the fact table that still need an application code."""
        reported_deals = union_tables(*self._reported_deals())
        unlabelled = keep_members(
            self.universe.filter("application_code IS NULL"),
            reported_deals,
            "profile_url",
        )
        return label_backlog(materialize(unlabelled), *self.topic_lists)

    def company_provenance(self) -> DataFrame:
        """Count the study's companies by source list and deal activity."""
        reported_deals = union_tables(*self._reported_deals())
        rounds = censor_after_first_acquisition(
            self.extracts.venture_rounds, self.purchases
        )
        return audit.company_provenance(
            self.universe, reported_deals, rounds, self.purchases
        )

    def stage_audit(self, fact: DataFrame) -> DataFrame:
        """Return the row count of each pipeline stage up to ``fact``."""
        extract_dfs = self._extracts(
            "topic_companies_a", "venture_deals_b", "acquisitions_b"
        )
        return audit.stage_audit(
            self.imputed_deals(), self.purchases, *extract_dfs, fact
        )

    def top_target_countries(self, k: int = 10) -> DataFrame:
        """Return each source's top ``k`` target countries by venture row count."""
        return audit.top_target_countries(
            *self._extracts("venture_deals_a", "venture_deals_b"), k, self.config
        )

    def _extracts(self, *names: str) -> list[DataFrame]:
        return run_concurrently(
            self.spark, [partial(self.extracts.get, name) for name in names]
        )

    def _with_estimates(self, load_deals: Callable[[], DataFrame]) -> DataFrame:
        deals, medians = run_concurrently(
            self.spark, [load_deals, lambda: self.medians]
        )
        return impute(deals, medians, self.config)

    def _reported_deals(self) -> tuple[DataFrame, DataFrame]:
        """Return the rounds (not yet split by investor) and acquisitions in scope for the fact table."""
        universe, acquisitions = run_concurrently(
            self.spark, [lambda: self.universe, lambda: self.purchases]
        )
        rounds = filter_in_scope(self.extracts.venture_rounds, universe, self.config)
        return censor_after_first_acquisition(rounds, acquisitions), filter_in_scope(
            acquisitions, universe, self.config
        )

    def _attribute(self, rounds: DataFrame, acquisitions: DataFrame) -> DataFrame:
        return attribute_deals(
            self.extracts.split(rounds),
            acquisitions,
            self.config,
            self.extracts.has_hot_round,
        )

    @locked_cached_property
    def _compared_companies(self) -> DataFrame:
        return self.extracts.reusable("topic_companies_b", "company_id", "profile_url")

    def _comparable_a(self, acquisitions: DataFrame) -> list[DataFrame]:
        rounds = filter_years(self.extracts.venture_rounds, self.config.first_deal_year)
        rounds = bloom_prefilter(rounds, self._compared_companies, "profile_url")
        return [
            keep_members(df, self._compared_companies, "profile_url")
            for df in (rounds, acquisitions)
        ]

    def _comparable_b(self) -> DataFrame:
        load_extracts = partial(
            self._extracts, "venture_deals_b", "acquisitions_b", "matched_companies"
        )
        companies, (rounds, acquisitions, matched) = run_concurrently(
            self.spark, [lambda: self._compared_companies, load_extracts]
        )
        return reconciliation.comparable_deals_b(
            rounds, acquisitions, companies, matched, self.config
        )
