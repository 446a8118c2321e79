"""The seven company and deal extracts used by a study, computed from raw tables or read from storage."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame

from dealflow.config import StudyConfig
from dealflow.operators.joins import keep_members
from dealflow.operators.sifting import bloom_prefilter
from dealflow.operators.skew import has_hot_key
from dealflow.plans import companies, deals
from dealflow.plans.parties import PartyLookups
from dealflow.session import run_concurrently, locked_cached_property
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import Tables

EXTRACT_PLANS = {
    "topic_companies_a": companies.topic_companies_a,
    "topic_companies_b": companies.topic_companies_b,
    "matched_companies": companies.matched_companies,
    "venture_deals_a": deals.venture_deals_a,
    "acquisitions_a": deals.acquisitions_a,
    "venture_deals_b": deals.venture_deals_b,
    "acquisitions_b": deals.acquisitions_b,
}


def plan_extracts(tables: Tables, config: StudyConfig) -> dict[str, DataFrame]:
    """Plan each extract independently and return the DataFrames keyed by name."""
    extracts = run_concurrently(
        tables.spark, [partial(plan, tables, config) for plan in EXTRACT_PLANS.values()]
    )
    return dict(zip(EXTRACT_PLANS, extracts))


class Extracts(Protocol):
    """Common interface for computed and stored extracts."""

    def get(self, name: str) -> DataFrame:
        """Return the full extract for a name in ``EXTRACT_PLANS``."""

    def reusable(self, name: str, *columns: str) -> DataFrame:
        """Return an extract, optionally projected to ``columns``, in a form that is cheap to read repeatedly."""

    @property
    def venture_rounds(self) -> DataFrame:
        """The rounds and targets of ``venture_deals_a``, for steps that ignore investors. May contain duplicates."""

    @property
    def whole_purchases(self) -> DataFrame:
        """The rows of ``acquisitions_a``, for steps that do not need the acquirer's parent columns."""

    def split(self, rounds: DataFrame) -> DataFrame:
        """Return the rows of ``venture_deals_a`` for ``rounds``, a subset of ``venture_rounds``."""

    @property
    def has_hot_round(self) -> bool:
        """Whether any round is a hot key, with more rows than one task should handle."""


class ComputedExtracts:
    """Extracts planned lazily from the raw tables, so that a job computes only what it uses."""

    def __init__(
        self, tables: Tables, config: StudyConfig, parties: PartyLookups | None = None
    ) -> None:
        self._tables = tables
        self._config = config
        self._parties = parties or PartyLookups(tables, stored=True)

    def get(self, name: str) -> DataFrame:
        if name == "venture_deals_a":
            rounds = self._alongside_investors(lambda: self.venture_rounds)
            return deals.split_equally(
                rounds, self._tables["investments"], self._parties, self.has_hot_round
            )
        if name == "acquisitions_a":
            return deals.acquisitions_a(self._tables, self._config, self._parties)
        return EXTRACT_PLANS[name](self._tables, self._config)

    def reusable(self, name: str, *columns: str) -> DataFrame:
        return materialize(self.get(name).select(*columns or "*"))

    @locked_cached_property
    def venture_rounds(self) -> DataFrame:
        return deals.venture_rounds(self._tables, self._config, self._parties)

    @property
    def whole_purchases(self) -> DataFrame:
        return deals.whole_purchases(self._tables, self._config, self._parties)

    def split(self, rounds: DataFrame) -> DataFrame:
        rounds = self._alongside_investors(partial(materialize, rounds))
        candidates = bloom_prefilter(
            self._tables["investments"].drop("updated_at"), rounds, "round_uuid"
        )
        investments = keep_members(candidates, rounds, "round_uuid")
        if self.has_hot_round:
            # Materialize because the skew join plan reads the investments three times.
            investments = materialize(investments)
        return deals.split_equally(
            rounds, investments, self._parties, self.has_hot_round
        )

    @locked_cached_property
    def has_hot_round(self) -> bool:
        return deals.has_hot_round(self._tables)

    def _alongside_investors(self, rounds: Callable[[], DataFrame]) -> DataFrame:
        """Return ``rounds()``, concurrently building the investor lookup and checking for skew."""
        steps = [rounds, lambda: self._parties.investors, lambda: self.has_hot_round]
        return run_concurrently(self._tables.spark, steps)[0]


class StoredExtracts:
    """Extracts written by a previous refresh."""

    def __init__(self, stored: Mapping[str, DataFrame]) -> None:
        self._stored = stored

    def get(self, name: str) -> DataFrame:
        return self._stored[name]

    def reusable(self, name: str, *columns: str) -> DataFrame:
        return self.get(name).select(*columns or "*")

    @property
    def venture_rounds(self) -> DataFrame:
        return self.get("venture_deals_a")

    @property
    def whole_purchases(self) -> DataFrame:
        return self.get("acquisitions_a")

    def split(self, rounds: DataFrame) -> DataFrame:
        return rounds

    @locked_cached_property
    def has_hot_round(self) -> bool:
        return has_hot_key(self.venture_rounds, "round_uuid")
