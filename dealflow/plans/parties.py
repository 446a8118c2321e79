"""Lookup tables for the two parties to a source A deal: the target company and the investor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealflow.operators.joins import enrich
from dealflow.operators.products import attach_product
from dealflow.operators.rows import conform
from dealflow.operators.skew import has_high_fan_out, join_may_exceed_limit
from dealflow.plans.linking import company_links
from dealflow.session import locked_cached_property
from dealflow.sources.scratch import materialize
from dealflow.sources.tables import Tables


class PartyLookups:
    """Lazily built lookup tables shared by funding rounds and acquisitions.

    Set ``stored`` to materialize each lookup once when a job uses it in several steps. Deliveries with the same
    organizations have the same investors, so they can reuse another instance's lookup through ``investors_of``.
    """

    def __init__(
        self,
        tables: Tables,
        stored: bool = False,
        investors_of: PartyLookups | None = None,
    ) -> None:
        self._tables = tables
        self._stored = stored
        self._investors_of = investors_of

    @locked_cached_property
    def targets(self) -> DataFrame:
        """URL, province and status by ``org_uuid``, with one row per source B link and that link's country."""
        countries = conform(
            self._tables["b_companies"], "company_id", b_country="nation_code"
        )
        links = enrich(
            company_links(self._tables["crosswalk"]), countries, "company_id"
        )
        profiles = self._tables["organizations"].select(
            "org_uuid", "profile_url", "province", "org_status"
        )
        is_skewed = join_may_exceed_limit(
            *(
                (self._tables[name], "profile_url")
                for name in ("organizations", "crosswalk")
            )
        )
        return self._kept(
            attach_product(profiles, links, "profile_url", crowded=is_skewed)
        )

    @locked_cached_property
    def investors(self) -> DataFrame:
        """The investor lookup built by ``investor_profiles``."""
        if self._investors_of:
            return self._investors_of.investors
        return self._kept(investor_profiles(self._tables["organizations"]))

    def _kept(self, lookup: DataFrame) -> DataFrame:
        return materialize(lookup) if self._stored else lookup

    def with_target(self, deals: DataFrame) -> DataFrame:
        """Enrich ``deals`` with the target columns it does not already have."""
        target_lookup = self.targets.drop(
            *(name for name in deals.columns if name != "org_uuid")
        )
        return attach_product(
            deals,
            target_lookup,
            "org_uuid",
            crowded=has_high_fan_out(self._tables["crosswalk"], "profile_url"),
        )


def investor_profiles(organizations: DataFrame) -> DataFrame:
    """Return an investor profile per organization: its location and its direct parent's name and country."""
    parents = conform(
        organizations,
        parent_uuid="org_uuid",
        parent_name="org_name",
        parent_country="country_code",
    )
    investors = conform(
        organizations,
        "parent_uuid",
        investor_uuid="org_uuid",
        investor_country="country_code",
        investor_province="province",
    )
    return enrich(
        investors, parents, "parent_uuid", salt_nulls_by="investor_uuid"
    ).drop("parent_uuid")
