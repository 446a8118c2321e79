"""Analyst queues that record each newly delivered company or acquisition of interest exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dealflow.config import StudyConfig
from dealflow.functions.text import first_topic_match
from dealflow.operators.joins import enrich, anti_join
from dealflow.operators.rows import conform
from dealflow.plans.companies import filter_eligible_topic_companies
from dealflow.plans.parties import investor_profiles
from dealflow.sources.merged import MergeOnReadTable
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.scratch import materialize, scratch_scope
from dealflow.streaming.inbox import create_checkpointed_writer

_QUEUE_ENTRY_SCHEMA = """
    org_uuid string, org_name string, profile_url string, country_code string, description string,
    matched_text string
"""

_ALERT_SCHEMA = """
    acquisition_uuid string, acquired_on date, acquiree_uuid string, acquirer_uuid string,
    buyer_country string, through_parent boolean
"""


def get_unlabeled_companies(
    organizations: DataFrame,
    ipos: DataFrame,
    applications: DataFrame,
    config: StudyConfig,
) -> DataFrame:
    """Return topic companies without an application code, along with the text that matched a topic pattern."""
    labeled = applications.dropna(subset=["application_code"])
    return conform(
        anti_join(
            filter_eligible_topic_companies(organizations, ipos, config),
            labeled,
            "org_uuid",
        ),
        "org_uuid",
        "org_name",
        "profile_url",
        "country_code",
        "description",
        matched_text=first_topic_match(F.col("description"), config.topic_patterns),
    )


class _AppendOnlyQueue:
    """An append-only queue that stores each entry exactly once, even across restarts.

    Entries are deduplicated on ``dedup_keys`` against the stored table. Streaming state is avoided because it would
    grow in executor memory and disable adaptive query execution.
    """

    def __init__(
        self, folder: OutputDirectory, schema: str, dedup_keys: list[str]
    ) -> None:
        self.folder = folder
        self.identity = dedup_keys
        self.entries = MergeOnReadTable(
            folder.subfolder("entries"),
            schema,
            lambda df: df.dropDuplicates(dedup_keys),
            key=dedup_keys[0],
        )

    @scratch_scope()
    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the entries of a micro-batch that did not appear in any earlier batch."""
        incoming = materialize(batch_df)
        existing = self.entries.rows(before=batch_id, near=incoming)
        join_conditions = [
            incoming[name].eqNullSafe(existing[name]) for name in self.identity
        ]
        self.entries.append(
            batch_id, incoming.join(existing, join_conditions, "left_anti")
        )

    def read(self) -> DataFrame:
        """Return all stored entries."""
        return self.entries.rows()


class LabelQueue(_AppendOnlyQueue):
    """A queue of companies for analysts to label, keeping the first delivered record of each."""

    def __init__(self, out: OutputDirectory, config: StudyConfig) -> None:
        super().__init__(
            out.subfolder("label_queue"), _QUEUE_ENTRY_SCHEMA, ["org_uuid"]
        )
        self.config = config

    def writer(
        self, organizations: DataFrame, ipos: DataFrame, applications: DataFrame
    ) -> DataStreamWriter:
        """Return an unstarted writer that filters the ``organizations`` stream against two static lookup tables."""
        entries = get_unlabeled_companies(
            organizations, ipos, applications, self.config
        )
        return create_checkpointed_writer(entries, self.folder).foreachBatch(
            self.take_in
        )


def filter_focus_acquisitions(
    acquisitions: DataFrame, organizations: DataFrame, config: StudyConfig
) -> DataFrame:
    """Return home-country acquisitions by focus-region buyers, using the country of the buyer's parent if known."""
    parent_countries = conform(
        investor_profiles(organizations),
        "parent_country",
        acquirer_uuid="investor_uuid",
    ).dropna()
    home_acquisitions = acquisitions.filter(
        F.col("acquiree_country_code").isin(*config.home_countries)
    )
    enriched_acquisitions = conform(
        enrich(home_acquisitions, materialize(parent_countries), "acquirer_uuid"),
        "acquisition_uuid",
        "acquired_on",
        "acquiree_uuid",
        "acquirer_uuid",
        buyer_country=F.coalesce("parent_country", "acquirer_country_code"),
        through_parent=~F.col("acquirer_country_code")
        .isin(*config.focus_countries)
        .eqNullSafe(True),
    )
    return enriched_acquisitions.filter(
        F.col("buyer_country").isin(*config.focus_countries)
    )


class FocusAlerts(_AppendOnlyQueue):
    """Stores one alert per distinct focus acquisition. Price is excluded, so a price update raises no new alert."""

    def __init__(self, out: OutputDirectory, config: StudyConfig) -> None:
        super().__init__(
            out.subfolder("focus_alerts"),
            _ALERT_SCHEMA,
            StructType.fromDDL(_ALERT_SCHEMA).names,
        )
        self.config = config

    def writer(
        self, acquisitions: DataFrame, organizations: DataFrame
    ) -> DataStreamWriter:
        """Return an unstarted writer that filters the ``acquisitions`` stream against static ``organizations``."""
        focus_acquisitions = filter_focus_acquisitions(
            acquisitions, organizations, self.config
        )
        return create_checkpointed_writer(focus_acquisitions, self.folder).foreachBatch(
            self.take_in
        )
