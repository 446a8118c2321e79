"""Incrementally compute each investor's equal share of a round from separate round and investment streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dealflow.operators.joins import keep_members, with_group_aggregates
from dealflow.operators.rows import conform, union_tables, tag
from dealflow.operators.skew import has_hot_key
from dealflow.sources.merged import MergeOnReadTable
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.scratch import scratch_scope
from dealflow.streaming.inbox import create_checkpointed_writer

# An event is either a round version (with a timestamp and entries = 0) or a count of one investor's investment rows.
_EVENT_KEY = ("round_uuid", "investor_uuid", "updated_at", "raised_amount_usd")
_EVENT_SCHEMA = "round_uuid string, investor_uuid string, updated_at timestamp, raised_amount_usd double, entries bigint"

_SHARE_KEY = ("round_uuid", "investor_uuid")
_SHARE_SCHEMA = """
    round_uuid string, investor_uuid string, entries bigint, investor_count bigint, share_usd double, batch bigint
"""


class RoundShares:
    """Joins the round and investment streams, allowing arbitrarily late data on either side.

    Both streams append to one event table. Each micro-batch recomputes shares only for the rounds it
    affects and leaves all other rounds unchanged.
    """

    def __init__(self, out: OutputDirectory) -> None:
        self.folder = out.subfolder("round_shares")
        self.events = MergeOnReadTable(
            self.folder.subfolder("events"),
            _EVENT_SCHEMA,
            _count_events,
            key="round_uuid",
        )
        self.shares = MergeOnReadTable(
            self.folder.subfolder("shares"), _SHARE_SCHEMA, _get_latest_shares
        )

    def writer(
        self, funding_rounds: DataFrame, investments: DataFrame
    ) -> DataStreamWriter:
        """Return an unstarted writer over the union of both streams, so their offsets are committed together."""
        events = union_tables(
            tag(
                funding_rounds.select("round_uuid", "updated_at", "raised_amount_usd"),
                entries=0,
            ),
            tag(
                investments.select("round_uuid", "investor_uuid").dropna(
                    subset=["round_uuid"]
                ),
                entries=1,
            ),
        )
        return create_checkpointed_writer(events, self.folder).foreachBatch(
            self.take_in
        )

    @scratch_scope()
    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of events. Replaying a batch after a restart is idempotent."""
        incoming = self.events.append(batch_id, batch_df)
        events = self.events.rows(before=batch_id + 1, near=incoming)
        shares = _compute_shares(
            keep_members(events, incoming, "round_uuid"),
            has_hot_key(events, "round_uuid"),
        )
        self.shares.append(
            batch_id, shares.withColumn("batch", F.lit(batch_id).cast("long"))
        )

    def read(self) -> DataFrame:
        """Return current shares. A round's null-investor row covers all investors without an ID, or having none."""
        return self.shares.read().filter(F.col("entries") > 0).drop("batch")


def _compute_shares(events: DataFrame, is_skewed: bool) -> DataFrame:
    """Compute investor shares for the rounds whose funding round record has arrived.

    That record always produces a null-investor placeholder row, which holds the full amount until an
    investor arrives. Its ``entries`` then drops to 0, making it a tombstone.
    """
    latest_version = F.max(F.struct("updated_at", "raised_amount_usd"))
    enriched_events = with_group_aggregates(
        events,
        "round_uuid",
        is_skewed,
        all_entries=F.sum("entries"),
        newest=latest_version,
    )
    investors = (
        enriched_events.filter(F.isnotnull("newest.updated_at"))
        .groupBy(
            *_SHARE_KEY,
            "all_entries",
            F.col("newest.raised_amount_usd").alias("amount"),
        )
        .agg(F.sum("entries").alias("entries"))
    )
    entries = F.when(F.col("all_entries") == 0, 1).otherwise(F.col("entries"))
    investor_count = F.greatest("all_entries", F.lit(1))
    return conform(
        investors,
        *_SHARE_KEY,
        entries=entries,
        investor_count=investor_count,
        share_usd=F.col("amount") * entries / investor_count,
    )


def _count_events(events: DataFrame) -> DataFrame:
    return events.groupBy(*_EVENT_KEY).agg(F.sum("entries").alias("entries"))


def _get_latest_shares(shares: DataFrame) -> DataFrame:
    agg_exprs = [
        F.max_by(name, "batch").alias(name)
        for name in ("entries", "investor_count", "share_usd", "batch")
    ]
    return shares.groupBy(*_SHARE_KEY).agg(*agg_exprs)
