"""Monthly funding totals by region, updated incrementally as new, late and revised rounds arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dealflow.config import StudyConfig
from dealflow.functions.flags import flag_missing
from dealflow.functions.geography import target_region
from dealflow.functions.measures import to_millions
from dealflow.operators.joins import keep_members
from dealflow.operators.ranking import greatest_per_key
from dealflow.operators.rows import conform, union_tables, tag
from dealflow.sources.merged import MergeOnReadTable
from dealflow.sources.outputs import OutputDirectory
from dealflow.streaming.inbox import create_checkpointed_writer

# Ordering columns that determine a round's latest version, in order of precedence.
_VERSION_COLUMNS = ("updated_at", "raised_amount_usd", "announced_on", "country_code")
_ROUND_SCHEMA = "round_uuid string, updated_at timestamp, raised_amount_usd double, announced_on date, country_code string"

# Sum amounts as decimals so that retractions leave no floating-point error.
_MONEY_TYPE = "decimal(38, 9)"
_GROUP_KEY = ("deal_month", "target_region")
_TOTALS_SCHEMA = f"deal_month date, target_region string, rounds bigint, undisclosed_rounds bigint, dollars {_MONEY_TYPE}"


class FundingTotals:
    """Maintains funding totals that count each round once, using its latest version.

    Each micro-batch looks up only the rounds it contains. When a newer version arrives, the old contribution is
    retracted from its month and region and the new one is added, so the totals never need a full recompute.
    """

    def __init__(self, out: OutputDirectory, config: StudyConfig) -> None:
        self.folder = out.subfolder("funding_totals")
        self.config = config
        self.rounds = MergeOnReadTable(
            self.folder.subfolder("rounds"),
            _ROUND_SCHEMA,
            _get_latest_rounds,
            key="round_uuid",
        )
        self.totals = MergeOnReadTable(
            self.folder.subfolder("totals"), _TOTALS_SCHEMA, _aggregate_totals
        )

    def writer(self, funding_rounds: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that updates the totals from the ``funding_rounds`` stream."""
        return create_checkpointed_writer(
            funding_rounds.select("round_uuid", *_VERSION_COLUMNS), self.folder
        ).foreachBatch(self.take_in)

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. It depends only on earlier batches, so it is safe to replay after a restart."""
        incoming = self.rounds.append(batch_id, batch_df)
        existing = keep_members(
            self.rounds.rows(before=batch_id, near=incoming), incoming, "round_uuid"
        )
        self.totals.rewrite(
            batch_id,
            union_tables(
                self.totals.rows(before=batch_id), self._adjustments(existing, incoming)
            ),
        )

    def read(self) -> DataFrame:
        """Return the current totals, with ``disclosed_sum`` in millions."""
        amount_millions = to_millions(
            F.col("dollars").cast("double"), self.config.a_units_per_million
        )
        return conform(
            self.totals.rows(),
            *_GROUP_KEY,
            "rounds",
            "undisclosed_rounds",
            disclosed_sum=amount_millions,
        )

    def _adjustments(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        version = F.struct(*_VERSION_COLUMNS)
        changed_rounds = (
            union_tables(tag(existing, counted=True), tag(incoming, counted=False))
            .groupBy("round_uuid")
            .agg(
                F.max(F.when(F.col("counted"), version)).alias("old"),
                F.max(version).alias("new"),
            )
            .filter(~F.col("old").eqNullSafe(F.col("new")))
        )
        deltas = changed_rounds.select(
            F.explode(F.create_map(F.lit(-1), "old", F.lit(1), "new")).alias(
                "sign", "version"
            )
        )
        sign = F.col("sign")
        amount_usd = F.coalesce("raised_amount_usd", F.lit(0.0)).cast(_MONEY_TYPE)
        return conform(
            deltas.select("sign", "version.*").dropna(subset=["announced_on"]),
            deal_month=F.trunc("announced_on", "month"),
            target_region=target_region("country_code", self.config),
            rounds=sign,
            undisclosed_rounds=sign * flag_missing("raised_amount_usd"),
            dollars=F.when(sign > 0, amount_usd).otherwise(-amount_usd),
        )


def _get_latest_rounds(rounds: DataFrame) -> DataFrame:
    return greatest_per_key(rounds, ["round_uuid"], _VERSION_COLUMNS)


def _aggregate_totals(cells: DataFrame) -> DataFrame:
    agg_exprs = [
        F.sum(name).alias(name) for name in ("rounds", "undisclosed_rounds", "dollars")
    ]
    return cells.groupBy(*_GROUP_KEY).agg(*agg_exprs).filter(F.col("rounds") != 0)
