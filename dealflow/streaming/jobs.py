"""Entry points that run each streaming query over all available data in ``data_dir``.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint. To process a live inbox instead, pass the
result of ``inbox.read_inbox`` to the same writers and start them with a trigger of your choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.config import DEFAULT_CONFIG, StudyConfig
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.tables import Tables
from dealflow.streaming.alerts import FocusAlerts, LabelQueue
from dealflow.streaming.inbox import DEFAULT_BATCHES, backfill, run_available_now
from dealflow.streaming.shares import RoundShares
from dealflow.streaming.totals import FundingTotals


def stream_funding_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Update round counts and disclosed funding by month and region as new, late and revised rounds arrive."""
    tables = Tables(spark, data_dir)
    out = OutputDirectory(spark, out_dir)
    totals = FundingTotals(out, config)
    run_available_now(totals.writer(backfill(tables, "funding_rounds", out, batches)))
    return totals.read()


def stream_round_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update each investor's share of a round from separate streams of rounds and investments."""
    tables = Tables(spark, data_dir)
    out = OutputDirectory(spark, out_dir)
    shares = RoundShares(out)
    run_available_now(
        shares.writer(
            *(
                backfill(tables, name, out, batches)
                for name in ("funding_rounds", "investments")
            )
        )
    )
    return shares.read()


def stream_topic_companies(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Queue newly delivered topic companies without an application code for analysts to label."""
    tables = Tables(spark, data_dir)
    out = OutputDirectory(spark, out_dir)
    queue = LabelQueue(out, config)
    run_available_now(
        queue.writer(
            backfill(tables, "organizations", out, batches),
            tables["ipos"],
            tables["applications"],
        )
    )
    return queue.read()


def stream_focus_acquisitions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Raise one alert per home-country acquisition by a focus-region buyer, using its parent's country if known."""
    tables = Tables(spark, data_dir)
    out = OutputDirectory(spark, out_dir)
    alerts = FocusAlerts(out, config)
    run_available_now(
        alerts.writer(
            backfill(tables, "acquisitions", out, batches), tables["organizations"]
        )
    )
    return alerts.read()
