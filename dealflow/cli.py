"""Command-line interface to run the full study, replicate its reports, decode a release, or run a single job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.catalog import all_jobs
from dealflow.config import DEFAULT_CONFIG, StudyConfig
from dealflow.jobs import analysis, releases
from dealflow.operators.pivots import pivot_table
from dealflow.session import build_session
from dealflow.sources.csv import import_csv
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.schemas import MASKED_DEALS

# These jobs require a masking secret; without one, anyone could recompute their tokens.
_MASKING_JOBS = (
    "full_analysis",
    "masked_fact_export",
    "mask_dictionaries",
    "publish_edition",
    "restored_deals",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` (default: ``sys.argv[1:]``) and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(all_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "recover":
        analysis.recover_outputs(
            OutputDirectory(build_session(args.master), args.out_dir)
        )
        return
    config = _config(args)
    if args.job in _MASKING_JOBS and not config.mask_secret:
        parser.error(
            "this publishes masked data, so --mask-secret-file must name a file that holds a secret"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dealflow").setLevel(logging.INFO)
    args.action(build_session(args.master), args, config).show(truncate=40)


def _run_study(
    spark: SparkSession, args: argparse.Namespace, config: StudyConfig
) -> DataFrame:
    report_cells = analysis.full_analysis(
        spark,
        args.data_dir,
        out_dir=args.out_dir,
        refresh_raw=args.refresh_raw,
        refresh_extracts=args.refresh_extracts,
        config=config,
    )
    return _select_summary_report(report_cells)


def _run_replication(
    spark: SparkSession, args: argparse.Namespace, config: StudyConfig
) -> DataFrame:
    headers = dict(args.header) if args.header else None
    report_cells = analysis.replicate_from_csv(
        spark, args.masked_csv, out_dir=args.out_dir, headers=headers, config=config
    )
    return _select_summary_report(report_cells)


def _run_decode(
    spark: SparkSession, args: argparse.Namespace, config: StudyConfig
) -> DataFrame:
    masked_deals = import_csv(spark, args.masked_csv, MASKED_DEALS)
    release = releases.read_release(
        OutputDirectory(spark, args.study_dir), masked_deals
    )
    return OutputDirectory(spark, args.out_dir).store(args.job, release.restored())


def _select_summary_report(report_cells: DataFrame) -> DataFrame:
    """Return the summary report shown in the terminal: estimated investment in millions by region and year."""
    summary_cells = report_cells.filter(
        "report_set = 'main' AND report_name = 'target_total_med'"
    )
    return pivot_table(
        summary_cells, ["target_region"], ["deal_year"], F.round(F.sum("cell_value"), 1)
    )


def _run(
    spark: SparkSession, args: argparse.Namespace, config: StudyConfig
) -> DataFrame:
    job = all_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in (("out_dir", args.out_dir), ("config", config))
        if name in job_params
    }
    result = job(spark, args.data_dir, **options)
    return (
        result
        if "out_dir" in options
        else OutputDirectory(spark, args.out_dir).store(args.job, result)
    )


def _config(args: argparse.Namespace) -> StudyConfig:
    return replace(
        DEFAULT_CONFIG,
        run_date=args.run_date,
        topic_patterns=tuple(args.topic or DEFAULT_CONFIG.topic_patterns),
        mask_secret=(
            args.mask_secret_file.read_text().strip() if args.mask_secret_file else ""
        ),
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--out-dir", required=True, help="folder for snapshots and results"
    )
    common.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    common.add_argument(
        "--topic",
        action="append",
        metavar="REGEX",
        help="a topic pattern; may be repeated",
    )
    common.add_argument(
        "--mask-secret-file",
        type=Path,
        help="file holding the secret that decides the tokens",
    )
    common.add_argument("--master", help="Spark master; leave out under spark-submit")

    parser = argparse.ArgumentParser(prog="dealflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")

    recover = subparsers.add_parser(
        "recover", help="finish what a stopped run had committed, and repair exports"
    )
    recover.add_argument("out_dir")
    recover.add_argument("--master", help="Spark master; leave out under spark-submit")

    study = subparsers.add_parser(
        "study", parents=[common], help="run the whole study from the raw tables"
    )
    study.add_argument("data_dir")
    flag_kwargs = {"action": argparse.BooleanOptionalAction, "default": True}
    study.add_argument(
        "--refresh-raw", help="freeze the raw tables anew", **flag_kwargs
    )
    study.add_argument(
        "--refresh-extracts",
        help="recompute the extracts, as a new topic requires",
        **flag_kwargs,
    )
    study.set_defaults(action=_run_study, job="full_analysis")

    replicate = subparsers.add_parser(
        "replicate", parents=[common], help="rebuild the reports from the masked CSV"
    )
    replicate.add_argument("masked_csv")
    replicate.add_argument(
        "--header",
        nargs=2,
        action="append",
        metavar=("COLUMN", "HEADER"),
        help="the file's own name for a column",
    )
    replicate.set_defaults(action=_run_replication, job="replicate_reports")

    decode = subparsers.add_parser(
        "decode",
        parents=[common],
        help="undo the tokens in a copy of any earlier release",
    )
    decode.add_argument("masked_csv")
    decode.add_argument(
        "study_dir", help="the folder to which that release was published"
    )
    decode.set_defaults(action=_run_decode, job="decoded_deals")

    run = subparsers.add_parser(
        "run", parents=[common], help="run one job and store its result"
    )
    run.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run.add_argument("data_dir")
    run.set_defaults(action=_run)
    return parser
