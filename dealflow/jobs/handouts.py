"""Jobs that export the study's tables and the rows flagged by quality checks as CSV files for manual review."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.config import DEFAULT_CONFIG, StudyConfig
from dealflow.jobs import publishing
from dealflow.jobs.archive import hand_over_csv
from dealflow.operators import quality
from dealflow.operators.rows import count_copies, create_literal_df, union_tables, tag
from dealflow.plans import reconciliation, supplements
from dealflow.plans.extracts import StoredExtracts, plan_extracts
from dealflow.plans.study import Study
from dealflow.session import run_concurrently, sparing_disk
from dealflow.sources.csv import READ_OPTIONS
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.scratch import materialize, materialize_all, scratch_scope
from dealflow.sources.tables import Tables


@scratch_scope()
def appendix_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the supplementary and vendor overlap tables pivoted by year, and read them back in long format."""
    study = Study.from_tables(spark, data_dir, config)
    fact, overlap = run_concurrently(
        spark, [lambda: materialize(study.fact()), study.overlap]
    )
    plans = {
        "average_deal_size": partial(supplements.average_deal_size, fact),
        "undisclosed_share": partial(supplements.undisclosed_share, fact),
        "stage_flows": partial(supplements.stage_flows, fact, config),
        "country_flows": partial(supplements.country_flows, fact, config),
        "overlap_reports": partial(reconciliation.overlap_reports, overlap),
    }
    tables = dict(zip(plans, materialize_all(*run_concurrently(spark, plans.values()))))
    sheet_paths = publishing.export_appendix(OutputDirectory(spark, out_dir), tables)
    return union_tables(
        *run_concurrently(
            spark, [partial(_read_sheet, spark, *item) for item in sheet_paths.items()]
        )
    )


def _read_sheet(spark: SparkSession, name: str, path: str) -> DataFrame:
    sheet_df = spark.read.options(**READ_OPTIONS).csv(path)
    first_label_col, second_label_col, *year_cols = sheet_df.columns
    line_no = F.row_number().over(Window.orderBy(F.monotonically_increasing_id()))
    numbered_df = sheet_df.withColumn("line_no", line_no)
    cells = numbered_df.select(
        "*",
        F.posexplode(F.array(*year_cols).cast("array<double>")).alias(
            "place", "cell_value"
        ),
    )
    return tag(cells, sheet_name=name).select(
        "sheet_name",
        F.col(first_label_col).alias("first_label"),
        F.col(second_label_col).alias("second_label"),
        F.get(F.lit(year_cols).cast("array<int>"), "place").alias("deal_year"),
        "line_no",
        (F.col("place") + 1).alias("year_no"),
        "cell_value",
    )


@sparing_disk
@scratch_scope()
def analyst_csv_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the deal slices and the rows that triggered quality warnings, then read them back to compute metrics.

    Each dataset is written to ``<out_dir>/<kind>/<name>.csv``, even if empty, so that a rerun overwrites stale findings.
    """
    tables = Tables(spark, data_dir)
    out = OutputDirectory(spark, out_dir)
    extract_plans = plan_extracts(tables, config)
    extracts = dict(zip(extract_plans, materialize_all(*extract_plans.values())))
    fact, findings = run_concurrently(
        spark,
        [
            lambda: materialize(Study(spark, StoredExtracts(extracts), config).fact()),
            lambda: quality.check_tables(extracts).collect(),
        ],
    )
    export_builders = {
        ("repeated_rows", "investments"): lambda: quality.duplicate_rows(
            tables["investments"]
        ).drop("copy_no"),
        ("shared_keys", "funding_rounds"): partial(
            quality.clashing_keys, tables["funding_rounds"], "round_uuid"
        ),
    }
    for name, filters in supplements.DEAL_SLICES.items():
        export_builders["slice", name] = partial(
            fact.filter, supplements.matches_slice(filters)
        )
    for finding in findings:
        name, find_duplicate_keys = finding.table_name, partial(
            quality.duplicate_keys, key=finding.likely_key
        )
        export_builders["repeated_rows", name] = partial(
            _find_violations,
            extracts[name],
            quality.duplicate_rows,
            finding.surplus_rows,
        )
        export_builders["shared_keys", name] = partial(
            _find_violations,
            extracts[name],
            find_duplicate_keys,
            finding.shared_key_rows,
        )

    def export_dataset(kind: str, name: str) -> tuple:
        return (
            kind,
            name,
            *_compute_export_metrics(
                hand_over_csv(export_builders[kind, name](), out.subfolder(kind), name)
            ),
        )

    return create_literal_df(
        spark,
        run_concurrently(
            spark, [partial(export_dataset, *key) for key in export_builders]
        ),
        "export_kind string, export_name string, row_count bigint, distinct_rows bigint, column_count int, "
        "null_fields bigint, text_length bigint",
    )


def _find_violations(
    extract: DataFrame, find: Callable[[DataFrame], DataFrame], expected_rows: int
) -> DataFrame:
    return find(extract).select(*extract.columns) if expected_rows else extract.limit(0)


def _compute_export_metrics(df: DataFrame) -> tuple[int, ...]:
    df = df.toDF(*(f"field_{name}" for name in df.columns))
    null_count_sql = " + ".join(f"int(`{name}` IS NULL)" for name in df.columns)
    text_length_sql = "".join(
        f" + ifnull(length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    agg_exprs = ["sum(copies)", "count(*)", str(len(df.columns))]
    agg_exprs += [
        f"sum(copies * ({null_count_sql}))",
        f"sum(copies * (0L{text_length_sql}))",
    ]
    return tuple(
        value or 0 for value in count_copies(df).selectExpr(*agg_exprs).first()
    )
