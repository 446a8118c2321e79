"""Data quality jobs for input data. Findings are logged and exported for inspection; they never fail a run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dealflow.operators import quality
from dealflow.operators.joins import broadcast_if_small
from dealflow.operators.rows import create_literal_df, union_tables, tag
from dealflow.session import run_concurrently
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.scratch import materialize, scratch_scope
from dealflow.sources.tables import Tables

log = logging.getLogger(__name__)

# Maps each key column in the raw tables to the foreign keys that reference it.
REFERENCES = {
    "organizations.org_uuid": (
        "organizations.parent_uuid",
        "ipos.org_uuid",
        "funding_rounds.org_uuid",
        "investments.investor_uuid",
        "acquisitions.acquiree_uuid",
        "acquisitions.acquirer_uuid",
        "applications.org_uuid",
    ),
    "organizations.profile_url": ("crosswalk.profile_url", "expert_lists.profile_url"),
    "funding_rounds.round_uuid": ("investments.round_uuid",),
    "b_companies.company_id": ("b_round_details.company_id", "crosswalk.company_id"),
    "b_companies.registry_id": (
        "b_mergers.target_registry_id",
        "crosswalk.registry_id",
    ),
}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact row, null and distinct counts for every raw table column, flagging all-null columns."""
    profile = quality.profile_columns(Tables(spark, data_dir).raw())
    return profile.drop("shared_rows").withColumn(
        "all_null", F.col("distinct_values") == 0
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw table in a single scan, using approximate distinct counts."""
    tables = Tables(spark, data_dir).raw()
    return union_tables(
        *(
            tag(quality.approx_profile(df), table_name=name)
            for name, df in tables.items()
        )
    )


def infer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw table's likely key column and report whether it is unique."""
    return quality.check_tables(Tables(spark, data_dir).raw()).drop(
        "empty_columns", "shared_key_rows"
    )


def duplicate_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = "investments",
) -> DataFrame:
    """Export all copies of duplicate rows. In ``investments``, each duplicate dilutes its round's investor shares."""
    debug = OutputDirectory(spark, out_dir).subfolder("debug")
    duplicates_df = debug.publish(
        f"{table}_repeated_rows", quality.duplicate_rows(Tables(spark, data_dir)[table])
    )
    if duplicate_count := duplicates_df.filter(F.col("copy_no") > 1).count():
        log.warning(
            "%s has %d surplus copies of rows; see %s",
            table,
            duplicate_count,
            debug.root,
        )
    return duplicates_df.drop("copy_no")


@scratch_scope()
def duplicate_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = "funding_rounds",
    key: str = "round_uuid",
) -> DataFrame:
    """Export all rows with duplicate keys, provided that at least one key has conflicting rows."""
    debug = OutputDirectory(spark, out_dir).subfolder("debug")
    rows = debug.publish(
        f"{table}_shared_key_rows",
        quality.clashing_keys(Tables(spark, data_dir)[table], key),
    )
    if not rows.isEmpty():
        log.warning("%s is not unique in %s; see %s", key, table, debug.root)
    return rows


@scratch_scope()
def dangling_references(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count and export rows with dangling foreign keys, which the study's joins silently drop or fill with nulls."""
    tables = Tables(spark, data_dir)
    debug = OutputDirectory(spark, out_dir).subfolder("debug")

    def check_foreign_key(foreign_key: str, target: str) -> tuple:
        (name, column), (target_table, target_column) = foreign_key.split(
            "."
        ), target.split(".")
        dangling_df = materialize(
            quality.dangling_values(
                tables[name], column, tables[target_table].select(target_column)
            )
        )
        debug.publish(
            f"{name}_dangling_{column}",
            tables[name].join(broadcast_if_small(dangling_df), column, "left_semi"),
        )
        mode_expr = F.min(
            F.struct(-F.col("copies"), F.col(column).cast("string").alias("value"))
        )["value"]
        dangling_count, distinct_count, mode_value = dangling_df.agg(
            F.sum("copies"), F.count("*"), mode_expr
        ).first()
        if dangling_count:
            log.warning(
                "%s has %d rows that point to no %s; see %s",
                foreign_key,
                dangling_count,
                target,
                debug.root,
            )
        table_counts = (
            tables[name].agg(F.count("*"), F.count_if(F.isnull(column))).first()
        )
        return (
            name,
            column,
            *table_counts,
            dangling_count or 0,
            distinct_count,
            mode_value,
        )

    checks = [
        partial(check_foreign_key, fk, target)
        for target, foreign_keys in REFERENCES.items()
        for fk in foreign_keys
    ]
    return create_literal_df(
        spark,
        run_concurrently(spark, checks),
        "table_name string, column_name string, row_count bigint, null_rows bigint, dangling_rows bigint, "
        "dangling_values bigint, commonest_value string",
    )


def check_and_set_aside(
    tables: Mapping[str, DataFrame], debug: OutputDirectory
) -> DataFrame:
    """Run quality checks on stored tables, log the findings, and write the offending rows to ``debug``."""
    findings = debug.store("findings", quality.check_tables(tables))
    # There is one finding per table, which determines the offending rows, if any, that need a second scan.
    run_concurrently(
        debug.spark,
        [
            partial(_export_debug_rows, row, tables[row.table_name], debug)
            for row in findings.collect()
        ],
    )
    return findings


def _export_debug_rows(finding: Row, rows: DataFrame, debug: OutputDirectory) -> None:
    name, key = finding.table_name, finding.likely_key

    def export_violations(
        dataset: str,
        find_violations: Callable[[DataFrame], DataFrame],
        warning: str | None,
    ) -> None:
        if warning:
            log.warning("%s; see %s", warning, debug.root)
            debug.publish(dataset, find_violations(rows))
        elif debug.holds(f"{dataset}.parquet"):
            debug.publish(dataset, find_violations(rows.limit(0)))

    if finding.empty_columns:
        log.warning("%s has no values in %s", name, ", ".join(finding.empty_columns))
    duplicate_rows_warning = (
        f"{name} has {finding.surplus_rows} surplus copies of rows"
        if finding.surplus_rows
        else None
    )
    duplicate_keys_warning = (
        None
        if finding.key_is_unique
        else f"{key}, the likely key of {name}, is not unique"
    )
    export_violations(
        f"{name}_repeated_rows", quality.duplicate_rows, duplicate_rows_warning
    )
    export_violations(
        f"{name}_shared_key_rows",
        partial(quality.duplicate_keys, key=key),
        duplicate_keys_warning,
    )
