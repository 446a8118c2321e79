"""Headline reports: deal amounts and counts by target region and year, broken down by additional factors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.config import StudyConfig
from dealflow.functions.flags import any_null, flag_in
from dealflow.functions.measures import total
from dealflow.operators.pivots import fill_grid, pivot_wider
from dealflow.operators.rows import filter_years, create_literal_df

FOCUS, KIND, CODE, SECURITY = FACTORS = (
    "focus_flag",
    "deal_kind",
    "application_code",
    "security_flag",
)

# Tolerance for treating two cell values as equal, relative to the larger magnitude.
SAME_VALUE_TOLERANCE = 1e-9


class Measure(StrEnum):
    """The metric in a report cell. Amounts are in millions, deal counts are distinct, and the mean is per investor row."""

    DISCLOSED_SUM = "disclosed_sum"
    ESTIMATED_SUM = "estimated_sum"
    DEALS = "deals"
    DISCLOSED_MEAN = "disclosed_mean"


@dataclass(frozen=True)
class Report:
    """A measure aggregated by target region, ``factors`` and year. Factors are grouping columns, not filters."""

    name: str
    measure: Measure
    factors: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.measure not in list(Measure):
            raise ValueError(f"report {self.name}: unknown measure {self.measure!r}")
        if not set(self.factors) <= set(FACTORS):
            raise ValueError(f"report {self.name}: factors must be among {FACTORS}")


@dataclass(frozen=True)
class ReportSet:
    """Reports that are published together and share an input: either all rows or only large investments."""

    name: str
    reports: tuple[Report, ...]
    large_only: bool = False

    @property
    def factors(self) -> list[str]:
        """The factors used by at least one report in the set."""
        return [
            name
            for name in FACTORS
            if any(name in report.factors for report in self.reports)
        ]


# Report names match the published tables, which readers refer to by name.
HEADLINE_REPORTS = (
    Report("target_total", Measure.DISCLOSED_SUM),
    Report("target_total_med", Measure.ESTIMATED_SUM),
    Report("count_tot", Measure.DEALS),
    Report("aver_disc", Measure.DISCLOSED_MEAN),
    Report("target_total_MA", Measure.DISCLOSED_SUM, (KIND,)),
    Report("target_total_MA_med", Measure.ESTIMATED_SUM, (KIND,)),
    Report("count_MA", Measure.DEALS, (KIND,)),
    Report("aver_disc_MA", Measure.DISCLOSED_MEAN, (KIND,)),
    Report("total_China", Measure.DISCLOSED_SUM, (FOCUS,)),
    Report("total_or_China_med", Measure.ESTIMATED_SUM, (FOCUS,)),
    Report("count_or_China", Measure.DEALS, (FOCUS,)),
    Report("total_China_MA", Measure.DISCLOSED_SUM, (FOCUS, KIND)),
    Report("total_or_China_MA_med", Measure.ESTIMATED_SUM, (FOCUS, KIND)),
    Report("count_or_China_MA", Measure.DEALS, (FOCUS, KIND)),
)
APPLICATION_REPORTS = (
    Report("target_total_app", Measure.DISCLOSED_SUM, (CODE,)),
    Report("target_total_app_med", Measure.ESTIMATED_SUM, (CODE,)),
    Report("count_total_app", Measure.DEALS, (CODE,)),
    Report("target_total_sec", Measure.DISCLOSED_SUM, (SECURITY,)),
    Report("target_total_sec_med", Measure.ESTIMATED_SUM, (SECURITY,)),
    Report("count_total_sec", Measure.DEALS, (SECURITY,)),
    Report("target_total_app_China", Measure.DISCLOSED_SUM, (FOCUS, CODE)),
    Report("target_total_app_med_China", Measure.ESTIMATED_SUM, (FOCUS, CODE)),
    Report("count_total_app_China", Measure.DEALS, (FOCUS, CODE)),
    Report("target_total_sec_China", Measure.DISCLOSED_SUM, (FOCUS, SECURITY)),
    Report("target_total_sec_med_China", Measure.ESTIMATED_SUM, (FOCUS, SECURITY)),
    Report("count_total_China_sec", Measure.DEALS, (FOCUS, SECURITY)),
)

MAIN = ReportSet("main", HEADLINE_REPORTS)
LARGE = ReportSet("large", HEADLINE_REPORTS, large_only=True)
APPLICATION = ReportSet("application", APPLICATION_REPORTS)
REPORT_SETS = (MAIN, LARGE, APPLICATION)


@dataclass(frozen=True)
class _Layout:
    """The reports in a set that share the same factors, and therefore the same grain."""

    report_set: ReportSet
    factors: frozenset[str]
    reports: tuple[Report, ...]


def _build_layouts(report_sets: Sequence[ReportSet]) -> list[_Layout]:
    return [
        _Layout(
            report_set,
            factors,
            tuple(
                report
                for report in report_set.reports
                if set(report.factors) == factors
            ),
        )
        for report_set in report_sets
        for factors in dict.fromkeys(
            frozenset(report.factors) for report in report_set.reports
        )
    ]


def is_large(config: StudyConfig) -> Column:
    """Check whether an investor's disclosed share, rather than the round total, exceeds the large-deal threshold."""
    return F.col("disclosed_value") > config.large_deal_millions


def run_reports(
    fact: DataFrame, report_sets: Sequence[ReportSet], config: StudyConfig
) -> DataFrame:
    """Compute the cells of every report in ``report_sets`` in a single scan of the fact table.

    Returns ``report_set``, ``report_name``, ``target_region``, the factors (null where unused by a report),
    ``deal_year`` and ``cell_value``. Each report excludes rows with a null in any of its factors, and has a cell
    for every combination of its row keys and years, filled with 0 where there is no data.
    """
    layouts = _build_layouts(report_sets)
    factors = [
        name for name in FACTORS if any(name in layout.factors for layout in layouts)
    ]
    index_cols = ["target_region", *factors]
    if all(report_set.large_only for report_set in report_sets):
        fact = fact.filter(is_large(config))

    row_keys = F.array(
        *(
            _layout_row_key(layout_id, layout, factors)
            for layout_id, layout in enumerate(layouts)
        )
    )
    deals = _aggregate_deal_totals(fact, factors, config)
    cells = (
        deals.select(*deals.drop(*factors).columns, F.inline(row_keys))
        .dropna(subset=["layout", "target_region", "deal_year"])
        .groupBy("layout", *index_cols, "deal_year")
        .agg(
            total("disclosed").alias(Measure.DISCLOSED_SUM),
            total("estimated").alias(Measure.ESTIMATED_SUM),
            F.count_distinct("deal_id").cast("double").alias(Measure.DEALS),
            F.try_divide(F.sum("disclosed"), F.sum("disclosed_rows")).alias(
                Measure.DISCLOSED_MEAN
            ),
        )
    )
    report_values = F.array(*map(_named_values, layouts))[F.col("layout")]
    # Each window partition is bounded by the cardinality of the regions, flags, codes and years.
    years = F.collect_set("deal_year").over(Window.partitionBy("layout"))
    return (
        fill_grid(cells, ["layout", *index_cols], "deal_year", years)
        .select(F.inline(report_values), *index_cols, "deal_year")
        .select("report_set", "report_name", *index_cols, "deal_year", "cell_value")
    )


def _aggregate_deal_totals(
    fact: DataFrame, factors: Sequence[str], config: StudyConfig
) -> DataFrame:
    """Aggregate investor rows to at most one row per deal and combination of grouping values.

    The result is repartitioned by ``deal_id`` so that every report can count distinct deals within each partition.
    """
    flagged = fact.withColumns(
        {SECURITY: flag_in(CODE, config.security_codes), "large": is_large(config)}
    )
    return (
        flagged.groupBy("deal_id", "target_region", "deal_year", "large", *factors)
        .agg(
            F.sum("disclosed_value").alias("disclosed"),
            F.count("disclosed_value").alias("disclosed_rows"),
            F.sum("estimated_value").alias("estimated"),
        )
        .repartition("deal_id")
    )


def _layout_row_key(layout_id: int, layout: _Layout, factors: Sequence[str]) -> Column:
    """Return a deal's row key in ``layout``, or null if the layout's reports exclude the deal."""
    is_included = ~any_null(*sorted(layout.factors))
    if layout.report_set.large_only:
        is_included &= F.col("large")
    factor_cols = [
        F.when(F.lit(name in layout.factors), F.col(name)).alias(name)
        for name in factors
    ]
    return F.when(is_included, F.struct(F.lit(layout_id).alias("layout"), *factor_cols))


def _named_values(layout: _Layout) -> Column:
    def build_cell_struct(report: Report) -> Column:
        return F.struct(
            F.lit(layout.report_set.name).alias("report_set"),
            F.lit(report.name).alias("report_name"),
            F.col(report.measure).alias("cell_value"),
        )

    return F.array(*map(build_cell_struct, layout.reports))


def build_manifest(cells: DataFrame, report_sets: Sequence[ReportSet]) -> DataFrame:
    """Return one row per report with its measure, factors and cell count."""
    report_keys = ["report_set", "report_name"]
    definitions = create_literal_df(
        cells.sparkSession,
        [
            (
                report_set.name,
                report.name,
                str(report.measure),
                " ".join(("target_region", *report.factors)),
            )
            for report_set in report_sets
            for report in report_set.reports
        ],
        "report_set string, report_name string, measure string, factors string",
    )
    cell_counts = cells.groupBy(*report_keys).agg(F.count("*").alias("cells"))
    return definitions.join(cell_counts, report_keys, "left").fillna({"cells": 0})


def find_identical_reports(
    cells: DataFrame, report_sets: Sequence[ReportSet]
) -> DataFrame:
    """Return pairs of reports within a set that have the same factors, cells and values, including empty reports."""
    pair_keys = ["report_set", "first_report", "second_report"]
    candidate_pairs = [
        (layout.report_set.name, first, second)
        for layout in _build_layouts(report_sets)
        for first, second in combinations(
            sorted(report.name for report in layout.reports), 2
        )
    ]
    pairs = create_literal_df(
        cells.sparkSession,
        candidate_pairs,
        ", ".join(f"{name} string" for name in pair_keys),
    )
    values_by_cell = cells.groupBy(
        *cells.drop("report_name", "cell_value").columns
    ).agg(
        F.map_from_entries(
            F.collect_list(F.struct("report_name", F.struct("cell_value")))
        ).alias("by_report")
    )
    first, second = (
        F.try_element_at("by_report", F.col(name)) for name in pair_keys[1:]
    )
    x, y = first["cell_value"], second["cell_value"]
    is_close = F.abs(x - y) <= SAME_VALUE_TOLERANCE * F.greatest(F.abs(x), F.abs(y))
    mismatches = values_by_cell.join(pairs, "report_set").filter(
        ~(first.eqNullSafe(second) | is_close.eqNullSafe(True))
    )
    return pairs.join(mismatches, pair_keys, "left_anti")


def wide_year_report(fact: DataFrame, config: StudyConfig) -> DataFrame:
    """Pivot all four measures by region and deal kind to one column per report year, numbering rows in key order."""
    index_cols = ["measure_name", "target_region", KIND]
    cells = (
        filter_years(fact, config.first_report_year, config.last_report_year)
        .groupBy("target_region", KIND, "deal_year")
        .agg(
            total("disclosed_value").alias(Measure.DISCLOSED_SUM),
            total("estimated_value").alias(Measure.ESTIMATED_SUM),
            F.count_distinct("deal_id").cast("double").alias(Measure.DEALS),
            F.avg("disclosed_value").alias(Measure.DISCLOSED_MEAN),
        )
        .unpivot(
            ["target_region", KIND, "deal_year"], None, "measure_name", "cell_value"
        )
    )
    pivoted = pivot_wider(
        cells,
        index_cols,
        "deal_year",
        "cell_value",
        {year: f"y{year}" for year in config.report_years},
    )
    # An unpartitioned window is safe here: the measures, regions and deal kinds yield only a few dozen rows.
    return pivoted.select(
        F.row_number().over(Window.orderBy(*index_cols)).alias("line_no"), "*"
    )
