"""Test the CSV reports by parsing them with Python's csv module and comparing them with the reference SQL."""

from __future__ import annotations

import csv

import pyarrow.compute as pc
import pytest

from dealflow.crosscheck import build_sql_query
from dealflow.jobs import handouts
from dealflow.jobs.publishing import APPENDIX
from dealflow.plans.supplements import DEAL_SLICES
from dealflow.session import run_concurrently
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def build_sql_on_investment_fact(query_name):
    return f"WITH masked_deals AS ({build_sql_query('investment_fact')}) SELECT * FROM ({build_sql_query(query_name)})"


def read_shards(csv_dir):
    shards = []
    for path in sorted(csv_dir.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            shards.append(list(csv.reader(csv_file)))
    return shards[0][0], [record for shard in shards for record in shard[1:]]


@pytest.fixture(scope="module")
def handed_out(spark, untidy_dir, empty_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("handouts")
    jobs = [
        lambda: handouts.appendix_sheets(
            spark, untidy_dir, out_dir=str(output_dir)
        ).collect(),
        lambda: handouts.analyst_csv_exports(
            spark, untidy_dir, out_dir=str(output_dir)
        ).collect(),
        lambda: handouts.appendix_sheets(
            spark, empty_dir, out_dir=str(output_dir / "empty")
        ).collect(),
    ]
    return output_dir, *run_concurrently(spark, jobs)


def test_sheets_are_pivoted_by_year(handed_out, untidy_dir):
    output_dir, cells, _, _ = handed_out
    expected = []
    for name, (table, label_columns, measure, predicate) in APPENDIX.items():
        columns = f"{label_columns[0]}, {label_columns[1]}::VARCHAR, deal_year, {measure}::DOUBLE"
        rows = collect_sorted_rows(
            run_sql(
                f"SELECT {columns} FROM ({build_sql_on_investment_fact(table)}) WHERE {predicate}",
                untidy_dir,
            )
        )
        row_keys, years = sorted({row[:2] for row in rows}), sorted(
            {row[2] for row in rows}
        )
        header, records = read_shards(output_dir / "sheets" / f"{name}.csv")
        assert (
            header == [*label_columns, *map(str, years)]
            and [tuple(record[:2]) for record in records] == row_keys
        )
        expected += [
            (
                name,
                *row[:3],
                row_keys.index(row[:2]) + 1,
                years.index(row[2]) + 1,
                row[3],
            )
            for row in rows
        ]
    assert expected
    assert_same_rows(cells, expected)


def test_empty_sheet_includes_header(handed_out):
    output_dir, _, _, cells = handed_out
    assert cells == [] and read_shards(output_dir / "empty/sheets/over_ct.csv") == (
        ["target_region", "source_name"],
        [],
    )
