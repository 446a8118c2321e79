from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

from dealflow import DEFAULT_CONFIG
from dealflow.crosscheck import build_sql_query
from dealflow.jobs.masking import mask_dictionaries, masked_fact_export
from dealflow.operators.masking import build_tokens, extract_domain_values, mask_ids
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
)


def load_token_dictionary(directory: Path) -> dict[int, str]:
    lines = [
        line
        for shard in directory.glob("part-*")
        for line in shard.read_text().splitlines()
    ]
    return {entry["token"]: entry["original"] for entry in map(json.loads, lines)}


def test_tokens_are_contiguous_shuffled_and_depend_only_on_values_and_secret(spark):
    values_df = spark.range(3000).selectExpr(
        "'id' AS domain_name", "lpad(string(id), 4, '0') AS original"
    )

    def collect_tokens(df, secret):
        return [
            token
            for _, token in sorted(
                collect_sorted_rows(build_tokens(df, secret), "original", "token")
            )
        ]

    # These are dummy secrets for testing only.
    baseline = collect_tokens(values_df, "one")
    assert sorted(baseline) == list(range(3000)) != baseline
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            collect_tokens(values_df.union(values_df).repartition(5), "one")
            == baseline
            != collect_tokens(values_df, "two")
        )


def test_value_has_same_token_across_domain_columns(spark):
    deals_df = create_df(
        spark,
        "target string, investor string, n int",
        [("a", "b", 1), ("b", None, 2), ("", "a", 3)],
    )
    domains = {"id": ["target", "investor"]}
    masked_df = mask_ids(
        deals_df, domains, build_tokens(extract_domain_values(deals_df, domains), "")
    )
    first, second, third = sorted(masked_df.collect(), key=lambda row: row.n)
    assert (first.investor, first.target, None) == (
        second.target,
        third.investor,
        second.investor,
    )
    assert {first.target, second.target, third.target} == {0, 1, 2}


def test_detokenizing_restores_fact_table(spark, untidy_dir, tmp_path):
    masked = masked_fact_export(spark, untidy_dir, out_dir=str(tmp_path)).toArrow()
    fact = run_sql(build_sql_query("investment_fact"), untidy_dir)
    assert masked.column_names == fact.column_names
    dictionaries = {
        path.stem: load_token_dictionary(path)
        for path in (tmp_path / "dictionaries").iterdir()
    }
    assert set(dictionaries) == {"url", "id", "deal"}
    assert all(
        set(tokens) == set(range(len(tokens))) for tokens in dictionaries.values()
    )

    domains = {
        "company_url": "url",
        "target_id": "id",
        "investor_id": "id",
        "deal_id": "deal",
    }
    name_columns = ["target_name", "investor_name"]
    restored = [
        tuple(
            dictionaries[domains[column]].get(value) if column in domains else value
            for column, value in row.items()
        )
        for row in masked.drop(name_columns).to_pylist()
    ]
    assert_same_rows(restored, fact.drop(name_columns))

    def count_names(table):
        columns = [table[column].to_pylist() for column in name_columns]
        return {
            value: [column.count(value) for column in columns]
            for value in {*columns[0], *columns[1]} - {None}
        }

    assert set(count_names(masked)) == set(range(len(count_names(fact))))
    assert sorted(count_names(masked).values()) == sorted(count_names(fact).values())


def test_dictionaries_cover_all_source_a_identifiers(spark, untidy_dir, tmp_path):
    # This is a dummy secret for testing only.
    config = replace(DEFAULT_CONFIG, mask_secret="not a real secret")
    tokens = mask_dictionaries(
        spark, untidy_dir, out_dir=str(tmp_path), config=config
    ).collect()
    domain_queries = {
        "url": "SELECT profile_url FROM organizations",
        "id": "SELECT org_uuid FROM organizations UNION SELECT org_uuid FROM funding_rounds "
        "UNION SELECT investor_uuid FROM investments",
        "round": "SELECT round_uuid FROM funding_rounds UNION SELECT round_uuid FROM investments",
    }
    for domain, sql in domain_queries.items():
        values = set(run_sql(sql, untidy_dir)[0].to_pylist()) - {None}
        value_by_token = {
            row.token: row.original for row in tokens if row.domain_name == domain
        }
        assert (
            set(value_by_token) == set(range(len(values)))
            and set(value_by_token.values()) == values
        )
        assert (
            load_token_dictionary(tmp_path / "dictionaries" / f"{domain}.json")
            == value_by_token
        )
