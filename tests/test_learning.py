"""Evaluate the models on held-out rows, computing metrics independently of the jobs' own reports."""

from __future__ import annotations

import math
from pathlib import Path
from random import Random
from statistics import mean, median
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from dealflow.learning import links
from dealflow.learning.links import MIN_LINK_SCORE
from dealflow.session import run_concurrently
from dealflow.sources.scratch import materialize_all


def load_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def held_out(uuid):
    return uuid is not None and uuid[-1] in "012"


def uppercase_columns(rows, *columns):
    return [
        row | {name: row[name] and row[name].upper() for name in columns}
        for row in rows
    ]


def run_on_sample_and_variant(spark, job, data_dir, output, variant_dir):
    """Return the job's rows for the sample tables and for a variant that must not change its predictions."""
    return run_concurrently(
        spark,
        [
            lambda: job(spark, data_dir, out_dir=output.root).collect(),
            lambda: job(spark, variant_dir).collect(),
        ],
    )


def generate_shared_host_records(spark, num_records):
    """Generate synthetic records for both sources, a third of them on one host, including renamed and new companies."""
    rng, organizations, companies = Random(0), [], []

    def generate_record(key):
        words = sorted(
            {
                f"w{int(50_000 ** rng.random())}"
                for _ in range(rng.choice([0, *range(5, 25)]))
            }
        )
        name = "".join(rng.choices(ascii_lowercase, k=rng.randint(6, 20)))
        return (
            [name],
            "pages.example" if key % 3 == 0 else f"{name}.example",
            rng.choice(["USA", None]),
            0,
            words,
        )

    for key in range(num_records):
        (name,), *other_fields = org_record = generate_record(key)
        name_variants = [
            [name],
            [name],
            [f"x{name[1:-1]}x"],
            generate_record(key)[0] + [name[::-1]],
        ]
        organizations.append((f"o{key}", None, *org_record))
        companies.append(
            (
                key,
                *rng.choice(
                    [
                        generate_record(key),
                        *((names, *other_fields) for names in name_variants),
                    ]
                ),
            )
        )
    common_schema = "names array<string>, host string, country string, slogan bigint, words array<string>"
    organizations_df = spark.createDataFrame(
        organizations, f"org_uuid string, profile_url string, {common_schema}"
    )
    return materialize_all(
        organizations_df,
        spark.createDataFrame(companies, f"company_id bigint, {common_schema}"),
    )


SHARED_HOST_MODEL = links.LinkModel(
    -7.0, links.LinkFeatures(2.0, 1.0, 0.5, -0.5, 3.0, -1.0, 1.0, 5.0)
)


@pytest.mark.parametrize("name_weight", [3.0, 6.5, 20.0])
def test_candidate_pruning_preserves_best_matches(spark, monkeypatch, name_weight):
    def get_best_matches():
        scores = (
            links._score_candidates(*source_dfs, model)
            .filter(F.col("score") >= MIN_LINK_SCORE)
            .collect()
        )
        return {
            row.company_id: row
            for row in sorted(scores, key=lambda row: (row.score, row.org_uuid))
        }

    source_dfs = generate_shared_host_records(spark, 600)
    model = SHARED_HOST_MODEL._replace(
        weights=SHARED_HOST_MODEL.weights._replace(similar_name=name_weight)
    )
    matches_with_pruning = get_best_matches()
    monkeypatch.setattr(links, "CROWDED_ABOVE", 10**9)
    assert (
        matches_with_pruning == get_best_matches()
        and sum(key % 3 == 0 for key in matches_with_pruning) > 100
    )


def test_scored_pairs_scale_linearly_with_skewed_host(spark):
    small_count, large_count = (
        links._score_candidates(
            *generate_shared_host_records(spark, size), SHARED_HOST_MODEL
        ).count()
        for size in (900, 9_000)
    )
    assert large_count < 15 * small_count < 15 * 900
