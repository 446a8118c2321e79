"""Publication is atomic: after a crash at any step, served outputs come entirely from the old or the new run."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from shutil import copyfile, copytree

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dealflow import DEFAULT_CONFIG, cli
from dealflow.crosscheck import build_sql_query
from dealflow.jobs import analysis, masking, publishing, releases, reports
from dealflow.jobs.releases import ReleaseIntegrityError, Editions, Release
from dealflow.plans.fact import MASK_DOMAINS
from dealflow.sources import files, schemas
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.publication import publication, recover
from dealflow.sources.scratch import materialize
from dealflow.sources.snapshots import SnapshotStore
from tests.stops import SimulatedCrash, CrashInjector
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
)
from tests.test_handouts import read_shards
from tests.test_masking import load_token_dictionary
from tests.untidy import generate_dirty_tables

OLD, NEW = date(2020, 1, 1), date(2021, 7, 1)
FIRST, SECOND = (replace(DEFAULT_CONFIG, run_date=day) for day in (OLD, NEW))

# Company IDs in the old and new deal tables.
COMPANIES = {"old": range(40), "new": range(10, 100)}


@pytest.fixture
def stops(monkeypatch):
    return CrashInjector(monkeypatch)


@pytest.fixture(scope="module")
def facts(spark):
    """Build old and new deal tables in which every identifier is suffixed with the deal's amount."""

    def build_fact_table(company_ids, year):
        base_row = {
            "deal_year": year,
            "deal_kind": "VC",
            "target_region": "USA",
            "focus_flag": 0,
            "application_code": 1,
        }
        rows = [
            {
                **base_row,
                "disclosed_value": float(n),
                "target_region": f"R{n % (year - 2014)}",
            }
            for n in company_ids
        ]
        suffix = F.col("disclosed_value").cast("int").cast("string")
        identifiers = {
            name: F.concat(F.lit(f"{name} "), suffix)
            for names in MASK_DOMAINS.values()
            for name in names
        }
        return materialize(
            create_df(spark, schemas.MASKED_DEALS, rows)
            .withColumns(identifiers)
            .coalesce(1)
        )

    return {
        "old": build_fact_table(COMPANIES["old"], 2015),
        "new": build_fact_table(COMPANIES["new"], 2016),
    }


def assert_single_cutover(outcomes):
    assert outcomes == sorted(outcomes, reverse=True) and set(outcomes) == {
        "old",
        "new",
    }


def verify_served_deals_version(release_dir: Path, dictionaries_dir: Path) -> str:
    """Assert that every token decodes to its original identifier and return the served version ("old" or "new")."""
    header, records = read_shards(release_dir / "masked_deals.csv")
    rows = [dict(zip(header, record)) for record in records]
    for domain, columns in releases.SAVED_DOMAINS.items():
        originals = load_token_dictionary(dictionaries_dir / f"{domain}.json")
        for name in columns:
            assert all(
                originals[int(row[name])]
                == f"{name} {float(row['disclosed_value']):.0f}"
                for row in rows
            )
    assert pq.read_table(release_dir / "masked_deals.parquet").num_rows == len(rows)
    return {len(company_ids): version for version, company_ids in COMPANIES.items()}[
        len(rows)
    ]


def verify_served_reports_version(reports_dir: Path) -> str:
    """Assert that the manifest's cell counts match the reports and return the served version ("old" or "new")."""
    tables = {
        name: pq.read_table(reports_dir / f"{name}_reports.parquet")
        for name in ("main", "large", "application")
    }
    manifest = collect_sorted_rows(
        pq.read_table(reports_dir / "report_manifest.parquet"),
        "report_set",
        "report_name",
        "cells",
    )
    assert (
        len(manifest) == len(read_shards(reports_dir / "report_manifest.csv")[1]) == 40
    )
    assert all(
        tables[report_set]["report_name"].to_pylist().count(name) == count
        for report_set, name, count in manifest
    )
    (year,) = {
        *tables["main"]["deal_year"].to_pylist(),
        *tables["application"]["deal_year"].to_pylist(),
    }
    assert read_shards(reports_dir / "main_reports.csv")[0][-1] == str(year)
    return {2015: "old", 2016: "new"}[year]


def test_release_and_dictionaries_are_published_atomically(
    spark, tmp_path, stops, facts
):
    def publish(out_dir, version="new"):
        releases.publish_release(
            OutputDirectory(spark, out_dir), facts[version], DEFAULT_CONFIG
        )

    def verify_output(out_dir):
        served_dirs = out_dir / "release", out_dir / "dictionaries"
        if served_dirs[0].exists():
            verify_served_deals_version(*served_dirs)
        releases.read_release(OutputDirectory(spark, out_dir))
        return verify_served_deals_version(*served_dirs)

    publish(tmp_path / "out", "old")
    assert_single_cutover(stops.at_every_step(publish, tmp_path / "out", verify_output))


def test_manifest_and_reports_are_published_atomically(
    spark, tmp_path, stops, facts, monkeypatch
):
    cells_df = materialize(
        publishing.reports.run_reports(
            facts["new"], publishing.reports.REPORT_SETS, DEFAULT_CONFIG
        )
    )

    def publish(out_dir, version="new"):
        publishing.publish_all_reports(
            OutputDirectory(spark, out_dir), facts[version], DEFAULT_CONFIG
        )

    def verify_output(out_dir):
        if (out_dir / "report_manifest.parquet").exists():
            verify_served_reports_version(out_dir)
        recover(OutputDirectory(spark, out_dir))
        return verify_served_reports_version(out_dir)

    publish(tmp_path / "out", "old")
    # Only the write path is under test, so reuse the computed reports across attempts.
    monkeypatch.setattr(publishing.reports, "run_reports", lambda *_: cells_df)
    monkeypatch.setattr(publishing, "warn_of_identical", lambda pairs: None)
    assert_single_cutover(stops.at_every_step(publish, tmp_path / "out", verify_output))


@pytest.mark.parametrize("day", [OLD, NEW])
def test_opening_store_syncs_latest_to_newest_complete_snapshot(
    spark, tmp_path, stops, day
):
    def write_snapshot(out_dir, version="new", snapshot_date=day):
        tables = {"t": create_df(spark, "run string", [(version,)])}
        SnapshotStore(OutputDirectory(spark, out_dir)).write(
            snapshot_date, tables, with_csv=True
        )

    def verify_output(out_dir):
        had_latest = (out_dir / "latest").exists()
        snapshot_dir = Path(
            SnapshotStore(OutputDirectory(spark, out_dir)).folder().root
        )
        assert read_shards(out_dir / "latest/t.csv") == read_shards(
            snapshot_dir / "t.csv"
        )
        return read_shards(snapshot_dir / "t.csv")[1][0][0], had_latest

    write_snapshot(tmp_path / "out", "old", OLD)
    outcomes = stops.at_every_step(write_snapshot, tmp_path / "out", verify_output)
    assert_single_cutover([version for version, _ in outcomes])
    # Confirm that crashes were injected both before and between the two renames.
    assert {("new", True), ("new", False)} <= set(outcomes)


# Simulated ways to corrupt a shard after its run has completed.
SHARD_CORRUPTIONS = {
    "lost": Path.unlink,
    "cut short": lambda shard: shard.write_bytes(shard.read_bytes()[:-2]),
    "doubled": lambda shard: copyfile(
        shard, shard.with_name(f"part-copy{shard.suffix}")
    ),
}


def publish_notes(spark, out_dir, text):
    with publication(OutputDirectory(spark, out_dir), last=["a.csv"]) as staging_dir:
        for name in ("a.csv/part-0", "a.csv/part-1", "b/c.csv/part-0"):
            Path(staging_dir.root, name).parent.mkdir(parents=True, exist_ok=True)
            Path(staging_dir.root, name).write_text(text)


def read_notes(out_dir):
    return [
        path.read_text()
        for name in ("a.csv", "b")
        for path in (out_dir / name).rglob("part-*")
    ]


def test_next_run_completes_interrupted_recovery_before_publishing(
    spark, tmp_path, stops
):
    out_dir = tmp_path / "out"
    publish_notes(spark, out_dir, "old")
    with pytest.raises(SimulatedCrash):
        stops.run(lambda _: publish_notes(spark, out_dir, "new"), out_dir, allowed=3)

    def verify_and_republish(attempt_dir):
        assert len(set(read_notes(attempt_dir))) <= 1
        publish_notes(spark, attempt_dir, "newest")
        recover(OutputDirectory(spark, attempt_dir))
        return read_notes(attempt_dir), sorted(
            path.read_text() for path in (attempt_dir / "superseded").rglob("part-*")
        )

    outcomes = stops.at_every_step(
        lambda attempt_dir: recover(OutputDirectory(spark, attempt_dir)),
        out_dir,
        verify_and_republish,
    )
    assert outcomes == [(["newest"] * 3, ["new"] * 3 + ["old"] * 3)] * 5
    cli.main(["recover", str(out_dir)])
    assert read_notes(out_dir) == ["new"] * 3


@pytest.mark.parametrize("whole_moves", range(4))
def test_recovery_completes_rename_interrupted_mid_copy(
    spark, tmp_path, monkeypatch, whole_moves
):
    successful_moves = iter([files.move] * whole_moves)

    def copy_one_file_and_crash(spark, source, target):
        source_file = min(Path(source).rglob("part-*"))
        target_file = Path(target, source_file.relative_to(source))
        target_file.parent.mkdir(parents=True)
        copyfile(source_file, target_file)
        raise SimulatedCrash

    publish_notes(spark, tmp_path, "old")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            files,
            "move",
            lambda *args: next(successful_moves, copy_one_file_and_crash)(*args),
        )
        publish_notes(spark, tmp_path, "new")
    recover(OutputDirectory(spark, tmp_path))
    assert read_notes(tmp_path) == ["new"] * 3


def test_directory_with_unrelated_files_is_not_replaced(spark, tmp_path):
    publish_notes(spark, tmp_path, "old")
    (tmp_path / "b" / "readme.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="readme.txt"):
        publish_notes(spark, tmp_path, "new")
    assert read_notes(tmp_path) == ["old"] * 3


def test_jobs_reject_partial_overwrite_of_publication(spark, out, facts, empty_dir):
    releases.publish_release(out, facts["old"], DEFAULT_CONFIG)
    out.store(publishing.MANIFEST, spark.range(1))
    for job in (
        masking.mask_dictionaries,
        analysis.replicate_reports,
        reports.main_reports,
    ):
        with pytest.raises(FileExistsError, match="another folder"):
            job(spark, empty_dir, out_dir=out.root)


@pytest.mark.usefixtures("either_plan")
def test_detokenization_restores_deals_and_fails_on_missing_token(out, facts):
    releases.publish_release(out, facts["old"], DEFAULT_CONFIG)
    masked_df, tokens_df = release = releases.read_release(out)
    assert_same_rows(release.restored(), facts["old"].drop(*MASK_DOMAINS["name"]))
    with pytest.raises(Exception, match="lack a token"):
        Release(masked_df, tokens_df.filter("token != 3")).restored().collect()


def delete_first_entry(dictionary_dir: Path):
    shard = max(dictionary_dir.glob("part-*"), key=lambda path: path.stat().st_size)
    shard.write_text(shard.read_text().partition("\n")[2])
    shard.with_name(f".{shard.name}.crc").unlink()


def test_rejects_artifacts_from_another_run_even_when_all_tokens_are_present(
    spark, tmp_path, facts
):
    # These are dummy secrets used only in this test.
    for name in ("one", "other"):
        config = replace(DEFAULT_CONFIG, mask_secret=name)
        releases.publish_release(
            OutputDirectory(spark, tmp_path / name), facts["old"], config
        )
    artifacts = ["release", "dictionaries", f"{releases.SEAL}.parquet"]
    for swapped_artifact in artifacts:
        mixed_dir = tmp_path / "mixed" / swapped_artifact
        for artifact in artifacts:
            copytree(
                tmp_path
                / ("other" if artifact == swapped_artifact else "one")
                / artifact,
                mixed_dir / artifact,
            )
        with pytest.raises(ReleaseIntegrityError):
            releases.read_release(OutputDirectory(spark, mixed_dir))


def test_export_of_superseded_release_is_decoded_with_its_own_dictionaries(
    spark, out, tmp_path, facts
):
    exported_pdf = releases.publish_release(
        out, facts["old"], DEFAULT_CONFIG
    ).toPandas()
    releases.publish_release(out, facts["new"], DEFAULT_CONFIG)
    csv_path = tmp_path / "copy.csv"
    decoded_dir = OutputDirectory(spark, tmp_path / "decoded")
    command = ["decode", str(csv_path), out.root, "--out-dir", decoded_dir.root]

    exported_pdf.iloc[::-1, ::-1].to_csv(csv_path)
    cli.main(command)
    assert_same_rows(
        decoded_dir.read("decoded_deals"), facts["old"].drop(*MASK_DOMAINS["name"])
    )
    exported_pdf.iloc[1:].to_csv(csv_path)
    with pytest.raises(ReleaseIntegrityError, match="these 39 rows"):
        cli.main(command)


def test_copy_of_superseded_edition_is_decoded_unless_dictionaries_are_corrupt(
    out, facts
):
    Editions(out).publish(facts["old"], FIRST)
    masked_df = Editions(out).release().masked
    Editions(out).publish(facts["new"], FIRST)
    assert_same_rows(
        releases.read_release(out, masked_df).restored(),
        facts["old"].drop(*MASK_DOMAINS["name"]),
    )
    delete_first_entry(Path(out.root, f"edition_dictionaries/{OLD}/v1/deal.json"))
    with pytest.raises(ReleaseIntegrityError, match="another run: deal$"):
        releases.read_release(out, masked_df)


def test_new_edition_fails_when_previous_dictionary_is_missing_an_entry(out, facts):
    Editions(out).publish(facts["old"], FIRST)
    delete_first_entry(Path(out.root, f"edition_dictionaries/{OLD}/v1/url.json"))
    with pytest.raises(ReleaseIntegrityError, match="another run: url$"):
        Editions(out).publish(facts["new"], SECOND)
    assert Editions(out).public.dates() == [OLD]


@pytest.mark.parametrize("missing_steps", [1, 9])
def test_interrupted_edition_is_not_served_and_retry_removes_partial_output(
    spark, out, stops, facts, missing_steps
):
    def read_edition_files(edition_date):
        paths = Path(out.root).glob(f"*/{edition_date}/**/*")
        return {
            path: path.read_bytes()
            for path in paths
            if path.is_file() and path.suffix != ".crc"
        }

    total_steps = stops.run(
        lambda _: Editions(out).publish(facts["old"], FIRST), Path(out.root)
    )
    old_files = read_edition_files(OLD)
    register_rows = Editions(out).register().collect()
    aborted_df = materialize(facts["new"].limit(70))
    with pytest.raises(SimulatedCrash):
        stops.run(
            lambda _: Editions(out).publish(aborted_df, SECOND),
            Path(out.root),
            total_steps - missing_steps,
        )
    uncommitted_shards = {
        path for path in read_edition_files(NEW) if path.name.startswith("part-")
    }
    assert_same_rows(Editions(out).register(), register_rows)

    Editions(out).publish(facts["new"], SECOND)
    assert (
        uncommitted_shards
        and uncommitted_shards.isdisjoint(read_edition_files(NEW))
        and read_edition_files(OLD) == old_files
    )
    for edition_date, version in ((OLD, "old"), (NEW, "new")):
        edition_dir = Path(out.root, f"editions/{edition_date}/v1")
        assert (
            verify_served_deals_version(
                edition_dir / "release",
                Path(out.root, f"edition_dictionaries/{NEW}/v1"),
            )
            == version
        )
        assert verify_served_reports_version(edition_dir / "reports") == version
    assert not list(Path(out.root, "editions").rglob("*.json")) and not list(
        Path(out.root).rglob("name.json")
    )
    with pytest.raises(ValueError, match="is out"):
        Editions(out).publish(facts["old"], FIRST)


def test_tokens_are_stable_across_editions(spark, out, untidy_dir, deliver):
    def publish(data_dir, config):
        rows = masking.publish_edition(
            spark, data_dir, out_dir=out.root, config=config
        ).collect()
        return {(row.domain_name, row.original): row for row in rows}

    def get_usage_counts(data_dir):
        return {
            row[:2]: row[2]
            for row in collect_sorted_rows(
                run_sql(build_sql_query("identity_uses"), data_dir)
            )
        }

    new_data_dir = deliver(**generate_dirty_tables(seed=2))
    old_register = publish(untidy_dir, FIRST)
    new_register = publish(new_data_dir, SECOND)
    old_counts = get_usage_counts(untidy_dir)
    new_counts = get_usage_counts(new_data_dir)
    assert (
        old_counts.keys() - new_counts.keys()
        and new_counts.keys() - old_counts.keys()
        and old_counts.keys() & new_counts.keys()
    )
    assert {key: row[3:] for key, row in old_register.items()} == {
        key: (OLD, OLD, count) for key, count in old_counts.items()
    }
    expected = {
        key: (NEW, OLD if key in old_counts else NEW, new_counts.get(key, 0))
        for key in old_counts | new_counts
    }
    assert {key: row[3:] for key, row in new_register.items()} == expected
    assert all(
        new_register[key].token == row.token for key, row in old_register.items()
    )
    for domain in releases.SAVED_DOMAINS:
        tokens = [
            row.token for key, row in sorted(new_register.items()) if key[0] == domain
        ]
        assert sorted(tokens) == list(range(len(tokens))) != tokens

    assert publish(new_data_dir, SECOND) == new_register
    old_release = Release(
        Editions(out).release(OLD).masked, Editions(out).release().tokens
    )
    assert_matches_sql(
        old_release.restored(), build_sql_query("restored_deals"), untidy_dir
    )
    assert_matches_sql(
        Editions(out).reports(OLD), build_sql_query("full_analysis"), untidy_dir
    )


def test_publishes_consecutive_empty_editions(spark, out, empty_dir):
    for config in (FIRST, SECOND):
        assert (
            masking.publish_edition(
                spark, empty_dir, out_dir=out.root, config=config
            ).collect()
            == []
        )
    assert Editions(out).public.dates() == [OLD, NEW]
