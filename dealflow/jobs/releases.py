"""Publish and read the masked release together with the token dictionaries that unmask it.

Tokens shift when identifiers are added, so unmasking a release with another run's dictionaries would silently return
the wrong companies. A standalone release is therefore replaced along with its dictionaries in one commit, while dated
editions keep their tokens stable. Files can also be copied, restored or lost outside a commit, so each run writes a
private checksum manifest (``release_seal``) covering both, which is verified before dictionaries are applied or extended.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.config import StudyConfig
from dealflow.jobs import publishing
from dealflow.operators import masking
from dealflow.operators.joins import enrich
from dealflow.operators.rows import union_tables, tag
from dealflow.plans.fact import MASK_DOMAINS, MASK_ENTITIES
from dealflow.session import run_concurrently
from dealflow.sources import files, schemas
from dealflow.sources.csv import read_csv
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.publication import SUPERSEDED, publication, recover
from dealflow.sources.scratch import materialize, scratch_scope
from dealflow.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)

RELEASE = "release"
DICTIONARIES = "dictionaries"
SEAL = "release_seal"

# Names can be looked up from the other identifiers, so their dictionary is never saved.
SAVED_DOMAINS = {name: MASK_DOMAINS[name] for name in ("url", "id", "deal")}

_DICTIONARY_ENTRY_SCHEMA = "original string, token bigint"


class ReleaseIntegrityError(ValueError):
    """A release or its dictionaries do not match the published checksums, so unmasking would be incorrect."""


class Release(NamedTuple):
    """The public ``masked`` deal table and the saved dictionaries (``tokens``) from the same run."""

    masked: DataFrame
    tokens: DataFrame

    def restored(self) -> DataFrame:
        """Return the unmasked deal table without its name columns. A token missing from the dictionaries is an error."""
        return masking.unmask_ids(
            self.masked.drop(*MASK_DOMAINS["name"]), SAVED_DOMAINS, self.tokens
        )

    def token_uses(self) -> DataFrame:
        """Return every dictionary entry with ``uses``, the number of times its token occurs in the release."""
        occurrences = masking.extract_domain_values(self.masked, SAVED_DOMAINS).toDF(
            "domain_name", "token"
        )
        counts = occurrences.groupBy(*occurrences.columns).agg(
            F.count("*").alias("uses")
        )
        return (
            enrich(self.tokens, counts, *occurrences.columns)
            .fillna({"uses": 0})
            .select(*self.tokens.columns, "uses")
        )


def publish_release(
    out: OutputDirectory, fact: DataFrame, config: StudyConfig
) -> DataFrame:
    """Replace the release and the dictionaries in ``out`` in a single commit, and return the masked rows."""
    with publication(out, last=[RELEASE]) as draft:
        write_release(draft, fact, config)
    return out.subfolder(RELEASE).read("masked_deals", schemas.MASKED_DEALS)


def read_release(out: OutputDirectory, masked_copy: DataFrame | None = None) -> Release:
    """Return the current release in ``out``, or a ``masked_copy`` of any of its releases, with matching dictionaries.

    A copy is matched by an order-independent checksum of its rows, provided its run is retained in ``superseded`` or as
    an edition version. A publication that was interrupted after its commit is recovered first.
    """
    recover(out)
    masked = _read_masked(out) if masked_copy is None else masked_copy
    checksum = masking.release_checksum(masked).first()
    for run_dir, dictionary_dir in _iter_run_folders(out):
        if run_dir.is_complete(SEAL) and checksum in run_dir.read(SEAL).collect():
            return Release(
                masked,
                _verify_tokens(
                    _read_dictionaries(dictionary_dir, _DICTIONARY_ENTRY_SCHEMA),
                    run_dir,
                ),
            )
    raise ReleaseIntegrityError(
        f"no run in {out.root} published a release with these {checksum.row_count} rows"
    )


@scratch_scope()
def write_release(draft: OutputDirectory, fact: DataFrame, config: StudyConfig) -> None:
    """Write the masked deal table, its dictionaries and their checksum manifest to the staging directory ``draft``.

    The temporary token table, the only copy that contains names, is deleted as soon as the writes finish.
    """
    tokens = store_tokens(masking.extract_domain_values(fact, MASK_DOMAINS), config)
    write_dictionaries = partial(
        export_dictionaries, draft.subfolder(DICTIONARIES), tokens, SAVED_DOMAINS
    )
    run_concurrently(
        draft.spark,
        [partial(_write_masked, draft, draft, fact, tokens), write_dictionaries],
    )


def check_no_partial_overwrite(out: OutputDirectory, paired_output: str) -> None:
    """Raise if ``paired_output`` exists, since replacing only a release or its dictionaries leaves them out of sync."""
    recover(out)
    if out.holds(paired_output):
        raise FileExistsError(
            f"{out.path(paired_output)} would no longer fit what this job writes; choose another folder"
        )


def store_tokens(
    values: DataFrame, config: StudyConfig, existing_tokens: DataFrame | None = None
) -> DataFrame:
    """Tokenize ``values``, extending any ``existing_tokens``, and materialize so masked data and dictionaries agree."""
    if not config.mask_secret:
        log.warning(
            "no mask_secret is set: whoever can list the identities can work out their tokens"
        )
    assign_tokens = (
        masking.build_tokens
        if existing_tokens is None
        else partial(masking.extend_tokens, existing_tokens)
    )
    return materialize(assign_tokens(values, config.mask_secret))


def export_dictionaries(
    folder: OutputDirectory, tokens: DataFrame, domains: Iterable[str]
) -> None:
    """Write the dictionary for each of ``domains`` as JSON Lines to ``folder``, which must stay private."""
    exports = [
        partial(folder.export_json, name, masking.dictionary(tokens, name))
        for name in domains
    ]
    run_concurrently(folder.spark, exports)


class Editions:
    """Dated editions of the study with stable tokens for every URL, organization and deal.

    ``<out>/editions/<date>/v<n>/`` holds an edition's ``release`` and ``reports``, and the same path under
    ``<out>/edition_dictionaries/`` holds its private dictionaries and checksum manifest. A single commit marker,
    written last, covers them all, and nothing is renamed or modified afterwards. Dictionaries are append-only, so the
    latest ones can unmask every edition.
    """

    def __init__(self, out: OutputDirectory) -> None:
        self.spark = out.spark
        self.public = SnapshotStore(out.subfolder("editions"))
        self._private = out.subfolder("edition_dictionaries")

    @scratch_scope()
    def publish(self, fact: DataFrame, config: StudyConfig) -> None:
        """Publish a stored deal table as the edition for the run date, which must not precede the latest edition."""
        edition_date = config.run_date
        published_dates = self.public.dates()
        if published_dates and edition_date < published_dates[-1]:
            raise ValueError(
                f"the edition of {published_dates[-1]} is out, and would lack the tokens that {edition_date} adds"
            )
        existing_tokens = self._known_tokens() if published_dates else None
        tokens = store_tokens(
            masking.extract_domain_values(fact, MASK_DOMAINS), config, existing_tokens
        )
        first_edition = (
            F.coalesce("first_edition", F.lit(edition_date))
            if published_dates
            else F.lit(edition_date)
        )
        with self.public.new_version(edition_date) as edition_dir:
            entries = tokens.withColumn("first_edition", first_edition)
            private = self._dictionaries(edition_dir)
            run_concurrently(
                self.spark,
                [
                    partial(
                        _write_masked,
                        edition_dir,
                        private,
                        fact,
                        tokens.drop("first_edition"),
                    ),
                    partial(export_dictionaries, private, entries, SAVED_DOMAINS),
                    partial(
                        publishing.write_reports,
                        edition_dir.subfolder("reports"),
                        fact,
                        config,
                    ),
                ],
            )

    def release(self, edition_date: date | None = None) -> Release:
        """Read the release for ``edition_date`` (default: latest). Its tokens include their ``first_edition`` date."""
        edition_dir = self.public.folder(edition_date)
        tokens = _read_dictionaries(
            self._dictionaries(edition_dir),
            f"{_DICTIONARY_ENTRY_SCHEMA}, first_edition date",
        )
        return Release(_read_masked(edition_dir), tokens)

    def reports(self, edition_date: date | None = None) -> DataFrame:
        """Read the cells of the 40 report tables for ``edition_date`` (default: latest)."""
        return publishing.read_reports(
            self.public.folder(edition_date).subfolder("reports")
        )

    def register(self) -> DataFrame:
        """Return every token assigned so far, with its first edition and its usage count in the current edition."""
        edition_date = self.public.resolve()
        entries = tag(
            self.release(edition_date).token_uses(), edition_date=edition_date
        )
        return entries.select(
            "domain_name", "original", "token", "edition_date", "first_edition", "uses"
        )

    def private_folders(self) -> list[OutputDirectory]:
        """List the directories holding each committed version's dictionaries and checksum manifest, newest first."""
        return list(map(self._dictionaries, self.public.versions()))

    def _known_tokens(self) -> DataFrame:
        """Load and verify the latest dictionaries. A missing entry's token could otherwise be permanently reassigned."""
        return _verify_tokens(
            materialize(self.release().tokens), self._dictionaries(self.public.folder())
        )

    def _dictionaries(self, edition_dir: OutputDirectory) -> OutputDirectory:
        return OutputDirectory(
            self.spark,
            self._private.root + edition_dir.root.removeprefix(self.public.root.root),
        )


def _iter_run_folders(
    out: OutputDirectory,
) -> Iterator[tuple[OutputDirectory, OutputDirectory]]:
    """Yield the checksum and dictionary directories of the current release, superseded releases and editions."""
    superseded = out.subfolder(SUPERSEDED)
    for run_dir in (
        out,
        *map(
            superseded.subfolder, reversed(files.list_names(out.spark, superseded.root))
        ),
    ):
        yield run_dir, run_dir.subfolder(DICTIONARIES)
    for private in Editions(out).private_folders():
        yield private, private


def _write_masked(
    out: OutputDirectory, private: OutputDirectory, fact: DataFrame, tokens: DataFrame
) -> None:
    """Write the release under ``out`` and its checksum manifest to ``private``."""
    # Joins can leave rows sorted by the original identifiers, and the release must not leak that order.
    masked = masking.mask_ids(
        fact, MASK_DOMAINS, tokens, MASK_ENTITIES
    ).sortWithinPartitions("deal_id", "investor_id")
    release_dir = out.subfolder(RELEASE)
    stored = release_dir.store("masked_deals", masked)
    saved_tokens = tokens.filter(F.col("domain_name").isin(*SAVED_DOMAINS))
    checksums = union_tables(
        masking.release_checksum(stored), masking.dictionary_checksums(saved_tokens)
    )
    run_concurrently(
        out.spark,
        [
            partial(release_dir.export_csv, "masked_deals", stored),
            partial(private.store, SEAL, checksums),
        ],
    )


def _verify_tokens(tokens: DataFrame, run_dir: OutputDirectory) -> DataFrame:
    expected_checksums = run_dir.read(SEAL).dropna(subset=["domain_name"])
    mismatches = set(expected_checksums.collect()) ^ set(
        masking.dictionary_checksums(tokens).collect()
    )
    if mismatches:
        names = ", ".join(sorted({row.domain_name for row in mismatches}))
        raise ReleaseIntegrityError(
            f"these dictionaries in {run_dir.root} are incomplete or come from another run: {names}"
        )
    return tokens


def _read_masked(out: OutputDirectory) -> DataFrame:
    return read_csv(
        out.spark, out.subfolder(RELEASE).path("masked_deals.csv"), schemas.MASKED_DEALS
    )


def _read_dictionaries(folder: OutputDirectory, schema: str) -> DataFrame:
    reader = folder.spark.read.schema(schema).option("mode", "FAILFAST")
    return union_tables(
        *(
            tag(reader.json(folder.path(f"{name}.json")), domain_name=name)
            for name in SAVED_DOMAINS
        )
    )
