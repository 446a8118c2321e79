"""Dated snapshots of a set of tables, so an analysis can be reproduced on its original data."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from dealflow.session import run_concurrently
from dealflow.sources import files
from dealflow.sources.inventory import DamagedOutput, changed_datasets, take_inventory
from dealflow.sources.outputs import OutputDirectory
from dealflow.sources.publication import SUPERSEDED, Replacement, swap_outputs

log = logging.getLogger(__name__)

# CSV exports are gzipped when the table's Parquet size exceeds this many bytes.
PLAIN_CSV_SETTING = "spark.dealflow.plainCsvUpToBytes"
DEFAULT_PLAIN_CSV_BYTES = 2 << 20

_DATE_PATTERN = re.compile(r"\d{4}-\d{2}-\d{2}")
_VERSION_PATTERN = re.compile(r"v(\d+)")
_COMPLETE_MARKER = "_COMPLETE"
_NOTE = "_NOTE"
_EXPORTS = "_EXPORTS"
_INVENTORY = "_INVENTORY"
_NEXT_LATEST = "next_latest"


class SnapshotStore:
    """Stores snapshots in ``<root>/<date>/v<n>/`` and serves the latest committed version of each date.

    The completion marker is written last and committed versions are immutable, so a failed run loses no data.
    For CSV consumers that need a fixed path, ``<root>/latest/`` holds the latest date's export and is swapped
    as a whole after the commit. Opening the store completes an interrupted swap. Cleanup of older versions
    and ``<root>/superseded/`` is left to the storage retention policy. Only one writer at a time is supported, and no
    other process should open the store during the swap.

    Each version records an inventory of its tables and its exports to ``latest``, used to detect later corruption.
    The two CSV exports would be ten times the size of the Parquet data, so part files of large tables are gzipped.
    """

    def __init__(self, root: OutputDirectory) -> None:
        self.spark = root.spark
        self.root = root
        self.latest_exports = root.subfolder("latest")
        self._serve_newest_exports()

    def write(
        self,
        day: date,
        tables: Mapping[str, DataFrame],
        *,
        with_csv: bool = False,
        note: str = "",
    ) -> dict[str, DataFrame]:
        """Write ``tables`` as the next version of ``day`` with a provenance ``note``, and return the stored tables."""
        update_latest = with_csv and all(
            day >= existing_day for existing_day in self.dates()
        )
        with self.new_version(day, note, update_latest) as version:
            write_tasks = [partial(version.store, *item) for item in tables.items()]
            stored = dict(zip(tables, run_concurrently(self.spark, write_tasks)))
            csv_dirs = [version] * with_csv + [
                version.subfolder(_NEXT_LATEST)
            ] * update_latest
            run_concurrently(
                self.spark,
                [
                    partial(_export_table, csv_dir, *item)
                    for item in stored.items()
                    for csv_dir in csv_dirs
                ],
            )
            inventory = {
                "tables": take_inventory(
                    version, (f"{name}.parquet" for name in tables)
                ),
                "latest": (
                    take_inventory(csv_dirs[-1], (f"{name}.csv" for name in tables))
                    if update_latest
                    else {}
                ),
            }
            files.write_text(
                self.spark, version.path(_INVENTORY), json.dumps(inventory)
            )
        return stored

    @contextmanager
    def new_version(
        self, day: date, note: str = "", update_latest: bool = False
    ) -> Iterator[OutputDirectory]:
        """Yield the directory for the next version of ``day`` and commit it if the block succeeds."""
        self._serve_newest_exports()
        version = self.next_version(day)
        yield version
        files.write_text(self.spark, version.path(_NOTE), note)
        # Always written: an interrupted attempt at this version may have left stale exports that must not be published.
        files.write_text(
            self.spark, version.path(_EXPORTS), _NEXT_LATEST * update_latest
        )
        version.mark(_COMPLETE_MARKER)
        self._serve_newest_exports()

    def next_version(self, day: date) -> OutputDirectory:
        """Return the directory ``write`` will use for ``day``, reusing an interrupted run's uncommitted version."""
        return self._version(day, self._served_version(day) + 1)

    def folder(self, day: date | None = None) -> OutputDirectory:
        """Return the directory of the latest committed version of ``day`` (default: the latest date)."""
        day = self.resolve(day)
        return self._version(day, self._served_version(day))

    def intact_folder(self, day: date | None = None) -> OutputDirectory:
        """Return ``folder(day)`` after verifying that its table files match the committed inventory."""
        version = self.folder(day)
        if changed := changed_datasets(version, self._inventory(version, "tables")):
            raise DamagedOutput(
                f"files were lost, added or cut short in {version.root}: {', '.join(changed)}"
            )
        return version

    def versions(self) -> list[OutputDirectory]:
        """List all retained committed versions, including those superseded by a rerun, newest first."""
        candidates = (
            self._version(day, n + 1)
            for day in self.dates()
            for n in range(self._served_version(day))
        )
        return [version for version in candidates if version.holds(_COMPLETE_MARKER)][
            ::-1
        ]

    def dates(self) -> list[date]:
        """List the dates that have a committed snapshot, oldest first."""
        names = files.list_names(self.spark, self.root.root)
        days = [
            date.fromisoformat(name) for name in names if _DATE_PATTERN.fullmatch(name)
        ]
        return [day for day in days if self._served_version(day)]

    def resolve(self, day: date | None = None) -> date:
        """Return ``day``, or the latest snapshot date if omitted. Raises if no committed snapshot matches."""
        matching_days = [
            existing_day for existing_day in self.dates() if day in (None, existing_day)
        ]
        if not matching_days:
            raise FileNotFoundError(
                f"{self.root.root} holds no complete snapshot for {day or 'any date'}"
            )
        return matching_days[-1]

    def read(self, name: str, day: date | None = None) -> DataFrame:
        """Read one table from the snapshot for ``day`` (default: the latest date)."""
        return self.intact_folder(day).read(name)

    def note(self, day: date | None = None) -> str:
        """Return the note stored with the snapshot for ``day`` (default: the latest date)."""
        return files.read_text(self.spark, self.folder(day).path(_NOTE))

    def repair_latest(self) -> None:
        """If ``latest`` is corrupt or missing, re-export the latest snapshot as the next version of its date."""
        for day in self.dates()[-1:]:
            export_inventory = self._inventory(self.folder(day), "latest")
            if changed := changed_datasets(self.latest_exports, export_inventory):
                log.warning(
                    "exporting %s again, for changes to %s",
                    self.latest_exports.root,
                    ", ".join(changed),
                )
                version, names = self.intact_folder(day), (
                    name.removesuffix(".csv") for name in export_inventory
                )
                self.write(
                    day,
                    {name: version.read(name) for name in names},
                    with_csv=True,
                    note=self.note(day),
                )

    def _inventory(self, version: OutputDirectory, section: str) -> dict[str, str]:
        """Return one section of the inventory, or an empty dict for versions that predate inventories."""
        if not version.holds(_INVENTORY):
            return {}
        return json.loads(files.read_text(self.spark, version.path(_INVENTORY)))[
            section
        ]

    def _serve_newest_exports(self) -> None:
        """Publish the latest committed version's staged exports to ``latest``, resuming an interrupted swap."""
        for day in self.dates()[-1:]:
            version_number = self._served_version(day)
            version = self._version(day, version_number)
            if version.holds(_EXPORTS) and (
                staging_name := files.read_text(self.spark, version.path(_EXPORTS))
            ):
                archive_path = self.root.subfolder(SUPERSEDED).path(
                    f"before-{day}-v{version_number}"
                )
                swap_outputs(
                    version,
                    [
                        Replacement(
                            version.path(staging_name),
                            self.latest_exports.root,
                            archive_path,
                        )
                    ],
                )

    def _version(self, day: date, version_number: int) -> OutputDirectory:
        return self.root.subfolder(day.isoformat()).subfolder(f"v{version_number}")

    def _served_version(self, day: date) -> int:
        """Return the latest committed version number for ``day``, or 0 if there is none."""
        matches = map(
            _VERSION_PATTERN.fullmatch,
            files.list_names(self.spark, self.root.path(day.isoformat())),
        )
        version_numbers = sorted(
            (int(match[1]) for match in matches if match), reverse=True
        )
        return next(
            (
                n
                for n in version_numbers
                if self._version(day, n).holds(_COMPLETE_MARKER)
            ),
            0,
        )


def _export_table(folder: OutputDirectory, name: str, stored: DataFrame) -> None:
    gzip_threshold = int(
        folder.spark.conf.get(PLAIN_CSV_SETTING, str(DEFAULT_PLAIN_CSV_BYTES))
    )
    export = (
        partial(folder.export_csv, gzip=True)
        if files.get_scan_size_bytes(stored) > gzip_threshold
        else folder.export_csv
    )
    export(name, stored)
