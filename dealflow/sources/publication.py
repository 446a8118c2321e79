"""Publish several outputs to fixed paths as one transaction, so an interruption never mixes data from two runs.

File systems cannot rename several directories atomically. Outputs are therefore staged first and committed with a
marker file; the next process to open the directory can finish the renames. Only one writer per directory is supported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from threading import RLock
from typing import NamedTuple
from uuid import uuid4

from dealflow.sources import files
from dealflow.sources.outputs import OutputDirectory

PENDING, SUPERSEDED = "pending", "superseded"

_ORDER = "_ORDER"
_COMMITTED = "_COMMITTED"
_CLEARED = "_CLEARED"
_EXCHANGED = "_EXCHANGED"

_swap_lock = RLock()


class Replacement(NamedTuple):
    """The staging path (``new``), live path (``served``) and archive path (``retired``) used to swap one output."""

    new: str
    served: str
    retired: str


def swap_outputs(
    marker_dir: OutputDirectory, replacements: Sequence[Replacement]
) -> None:
    """Archive all live outputs in reverse order, then move the staged outputs into place in order.

    Progress is recorded in ``marker_dir``, so repeating the call resumes an interrupted swap. Whenever the last
    output is present, all others are present too and come from the same run.
    """
    spark = marker_dir.spark
    with _swap_lock:
        if not marker_dir.holds(_CLEARED):
            for _, live_path, archive_path in reversed(replacements):
                files.finish_move(spark, live_path, archive_path)
            marker_dir.mark(_CLEARED)
        if not marker_dir.holds(_EXCHANGED):
            for staging_path, live_path, _ in replacements:
                files.finish_move(spark, staging_path, live_path)
            marker_dir.mark(_EXCHANGED)


@contextmanager
def publication(
    out: OutputDirectory, last: Sequence[str] = ()
) -> Iterator[OutputDirectory]:
    """Yield a staging directory whose datasets and subdirectories replace those of the same name in ``out`` on exit.

    Entries in ``last`` are published last, so their presence signals completion. If the block raises, ``out`` is
    unchanged. DataFrames read from staging are only valid inside the block. Replaced outputs move to ``superseded``,
    and a killed process leaves its staged data in ``pending``; cleanup of both is left to the storage retention policy.
    """
    recover(out)
    publication_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
    journal = out.subfolder(PENDING).subfolder(publication_id)
    managed_dir = files.ManagedDirectory(out.spark, journal.root)
    staging_dir = journal.subfolder("draft")
    try:
        yield staging_dir
        staged = files.list_names(out.spark, staging_dir.root)
        order = [
            *(entry for entry in staged if entry not in last),
            *(entry for entry in last if entry in staged),
        ]
        for entry in order:
            out.refuse_foreign(entry)
        files.write_text(out.spark, journal.path(_ORDER), "\n".join(order))
    except Exception:
        managed_dir.remove()
        raise
    with _swap_lock:
        journal.mark(_COMMITTED)
        _roll_forward(out, publication_id)
        managed_dir.remove()


def recover(out: OutputDirectory) -> None:
    """Roll forward any committed but interrupted publication to ``out``. Writes nothing if there is none."""
    pending_dir = out.subfolder(PENDING)
    with _swap_lock:
        for publication_id in files.list_names(out.spark, pending_dir.root):
            if files.exists(
                out.spark, f"{pending_dir.root}/{publication_id}/{_COMMITTED}"
            ):
                _roll_forward(out, publication_id)


def _roll_forward(out: OutputDirectory, publication_id: str) -> None:
    journal = out.subfolder(PENDING).subfolder(publication_id)
    swap_dirs = (
        journal.subfolder("draft"),
        out,
        out.subfolder(SUPERSEDED).subfolder(publication_id),
    )
    order = files.read_text(out.spark, journal.path(_ORDER)).split()
    swap_outputs(
        journal,
        [
            Replacement(*(directory.path(entry) for directory in swap_dirs))
            for entry in order
        ],
    )
