"""Fault injection helpers that simulate a job crashing at a chosen step."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path
from shutil import copytree

import pytest

from dealflow.sources import files
from dealflow.sources.outputs import OutputDirectory


class SimulatedCrash(BaseException):
    """Simulates process termination by bypassing any cleanup in ``except Exception`` handlers."""


class CrashInjector:
    """Counts dataset writes, marker writes and renames under a directory, and can fail all from a given step onward."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch) -> None:
        self._watched: dict[str, tuple[count, float]] = {}
        for name in ("store", "store_tables", "export_csv", "export_json"):
            self._watch(
                monkeypatch,
                OutputDirectory,
                name,
                lambda output_dir, *_: f"{output_dir.root}/",
            )
        for name in ("move", "write_text"):
            self._watch(monkeypatch, files, name, lambda _, path, *args: path)

    def _watch(
        self,
        monkeypatch: pytest.MonkeyPatch,
        target: object,
        name: str,
        get_path: Callable[..., str],
    ) -> None:
        original = getattr(target, name)

        def wrapper(*args):
            for root, (step_counter, allowed) in list(self._watched.items()):
                if get_path(*args).startswith(root) and next(step_counter) >= allowed:
                    raise SimulatedCrash
            return original(*args)

        monkeypatch.setattr(target, name, wrapper)

    def run(
        self,
        job: Callable[[Path], object],
        directory: Path,
        allowed: float = float("inf"),
    ) -> int:
        """Run ``job`` on ``directory``, crashing it if it exceeds ``allowed`` steps. Return the step count."""
        step_counter, _ = self._watched[f"{directory}/"] = count(), allowed
        try:
            job(directory)
        finally:
            del self._watched[f"{directory}/"]
        return next(step_counter)

    def at_every_step[T](
        self,
        job: Callable[[Path], object],
        directory: Path,
        inspect_state: Callable[[Path], T],
    ) -> Iterable[T]:
        """Crash ``job`` before each step, each time in a new copy of ``directory``, and call ``inspect_state`` on the copy."""

        def crash_and_inspect(allowed: int) -> T:
            copy_dir = copytree(directory, directory.with_name(f"stopped-{allowed}"))
            with pytest.raises(SimulatedCrash):
                self.run(job, copy_dir, allowed)
            return inspect_state(copy_dir)

        with ThreadPoolExecutor(8) as pool:
            return list(
                pool.map(
                    crash_and_inspect,
                    range(
                        self.run(job, copytree(directory, directory.with_name("whole")))
                    ),
                )
            )
