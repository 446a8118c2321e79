"""Checkpoint completed stages so that an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import takewhile

from dealflow.sources import files
from dealflow.sources.outputs import OutputDirectory


class StageCheckpoint:
    """A checkpoint file next to the output tables: the corpus path on line one, then each completed stage in order.

    A complete table is not sufficient on its own, since it may be stale output from an earlier run. A stage counts as
    finished only if it and all preceding stages are both listed and complete. A truncated file only causes reruns.
    """

    def __init__(self, out: OutputDirectory, corpus: str, resume: bool) -> None:
        self._spark = out.spark
        self._path = out.path("finished_stages.txt")
        self._corpus = files.qualify_path(out.spark, str(corpus))
        self._finished = []
        if resume and (lines := self._read()):
            if lines[0] != self._corpus:
                raise ValueError(
                    f"{out.root} holds a run over {lines[0]}, which cannot go on over {self._corpus}"
                )
            self._finished = list(takewhile(out.is_complete, lines[1:]))

    def has_finished(self, stage: str) -> bool:
        return stage in self._finished

    @contextmanager
    def working_on(self, stage: str) -> Iterator[None]:
        """Invalidate this and all later stages, then mark this one as finished if the block exits without an error."""
        self._write()
        yield
        self._finished.append(stage)
        self._write()

    def _read(self) -> list[str]:
        text = (
            files.read_text(self._spark, self._path)
            if files.exists(self._spark, self._path)
            else ""
        )
        return text.split("\n")[:-1]

    def _write(self) -> None:
        files.write_text(
            self._spark,
            self._path,
            "".join(f"{line}\n" for line in (self._corpus, *self._finished)),
        )
