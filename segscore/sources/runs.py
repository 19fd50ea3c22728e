"""Multi-stage jobs that resume after their last completed stage."""

import logging
from collections.abc import Callable, Mapping

from segscore.sources import files
from segscore.sources.output import Output, Version

log = logging.getLogger(__name__)


class StagedRun:
    """A run over the table at ``source``. Each stage publishes a version in its own directory, tagged with the run name.

    A run that stopped before completing ``last_stage`` can resume as long as its input and settings are unchanged.
    """

    def __init__(
        self,
        output: Output,
        source: str,
        settings: Mapping[str, object],
        last_stage: str,
        resume: bool,
    ):
        self.output = output
        runs = output.child("runs")
        metadata = {
            "input": files.compute_fingerprint(output.spark, source),
            **settings,
        }
        previous_run = runs.latest()
        self.name = (
            previous_run.name
            if resume and previous_run and previous_run.note == metadata
            else None
        )
        if self.name is None or self._finished(last_stage):
            with runs.new_version(metadata) as new_run:
                self.name = new_run.name

    def _finished(self, stage: str) -> Version | None:
        version = self.output.child(stage).latest()
        return version if version and version.note.get("run") == self.name else None

    def stage(self, name: str, write: Callable[[Version], object]) -> Version:
        """Return a stage's output version, writing it unless this run has already completed the stage."""
        if completed_version := self._finished(name):
            log.info("Stage %s is already finished.", name)
            return completed_version
        with self.output.child(name).new_version({"run": self.name}) as version:
            write(version)
        log.info("Stage %s is written to %s.", name, version.path)
        return version
