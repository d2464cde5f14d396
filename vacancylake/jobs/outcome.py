"""The result and metrics of a job run."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output rows, read back from storage, with counts of records found, written and skipped.

    ``shortened`` counts texts or search result pages truncated by a limit. ``warning`` describes any other problem.
    """

    job: str
    rows: DataFrame
    found: int
    written: int
    failed: int = 0
    shortened: int = 0
    warning: str | None = None

    def reported(self) -> JobResult:
        """Log the counts and any warnings, then return ``self``."""
        log.info(
            "%s: %d found, %d written, %d failed",
            self.job,
            self.found,
            self.written,
            self.failed,
        )
        if self.shortened:
            log.warning("%s: %d cut short by a limit", self.job, self.shortened)
        if self.warning:
            log.warning("%s: %s", self.job, self.warning)
        return self
