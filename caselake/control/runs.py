"""Job outcomes and run auditing."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from caselake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """A job's report and any failure reasons. The report is available even if the job failed."""

    report: DataFrame
    problems: Sequence[str] = ()

    @property
    def failed(self) -> bool:
        return bool(self.problems)

    @property
    def status(self) -> str:
        return "failed" if self.failed else "success"

    def or_raise(self) -> DataFrame:
        """Return the report, or raise ``RuntimeError`` if the job failed."""
        if self.failed:
            raise RuntimeError("; ".join(self.problems))
        return self.report


def record_run(warehouse: Warehouse, job_name: str, outcome: Outcome) -> Outcome:
    """Overwrite the job's audit table with the report, storing ``status`` and ``problems`` as table metadata."""
    error_message = "; ".join(outcome.problems)
    if outcome.failed:
        log.error("%s failed: %s", job_name, error_message)
    table = warehouse.audit(job_name).replace(
        outcome.report, {"status": outcome.status, "problems": error_message}
    )
    return Outcome(table.read(), outcome.problems)
