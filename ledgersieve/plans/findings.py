"""Run metrics and warnings, collected for logging and for writing to the output folder."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import NamedTuple

log = logging.getLogger(__name__)

FINDINGS_SCHEMA = "finding string, subject string, value bigint, warning boolean"


class Finding(NamedTuple):
    """A named count with its subject (a date, a column or ``''``) and a warning flag."""

    finding: str
    subject: str
    value: int
    warning: bool


class Findings(list[Finding]):
    """The findings of one run, each logged as it is added."""

    def note(self, name: str, value: int, subject: str = "") -> None:
        """Add an informational finding."""
        self.append(Finding(name, subject, value, False))
        log.info("%s: %s", f"{name} {subject}".strip(), value)

    def warn(self, name: str, count: int) -> None:
        """Add a run-level warning unless ``count`` is 0."""
        if count:
            self.append(Finding(name, "", count, True))
            log.warning("%s: %s", name, count)

    def warn_each(self, name: str, values: Mapping[str, int]) -> None:
        """Add a warning for each subject in ``values``, if any."""
        if values:
            self.extend(
                Finding(name, subject, value, True) for subject, value in values.items()
            )
            log.warning("%s: %s", name, dict(values))

    def of(self, name: str) -> dict[str, int]:
        """Return the values of the named finding, keyed by subject."""
        return {entry.subject: entry.value for entry in self if entry.finding == name}

    def as_json_lines(self) -> str:
        """Serialize the findings as JSON Lines matching ``FINDINGS_SCHEMA``."""
        return "".join(json.dumps(entry._asdict()) + "\n" for entry in self)
