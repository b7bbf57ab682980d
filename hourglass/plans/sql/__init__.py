"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

A statement may embed others by name: ``{readings}`` (leniently decoded
messages), ``{series}`` (readings with a readable event time), ``{strict}``
(strictly decoded messages with their verdict) and a few job statements.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{(readings|series|strict|snapshots|worker_elements|app_elements|word_count_job|threshold_lookup|filter_anomalies|cluster_status|cluster_active_apps|app_lookup)\}")


_BLOCKS = ("readings", "series_readings", "strict_readings", "snapshots", "worker_elements", "app_elements")


def statement(name: str) -> str:
    """The SQL text of ``name``.sql with embedded statements expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    alias = {"series": "series_readings", "strict": "strict_readings"}
    return _PLACEHOLDER.sub(lambda m: statement(alias.get(m.group(1), m.group(1))), text)


def names() -> list[str]:
    """All statements that state a job's result (the building blocks excluded)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _BLOCKS)
