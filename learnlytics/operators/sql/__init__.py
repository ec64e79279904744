"""Reference SQL, in DuckDB's dialect, stating what some metrics return.

Each ``<metric>.sql`` file computes one metric for the default report scope
(every sim, 2023-01-01 to 2026-07-31, courses derived from sim names) over
views named like the raw tables. ``report_cohorts.sql`` holds the shared
common table expressions (current attempts, learners, cohorts, catalogues);
a metric file refers to them with the ``{cohorts}`` placeholder, and to the
full statement of another metric with ``{query:<metric>}``. The test
suite runs these statements in DuckDB and compares their rows with the Spark
operators.
"""

from __future__ import annotations

import re
from importlib import resources

_QUERY = re.compile(r"\{query:([a-z_]+)\}")


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    names = []
    for entry in resources.files(__name__).iterdir():
        n = entry.name
        if n.endswith(".sql") and n != "report_cohorts.sql":
            names.append(n[: -len(".sql")])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The complete statement for one metric, shared expressions included."""
    text = _read(name)
    if "{cohorts}" in text:
        text = text.replace("{cohorts}", _read("report_cohorts").strip().rstrip(","))
    return _QUERY.sub(lambda m: reference_sql(m.group(1)), text)
