"""Report scope: which sims, dates, learners and projects a report covers."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

DEFAULT_START = _dt.date(2023, 1, 1)
DEFAULT_END = _dt.date(2026, 7, 31)


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Scope:
    """Parameters of one report.

    sims          ordered sim ids; ``None`` means every sim, ascending
    start_date    first day of the window (inclusive)
    end_date      last day of the window (inclusive)
    groups        allowed user groups; ``None`` keeps every group, null included
    uids          allow-list of employee codes; empty or ``None`` filters nothing
    roster_only   count only learners on the client's roster; not used where ``uids`` are given
    ignore_case   compare uids ignoring case
    merge         pairs (absorbed simid, target simid) treated as one sim
    projects      pairs (project name, sim ids in display order); ``None`` derives
                  courses from sim names (see ``operators.catalog.default_projects``)
    show_hidden   keep skills flagged hidden
    comment_limit newest comments kept per question
    """

    sims: tuple[int, ...] | None = None
    start_date: _dt.date = DEFAULT_START
    end_date: _dt.date = DEFAULT_END
    groups: tuple[int, ...] | None = None
    uids: tuple[str, ...] | None = None
    roster_only: bool = False
    ignore_case: bool = True
    merge: tuple[tuple[int, int], ...] = ()
    projects: tuple[tuple[str, tuple[int, ...]], ...] | None = None
    show_hidden: bool = False
    comment_limit: int = 50
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        object.__setattr__(self, "start_date", _as_date(self.start_date))
        object.__setattr__(self, "end_date", _as_date(self.end_date))
        if self.sims is not None:
            object.__setattr__(self, "sims", tuple(int(s) for s in self.sims))
        if isinstance(self.merge, dict):
            object.__setattr__(self, "merge", tuple((int(a), int(b)) for a, b in self.merge.items()))
        if isinstance(self.projects, dict):
            object.__setattr__(
                self, "projects", tuple((str(k), tuple(int(s) for s in v)) for k, v in self.projects.items())
            )
        if self.start_date > self.end_date:
            raise ValueError("start_date must not be after end_date")

    @property
    def span_days(self) -> int:
        return (self.end_date - self.start_date).days + 1

    def with_(self, **changes) -> "Scope":
        values = {f: getattr(self, f) for f in self.__dataclass_fields__}
        values.update(changes)
        return Scope(**values)
