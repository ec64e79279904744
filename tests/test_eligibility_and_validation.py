"""Learner eligibility filters and attempt validation reasons, against brute force and small cases."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from learnlytics.operators import catalog
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables


def _brute_learners(users, groups, uids, ignore_case):
    out = set()
    wanted = None
    if uids:
        wanted = {u.strip().lower() if ignore_case else u.strip() for u in uids}
    for u in users:
        if u["roleid"] != 1:
            continue
        if groups is not None and u["groupid"] not in groups:
            continue
        if wanted is not None:
            key = u["uid"].strip().lower() if ignore_case else u["uid"].strip()
            if key not in wanted:
                continue
        out.add(u["userid"])
    return out


def test_eligible_learners_match_brute_force(spark, data_dir):
    lake = f"{data_dir}/sf0.001"
    users = pq.read_table(f"{lake}/users.parquet").to_pylist()
    some_groups = tuple(sorted({u["groupid"] for u in users if u["groupid"] is not None})[:2])
    some_uids = tuple(u["uid"].upper() + " " for u in users[:10])
    for groups, uids, ignore_case in [
        (None, None, True),
        (some_groups, None, True),
        (None, some_uids, True),
        (None, some_uids, False),
        (some_groups, some_uids, True),
        (None, (), True),
    ]:
        scope = Scope(groups=groups, uids=uids, ignore_case=ignore_case)
        got = {r["userid"] for r in catalog.eligible_learners(Tables(spark, lake), scope).collect()}
        assert got == _brute_learners(users, groups, uids, ignore_case), (groups, uids, ignore_case)
