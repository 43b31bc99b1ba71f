"""The day-by-day change merge against a plain-Python replay of the same rules."""

from __future__ import annotations

import datetime as dt

from eventframe.plans import staff as S
from eventframe.workspace import fresh_dir

OPS = {"insert", "update", "delete"}


def _brute_force(staff_rows, change_rows, today):
    table = {r["staff_id"]: (r["name"], r["salary"], r["bonus"], r["hired_on"]) for r in staff_rows}
    changes = {}
    for c in change_rows:
        op = c["op"].strip().lower() if c["op"] is not None else None
        if op in OPS:
            changes[c["change_id"]] = (c, op)
    by_day = {}
    for c, op in changes.values():
        day = c["changed_at"].astimezone(dt.timezone.utc).date() if c["changed_at"].tzinfo else c["changed_at"].date()
        by_day.setdefault(day, {}).setdefault(c["staff_id"], []).append((c, op))
    for day in sorted(by_day):
        for sid, cs in by_day[day].items():
            c, op = max(cs, key=lambda x: (x[0]["changed_at"], x[0]["change_id"]))
            if op == "delete":
                table.pop(sid, None)
            else:
                name = table[sid][0] if sid in table else None
                hired = today if c["hired_on_default"] else c["hired_on"]
                table[sid] = (name, c["salary"], c["bonus"], hired)
    return sorted((k, *v) for k, v in table.items())


def test_daily_merge_matches_brute_force_and_resumes(spark, sf001):
    staff = S.read_staff(spark, sf001)
    changes = S.read_staff_changes(spark, sf001)
    today = dt.datetime.now(dt.timezone.utc).date()
    expected = _brute_force(staff.collect(), changes.collect(), today)
    out = fresh_dir(spark, "test_daily_merge")
    partial = S.merge_changes_daily(spark, staff, changes, out, stop_after=2)
    assert spark.read.parquet(f"{out}/_progress").count() == 2
    resumed = S.merge_changes_daily(spark, staff, changes, out)
    got = sorted(tuple(r) for r in resumed.select("staff_id", "name", "salary", "bonus", "hired_on").collect())
    assert got == expected
    assert partial.count() > 0
