"""Job-start statuses against a brute-force check over every folder, on
generated folder trees and path patterns."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from footfall.plans.invocations import check_invocations

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def brute_force(args, submitted, folders):
    if len(args) < 2:
        return "usage"
    i, o = (a[:-1] if a.endswith("/") else a for a in args[:2])
    if i == o or i.startswith(o + "/") or o.startswith(i + "/"):
        return "overlap"
    existing = [f for f, seen in folders if seen <= submitted]
    pattern = "[^/]*".join(re.escape(part) for part in i.split("*"))
    if any(re.fullmatch(pattern, f, re.S) for f in existing):
        return "ok"
    if any(re.fullmatch(pattern + "/.+", f, re.S) for f in existing):
        return "nested_input"
    return "missing_input"


# Made-up folder trees and job arguments for the test.
SEGMENT = st.sampled_from(["a", "b", "ab", "x.y", "d1", "d2"])
FOLDER = st.lists(SEGMENT, min_size=1, max_size=4).map("/".join)
PATTERN_SEGMENT = st.sampled_from(["a", "b", "ab", "x.y", "d1", "*", "a*", "*b", "d*", "x.*"])
PATTERN = st.tuples(st.lists(PATTERN_SEGMENT, min_size=1, max_size=4), st.booleans()).map(
    lambda t: "/".join(t[0]) + ("/" if t[1] else "")
)
ARGS = st.lists(st.one_of(PATTERN, FOLDER), max_size=3)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    folders=st.lists(st.tuples(FOLDER, st.integers(0, 10)), min_size=1, max_size=12),
    starts=st.lists(st.tuples(ARGS, st.integers(0, 10)), min_size=1, max_size=12),
)
def test_statuses_match_brute_force(spark, folders, starts):
    files = spark.createDataFrame(
        [(n, f"{folder}/f{n}.csv", folder, T0 + dt.timedelta(days=day)) for n, (folder, day) in enumerate(folders)],
        "file_id long, file_name string, folder string, received_at timestamp",
    )
    jobs = spark.createDataFrame(
        [(n, T0 + dt.timedelta(days=day), args) for n, (args, day) in enumerate(starts)],
        "invocation_id long, submitted_at timestamp, args array<string>",
    )
    got = {r.invocation_id: r.status for r in check_invocations(jobs, files).collect()}
    seen = {}
    for folder, day in folders:
        seen[folder] = min(seen.get(folder, day), day)
    expected = {
        n: brute_force(args, day, list(seen.items())) for n, (args, day) in enumerate(starts)
    }
    assert got == expected
