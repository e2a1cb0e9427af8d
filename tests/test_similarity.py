"""Near-duplicate groups equal a brute-force all-pairs computation on small inputs."""

from __future__ import annotations

import itertools
import unicodedata

import pytest
from furrow.plans.courses import cleaned_courses
from tests.conftest import data_root


def norm(text: str) -> str:
    tokens, cur = [], []
    for ch in text + " ":
        if unicodedata.category(ch)[0] in "LN":
            cur.append(ch)
        elif cur:
            tokens.append("".join(cur).lower())
            cur = []
    seen = []
    for t in tokens:
        if t not in seen:
            seen.append(t)
    return " ".join(seen)


def brute_groups(titles):
    items = sorted({norm(t) for t in titles if t is not None} - {""})
    parent = {i: i for i in items}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    sets = {i: set(i.split(" ")) for i in items}
    for a, b in itertools.combinations(items, 2):
        sa, sb = sets[a], sets[b]
        if 5 * len(sa & sb) >= 4 * len(sa | sb):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in items:
        groups.setdefault(find(i), []).append(i)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def as_dict(df):
    return {r.title_norm: (r.group_id, r.group_size) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_groups_match_sql(spark, scale):
    from furrow.plans.courses import COURSE_TITLE_NEAR_DUPLICATES_SQL, course_title_near_duplicates_job
    from tests.compare import assert_same

    root = f"{data_root()}/{scale}"
    assert_same(course_title_near_duplicates_job(spark, root), root, COURSE_TITLE_NEAR_DUPLICATES_SQL)
