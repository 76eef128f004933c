"""Graph, approximate and learned user jobs compared with exact Python results."""

import hashlib
from collections import defaultdict

import pytest

from helpers import ODD, SF_SMALL, duck
from pyspark.sql import functions as F
from recordflow.operators import join
from recordflow.plans import enrich, users, visits
from recordflow.plans.users import NON_LINKING_ADDRESSES
from python_rules import line_fields, rows

DATA = pytest.mark.parametrize("data_dir", [SF_SMALL, ODD], ids=["sf0.01", "odd"])


def valid(data_dir, table):
    out = []
    for r in rows(data_dir, table):
        f = line_fields(r["line"])
        if f is not None:
            out.append((r, f))
    return out


@DATA
def test_shared_address_user_groups(spark, data_dir):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = defaultdict(list)
    for _, (user, _, ip) in valid(data_dir, "action_lines"):
        parent.setdefault(user, user)
        if ip not in NON_LINKING_ADDRESSES:
            by_ip[ip].append(user)
    for members in by_ip.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[ra] = rb
    comps = defaultdict(list)
    for u in parent:
        comps[find(u)].append(u)
    want = {}
    for members in comps.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            want[m] = (smallest, len(members))
    got = {r["userName"]: (r["group"], r["group_size"]) for r in users.shared_address_user_groups(spark, data_dir).collect()}
    assert got == want


@DATA
def test_approximate_distinct_counts(spark, data_dir):
    con = duck(data_dir)
    exact = {r[0]: r[1] for r in con.execute(visits.DISTINCT_VISITORS_BY_PROVINCE_SQL).fetchall()}
    est = {r["provience"]: r["visitors_est"] for r in visits.approx_distinct_visitors_by_province(spark, data_dir).collect()}
    assert set(est) == set(exact)
    for prov, n in exact.items():
        assert abs(est[prov] - n) <= 0.05 * n
    daily = {r[0]: r[1] for r in con.execute(users.DAILY_ACTIVE_USERS_SQL).fetchall()}
    daily_est = {r["day"]: r["users_est"] for r in users.approx_daily_active_users(spark, data_dir).collect()}
    assert set(daily_est) == set(daily)
    for day, n in daily.items():
        assert abs(daily_est[day] - n) <= 0.03 * n


@DATA
def test_sampled_visits_are_unbiased(spark, data_dir):
    con = duck(data_dir)
    exact = {r[0]: r[1] for r in con.execute(visits.VISITS_BY_PROVINCE_SQL).fetchall()}
    est = {r["provience"]: r["visits_est"] for r in visits.approx_visits_from_sample(spark, data_dir).collect()}
    assert set(est) <= set(exact)
    total = sum(exact.values())
    # Kept rows are Binomial(total, 0.01): allow five standard deviations.
    sd = (total * 0.01 * 0.99) ** 0.5
    assert abs(sum(est.values()) / 100 - total * 0.01) <= 5 * sd + 1
    for prov, n in exact.items():
        if n >= 40_000:
            assert abs(est.get(prov, 0) - n) <= 0.1 * n
    again = {r["provience"]: r["visits_est"] for r in visits.approx_visits_from_sample(spark, data_dir).collect()}
    assert again == est


def held_out(user: str) -> bool:
    return hashlib.md5(user.encode("utf-8")).hexdigest()[0] in "012"


def labels(data_dir, pick):
    seen = defaultdict(set)
    for _, f in valid(data_dir, "profile_lines"):
        seen[f[0]].add(pick(f))
    return {u: next(iter(v)) for u, v in seen.items() if len(v) == 1}


def test_tasks_of_distinct_counts_grow_with_the_lines(spark, monkeypatch):
    monkeypatch.setattr(join, "SORTED_ROWS_PER_TASK", 10)
    # Log lines made up for the test.
    lines = spark.range(400).select(F.concat_ws("\t", F.concat(F.lit("u"), F.col("id") % 7), F.lit("view"), "id").alias("line"))
    dealt = users._dealt(lines, enrich.parse_actions, "userName", "ipAddress")
    assert dealt.rdd.getNumPartitions() == 40
    assert {(r.userName, r.ipAddress) for r in dealt.collect()} == {(f"u{i % 7}", str(i)) for i in range(400)}
