"""As-of enrichment against brute force: ties, spans without states, repeated and null rows."""

import random

import pytest
from helpers import ODD, SF_SMALL, duck, spark_rows, sql_rows
from pyspark.sql import functions as F
from recordflow.operators.asof import join_as_of
from recordflow.plans import enrich


@pytest.mark.parametrize("span", [7, 50, 10_000])
def test_last_state_is_carried_forward_across_spans(spark, span):
    rng = random.Random(span)
    keys = ["hot"] * 6 + ["a", "b", None]
    left = [(rng.choice(keys), rng.choice([None, *range(-20, 400, 5)]), i % 50) for i in range(500)]
    right = [(rng.choice(keys), rng.choice([None, *range(0, 300)]), rng.randrange(3), i) for i in range(60)]
    times = lambda rows, names: spark.createDataFrame(rows, names).withColumn("time", F.timestamp_seconds("time"))
    actions = times(left, "user string, time long, n long")
    states = times(right, "user string, time long, place long, value long").withColumnRenamed("time", "since")
    found = join_as_of(actions, states, "user", "time", "since", ["value"], ["place"], span_seconds=span)
    want = []
    for user, time, n in left:
        earlier = [(t, place, value) for u, t, place, value in right if None not in (user, time, t) and u == user and t <= time]
        want += [(user, n, max(earlier)[2])] if earlier else []
    assert sorted((r.user, r.n, r.value) for r in found.collect()) == sorted(want)


@pytest.mark.parametrize("data_dir", [SF_SMALL, ODD], ids=["sf0.01", "odd"])
def test_profiles_in_force_match_sql(spark, data_dir):
    found = enrich.enrich_as_of_action_hour(spark, data_dir)
    want = sql_rows(duck(data_dir), enrich.ENRICHED_AS_OF_HOUR_SQL)
    assert want and spark_rows(found) == want


def test_empty_sides_give_no_rows(spark):
    nothing = spark.createDataFrame([], "user string, time timestamp, value long")
    assert join_as_of(nothing, nothing.withColumnRenamed("time", "since"), "user", "time", "since", ["value"]).count() == 0
