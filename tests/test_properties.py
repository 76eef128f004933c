"""Properties over random inputs: tokens, join sizes, packing and word counts."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordflow.functions import split_whitespace
from recordflow.operators import parse_fields
from recordflow.operators.parse import ACTION_FIELDS, PROFILE_FIELDS, line_problem
from recordflow.plans import enrich, visits
from recordflow.plans.archives import pack, read_archives
from python_rules import decode, line_fields, md5, tokens

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

# Text made of words, every separator, lookalike spaces and line terminators
# that must not split.
PIECES = st.sampled_from(["a", "bb", "Guest", "河南", " ", "\t", "\n", "\x0b", "\x0c", "\r", "\xa0", "　", "\x85", " ", ""])
TEXT = st.lists(PIECES, max_size=12).map("".join)
# Made-up user names, addresses and profile values for generated lines.
USERS = st.sampled_from(["u1", "u2", "guest", "Guest", "", "河南"])


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_tokens_and_line_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(split_whitespace("s").alias("t"), line_problem(df.s).alias("p")).collect()
    for text, row in zip(texts, rows):
        assert row["t"] == tokens(text)
        assert (row["p"] is None) == (line_fields(text) is not None)


def line(user, a, b):
    return f"{user} {a} {b}" if user else f" {a} {b}"


@SETTINGS
@given(
    st.lists(st.tuples(USERS, st.sampled_from(["view", "pay"]), st.sampled_from(["1.1.1.1", "-"])), max_size=30),
    st.lists(st.tuples(USERS, st.sampled_from(["man", "woman", "Man"]), st.sampled_from(["henan", "Henan", "hebei"])), max_size=12),
)
def test_join_size_and_province_counts(spark, actions, profiles):
    a_lines = spark.createDataFrame([(line(*r),) for r in actions] or [("x",)], "line string")
    p_lines = spark.createDataFrame([(line(*r),) for r in profiles] or [("x",)], "line string")
    a = parse_fields(a_lines, ACTION_FIELDS, "drop")
    p = parse_fields(p_lines, PROFILE_FIELDS, "drop")
    m = Counter(r[0] for r in actions) if actions else Counter()
    n = Counter(r[0] for r in profiles) if profiles else Counter()
    expected = sum(m[u] * n[u] for u in m)
    enriched = enrich.enrich(a, p, rows_per_task=2)
    assert enriched.count() == expected
    by_province = visits.visits_by(a, p)
    assert sum(r["visits"] for r in by_province.collect()) == expected
    direct = {r["provience"]: r["count"] for r in enriched.groupBy("provience").count().collect()}
    assert {r["provience"]: r["visits"] for r in by_province.collect()} == direct
