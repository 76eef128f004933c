"""Components of linked users."""

import random

from recordflow.operators import graph


def test_a_long_chain_is_one_group_and_its_links_shrink_while_it_is_merged(spark, monkeypatch):
    names = [f"u{i:03d}" for i in range(300)]
    random.Random(5).shuffle(names)
    rows = [(n, f"a{i + k}") for i, n in enumerate(names) for k in (0, 1)] + [("x", "b"), ("y", "b"), ("z", None), (None, "b"), ("w", None)]
    written = []
    materialize = graph.materialize

    def counted(df):
        out = materialize(df)
        written.append(out.count())
        return out

    monkeypatch.setattr(graph, "materialize", counted)
    links = spark.createDataFrame(rows, "user string, address string").coalesce(1)
    found = {r.user: r.group for r in graph.linked_groups(links.select("user"), links, "user", "address").collect()}
    assert found == {**dict.fromkeys(names, "u000"), "x": "x", "y": "x", "z": "z", "w": "w", None: None}
    assert sum(written) < 5 * len(rows), written


def test_few_links_are_written_by_few_tasks(spark, monkeypatch):
    written = []
    materialize = graph.materialize

    def counted(df):
        written.append(materialize(df))
        return written[-1]

    monkeypatch.setattr(graph, "materialize", counted)
    monkeypatch.setattr(graph, "tasks_for", lambda *_: 2)
    links = spark.createDataFrame([(f"u{i}", f"a{i + k}") for i in range(50) for k in (0, 1)], "user string, address string")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert graph.linked_groups(links.select("user"), links, "user", "address").select("group").distinct().count() == 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    # All but the first links come from rounds of merging.
    assert len(written) > 3 and all(df.rdd.getNumPartitions() <= 2 for df in written[1:])
